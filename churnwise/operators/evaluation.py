"""Evaluation of scored tables: classification report, exact ROC AUC, model choice.

Everything takes a DataFrame with a 0/1 label, a probability and a 0/1
prediction, so the same code grades a fitted model or any fixed-formula
score.

The AUC is exact (Mann-Whitney with ties counted half). Scores are first
reduced to one row per distinct score with its positive and negative counts;
the negatives below each score are then a running sum. To avoid one global
sort in a single task, distinct scores are cut into buckets at approximate
quantiles: a small table of per-bucket totals gives each bucket its offset,
and the running sum is only taken inside each bucket.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Distinct scores ranked together in one task.
SCORES_PER_BUCKET = 100_000


def _report_entry(label: str, precision: Column, recall: Column, f1: Column, support: Column) -> Column:
    return F.struct(
        F.lit(label).alias("class_label"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
        support.cast("long").alias("support"),
    )


def _ratio(num: Column, den: Column) -> Column:
    """num / den, with 0/0 as 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def confusion_counts(scored: DataFrame, label: str = "churn", prediction: str = "prediction") -> DataFrame:
    """One row: tp, fp, fn, tn for class 1 (one aggregation)."""
    y, p = F.col(label), F.col(prediction)
    return scored.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def classification_report(scored: DataFrame, label: str = "churn", prediction: str = "prediction") -> DataFrame:
    """Rows '0', '1', 'macro avg', 'weighted avg' with precision, recall, f1,
    support and the overall accuracy; any 0/0 is 0."""
    c = confusion_counts(scored, label, prediction)
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    total = tp + fp + fn + tn
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = tp + fn, tn + fp
    w1, w0 = _ratio(s1, total), _ratio(s0, total)
    entries = [
        _report_entry("0", p0, r0, f1_0, s0),
        _report_entry("1", p1, r1, f1_1, s1),
        _report_entry("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        _report_entry("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f1_0 * w0 + f1_1 * w1, total),
    ]
    return c.select(F.inline(F.array(*entries)), _ratio(tp + tn, total).alias("accuracy"))


def class_one_metrics(scored: DataFrame, label: str = "churn", prediction: str = "prediction") -> DataFrame:
    """One row: accuracy and class-1 precision, recall and f1."""
    c = confusion_counts(scored, label, prediction)
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    return c.select(
        _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        p1.alias("precision"), r1.alias("recall"), _f1(p1, r1).alias("f1"),
    )


def roc_auc(
    scored: DataFrame,
    score: str = "probability",
    label: str = "churn",
    scores_per_bucket: int = SCORES_PER_BUCKET,
) -> float | None:
    """Exact area under the ROC curve; None when a class is empty.

    Distinct scores are cut at approximate quantiles into buckets of about
    ``scores_per_bucket`` distinct scores each, so no bucket grows with the
    data however the scores cluster; small inputs need a single bucket and
    skip the sketch pass. Never gathers the scores in one task; only counts
    and cut points reach the driver.
    """
    per_score = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(
        F.col(score).cast("double").alias("s")
    ).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    ).persist()
    try:
        stats = per_score.agg(
            F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count(F.lit(1)).alias("distinct")
        ).first()
        if not stats["P"] or not stats["N"]:
            return None
        buckets = math.ceil(stats["distinct"] / scores_per_bucket)
        if buckets > 1:
            probs = [i / buckets for i in range(1, buckets)]
            edges = per_score.agg(F.percentile_approx("s", probs, 10 * buckets).alias("e")).first()["e"]
            splits = [-math.inf, *sorted(set(edges)), math.inf]
            bucketed = Bucketizer(splits=splits, inputCol="s", outputCol="_b").transform(per_score).withColumn(
                "b", F.col("_b").cast("int")
            )
        else:
            bucketed = per_score.withColumn("b", F.lit(0))
        totals = bucketed.groupBy("b").agg(F.sum("neg").alias("bneg"))
        offsets = totals.select(
            "b",
            F.coalesce(
                F.sum("bneg").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ).alias("offset"),
        )
        within = Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
        ranked = bucketed.join(F.broadcast(offsets), "b").withColumn(
            "below", F.col("offset") + F.coalesce(F.sum("neg").over(within), F.lit(0))
        )
        wins = ranked.agg(
            F.sum(F.col("pos").cast("double") * F.col("below").cast("double")).alias("w"),
            F.sum(F.col("pos").cast("double") * F.col("neg").cast("double")).alias("t"),
        ).first()
        return (wins["w"] + 0.5 * wins["t"]) / (float(stats["P"]) * float(stats["N"]))
    finally:
        per_score.unpersist()


def best_model(metrics: DataFrame) -> DataFrame:
    """The row with the greatest auc; the lowest model_order breaks ties."""
    return metrics.orderBy(F.col("auc").desc_nulls_last(), F.col("model_order").asc()).limit(1).select(
        "model", "auc", "accuracy"
    )
