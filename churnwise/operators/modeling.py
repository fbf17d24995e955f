"""Model inputs, scaling, the train/test split and the two classifiers.

* The model matrix is the 23 numeric features as doubles, nulls as 0.
* Scaling is a z-score with the population deviation, fitted in one
  aggregation over all rows; its statistics are plain numbers kept with the
  models so scoring never refits them.
* The split ranks customers by an MD5 digest of ``seed:customer_id`` within
  each churn class. Instead of one sort per class (a window with two
  partitions), customers are ranked inside digest-prefix buckets and the
  small table of bucket sizes gives each bucket its offset, so the ranking
  is spread over thousands of tasks.
* Models are Spark ML estimators; logistic regression is configured to
  minimise ``0.5 |w|^2 + C * sum(log-loss)`` with an unpenalised intercept.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.sources.schemas import MODEL_FEATURES

LABEL = "churn"
SPLIT_SEED = 42
TEST_SHARE = 0.2
# Customers that are ranked together, about, when a split is drawn.
SPLIT_BUCKET_ROWS = 50_000
MODEL_NAMES = ("logistic_regression", "random_forest")
DECISION_THRESHOLD = 0.5


def select_model_features(features: DataFrame, columns: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """customer_id, churn and the model inputs as doubles (null -> 0)."""
    return features.select(
        "customer_id",
        F.col(LABEL).cast("long").alias(LABEL),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in columns],
    )


@dataclass
class ScalerStats:
    """Mean and population deviation of each model input."""

    means: dict[str, float]
    stds: dict[str, float]
    columns: list[str] = field(default_factory=lambda: list(MODEL_FEATURES))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(c, self.means[c], self.stds[c], i) for i, c in enumerate(self.columns)]
        return spark.createDataFrame(rows, "feature string, mean double, std double, position int")

    @classmethod
    def from_frame(cls, df: DataFrame) -> "ScalerStats":
        rows = sorted(df.collect(), key=lambda r: r["position"])
        return cls(
            {r["feature"]: r["mean"] for r in rows},
            {r["feature"]: r["std"] for r in rows},
            [r["feature"] for r in rows],
        )


def fit_scaler(matrix: DataFrame, columns: Sequence[str] = MODEL_FEATURES) -> ScalerStats:
    """One aggregation: mean and population deviation of every column."""
    aggs = []
    for i, c in enumerate(columns):
        # the deviation of equal values is rounding noise, not 0
        spread = F.when(F.min(c) < F.max(c), F.stddev_pop(c)).otherwise(0.0)
        aggs += [F.avg(c).alias(f"m{i}"), spread.alias(f"s{i}")]
    row = matrix.agg(*aggs).first()
    means = {c: row[f"m{i}"] for i, c in enumerate(columns)}
    stds = {c: row[f"s{i}"] for i, c in enumerate(columns)}
    return ScalerStats(means, stds, list(columns))


def apply_scaler(matrix: DataFrame, stats: ScalerStats) -> DataFrame:
    """(x - mean) / std per column; a constant column becomes 0."""
    scaled = []
    for c in stats.columns:
        mean, std = stats.means[c], stats.stds[c]
        if mean is None or std is None or std == 0.0 or not math.isfinite(std):
            scaled.append(F.lit(0.0).alias(c))
        else:
            scaled.append(((F.col(c) - F.lit(mean)) / F.lit(std)).alias(c))
    keep = [c for c in matrix.columns if c not in stats.columns]
    return matrix.select(*keep, *scaled)


def split_digest(seed: int = SPLIT_SEED) -> F.Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("customer_id")))


def stratified_split(
    customers: DataFrame,
    seed: int = SPLIT_SEED,
    test_share: float = TEST_SHARE,
    bucket_rows: int = SPLIT_BUCKET_ROWS,
) -> DataFrame:
    """(customer_id, churn, split) with 'test' for the first
    floor(test_share * n + 0.5) customers of each class in digest order."""
    # hex digits of the digest: as many as keep the buckets near bucket_rows
    prefix_chars = max(1, math.ceil(math.log(max(1, customers.count() / bucket_rows), 16)))
    keyed = customers.select("customer_id", F.col(LABEL).cast("long").alias(LABEL)).withColumn(
        "_h", split_digest(seed)
    ).withColumn("_b", F.substring("_h", 1, prefix_chars))
    sizes = keyed.groupBy(LABEL, "_b").agg(F.count(F.lit(1)).alias("n")).collect()
    per_class: dict[int, list[tuple[str, int]]] = {}
    for r in sizes:
        per_class.setdefault(r[LABEL], []).append((r["_b"], r["n"]))
    offsets, quotas = [], {}
    for label, cells in per_class.items():
        total = sum(n for _, n in cells)
        quotas[label] = int(math.floor(test_share * total + 0.5))
        running = 0
        for bucket, n in sorted(cells):
            offsets.append((label, bucket, running, quotas[label]))
            running += n
    spark = customers.sparkSession
    offset_df = spark.createDataFrame(offsets, f"{LABEL} long, _b string, _offset long, _quota long")
    rank = Window.partitionBy(LABEL, "_b").orderBy("_h", "customer_id")
    ranked = keyed.join(F.broadcast(offset_df), [LABEL, "_b"]).withColumn(
        "_rank", F.col("_offset") + F.row_number().over(rank)
    )
    return ranked.select(
        "customer_id", LABEL,
        F.when(F.col("_rank") <= F.col("_quota"), "test").otherwise("train").alias("split"),
    )


def assembler(columns: Sequence[str] = MODEL_FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(columns), outputCol="features", handleInvalid="keep")


def logistic_estimator(n_train: int, c: float = 1.0, tol: float = 1e-8, max_iter: int = 1000) -> LogisticRegression:
    """L2 logistic regression equal to minimising 0.5|w|^2 + C*sum(loss).

    Spark minimises mean(loss) + regParam * 0.5|w|^2, so regParam = 1/(C n).
    Inputs are already standardised, so Spark's own standardisation is off
    (it would change which coefficients the penalty sees).
    """
    return LogisticRegression(
        featuresCol="features", labelCol=LABEL, family="binomial",
        regParam=1.0 / (c * n_train), elasticNetParam=0.0, standardization=False,
        fitIntercept=True, tol=tol, maxIter=max_iter,
    )


def forest_estimator(num_trees: int = 100, max_depth: int = 10, seed: int = SPLIT_SEED) -> RandomForestClassifier:
    """Bootstrapped Gini trees, sqrt(features) tried per split.

    Trees grow level by level, one pass over the data per group of nodes;
    a larger per-pass node budget and cached node ids cut the number of
    passes and avoid re-walking every tree for every row at each level.
    """
    return RandomForestClassifier(
        featuresCol="features", labelCol=LABEL, numTrees=num_trees, maxDepth=max_depth,
        impurity="gini", featureSubsetStrategy="sqrt", bootstrap=True, subsamplingRate=1.0,
        seed=seed, maxMemoryInMB=1024, cacheNodeIds=True,
    )


def fit_pipeline(train: DataFrame, estimator, columns: Sequence[str] = MODEL_FEATURES) -> PipelineModel:
    return Pipeline(stages=[assembler(columns), estimator]).fit(train)


def positive_probability(model: PipelineModel, rows: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """Rows with ``probability`` of class 1 and ``prediction`` (probability > threshold)."""
    scored = model.transform(rows)
    prob = vector_to_array(F.col("probability")).getItem(1)
    keep = [c for c in rows.columns if c not in MODEL_FEATURES]
    return scored.select(
        *keep,
        prob.alias("probability"),
        (prob > threshold).cast("int").alias("prediction"),
    )


def logistic_coefficients(model: PipelineModel, columns: Sequence[str] = MODEL_FEATURES) -> list[tuple[str, float]]:
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [
        (c, float(w)) for c, w in zip(columns, lr.coefficients.toArray())
    ]
