"""Risk bands and the summary of a scored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CUT = 0.5


class NothingScoredError(RuntimeError):
    """A scoring run produced no rows."""


def risk_level(scores: DataFrame, cut: float = DEFAULT_CUT, probability: str = "churn_probability") -> DataFrame:
    """'High' when the probability is strictly above ``cut``, else 'Low';
    a null probability gives a null level."""
    p = F.col(probability)
    return scores.withColumn(
        "risk_level", F.when(p > cut, "High").when(p.isNotNull(), "Low")
    )


def score_summary_frame(scores: DataFrame, cut: float = DEFAULT_CUT, probability: str = "churn_probability") -> DataFrame:
    """One row: customers_scored, high_risk_customers, avg_churn_probability."""
    p = F.col(probability)
    return scores.agg(
        F.count(F.lit(1)).alias("customers_scored"),
        F.count_if(p > cut).alias("high_risk_customers"),
        F.avg(p).alias("avg_churn_probability"),
    )


def summarize_scores(scores: DataFrame, cut: float = DEFAULT_CUT, probability: str = "churn_probability") -> dict:
    """The three summary figures; raises when nothing was scored."""
    row = score_summary_frame(scores, cut, probability).first()
    if row["customers_scored"] == 0:
        raise NothingScoredError("no customer was scored")
    return row.asDict()
