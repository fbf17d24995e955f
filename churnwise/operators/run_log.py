"""Analytics over the stage-event run log.

"Last N events" of a job are its N highest ``seq``. They are taken with a
ranking window partitioned by job and filtered on the rank, which Spark
executes as a per-partition top-N before the shuffle (``WindowGroupLimit``),
so a job with a huge history sends at most N rows per task to the final
ranking. Counts over the whole history are plain grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEALTH_WINDOW = 10
RETAINED_EVENTS = 100
HEALTHY_RATE = 0.8
SUCCESS = "success"


def last_events(log: DataFrame, n: int, group: str = "job_name", order: str = "seq") -> DataFrame:
    """The ``n`` events with the highest ``order`` per ``group``; adds ``recent_rank``."""
    w = Window.partitionBy(group).orderBy(F.col(order).desc())
    return log.withColumn("recent_rank", F.row_number().over(w)).where(F.col("recent_rank") <= n)


def retain_events(log: DataFrame, keep: int = RETAINED_EVENTS) -> DataFrame:
    """The last ``keep`` events of each job, columns unchanged."""
    return last_events(log, keep).drop("recent_rank")


def _success() -> Column:
    return F.col("status") == SUCCESS


def run_health(
    log: DataFrame,
    window: int = HEALTH_WINDOW,
    retained: int = RETAINED_EVENTS,
    healthy_rate: float = HEALTHY_RATE,
) -> DataFrame:
    """Per job: status, success_rate, avg_duration, last_run, total_runs.

    Rates and durations cover the job's last ``window`` events; total_runs
    counts the events a ``retained``-event log keeps. An empty log gives one
    ``no_data`` row.
    """
    recent = last_events(log, window).groupBy("job_name").agg(
        (F.count_if(_success()) / F.count(F.lit(1))).alias("success_rate"),
        F.avg("duration_seconds").alias("avg_duration"),
        F.max_by("logged_at", "seq").alias("last_run"),
    )
    totals = log.groupBy("job_name").agg(
        F.least(F.count(F.lit(1)), F.lit(retained)).cast("long").alias("total_runs")
    )
    per_job = recent.join(totals, "job_name").select(
        "job_name",
        F.when(F.col("success_rate") >= healthy_rate, "healthy").otherwise("warning").alias("status"),
        "success_rate", "avg_duration", "last_run", "total_runs",
    )
    empty = log.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 0).select(
        F.lit(None).cast("string").alias("job_name"),
        F.lit("no_data").alias("status"),
        F.lit(None).cast("double").alias("success_rate"),
        F.lit(None).cast("double").alias("avg_duration"),
        F.lit(None).cast("timestamp_ntz").alias("last_run"),
        F.lit(0).cast("long").alias("total_runs"),
    )
    return per_job.unionByName(empty)


def stage_performance(log: DataFrame, window: int = HEALTH_WINDOW) -> DataFrame:
    """Per job and stage, within the job's last ``window`` events."""
    return last_events(log, window).groupBy("job_name", "stage").agg(
        (F.count_if(_success()) / F.count(F.lit(1))).alias("success_rate"),
        F.avg("duration_seconds").alias("avg_duration"),
        F.count(F.lit(1)).alias("event_count"),
    )


def alert_message() -> Column:
    return F.format_string(
        "Pipeline %s health alert: success rate %.2f is below %.2f",
        F.col("job_name"), F.col("success_rate"), F.lit(HEALTHY_RATE),
    )


def health_alerts(health: DataFrame, healthy_rate: float = HEALTHY_RATE) -> DataFrame:
    """One row per job whose recent success rate is below ``healthy_rate``."""
    return health.where(F.col("success_rate") < healthy_rate).select(
        "job_name", "success_rate", alert_message().alias("message")
    )


def monitoring_report(log: DataFrame, healthy_rate: float = HEALTHY_RATE) -> DataFrame:
    """run_health plus ``alert`` (success_rate below the healthy rate)."""
    health = run_health(log, healthy_rate=healthy_rate)
    return health.withColumn(
        "alert", F.coalesce(F.col("success_rate") < healthy_rate, F.lit(False))
    )


def payload_entries(log: DataFrame) -> DataFrame:
    """One row per event and payload entry; empty payloads give no rows."""
    return log.select(
        "seq", "job_name", "stage", "status",
        F.explode("additional_info").alias("info_key", "info_value"),
    )


def latest_training_result(log: DataFrame, stage: str = "prepare_train") -> DataFrame:
    """Per job: best_model and best_auc from the payload of the job's latest
    successful training event."""
    last = log.where((F.col("stage") == stage) & _success()).groupBy("job_name").agg(
        F.max_by("additional_info", "seq").alias("_info")
    )
    return last.select(
        "job_name",
        F.try_element_at("_info", F.lit("best_model")).alias("best_model"),
        F.try_element_at("_info", F.lit("best_auc")).try_cast("double").alias("best_auc"),
    )


def run_history(log: DataFrame) -> DataFrame:
    """One row per job and run: its span, duration, outcome, and what broke it.

    Events are reduced to stages first. A stage counts with the duration of its
    last event, so a failure that is logged again with its cause counts once.
    The failed stage is the one that failed first; its error is the first line
    of the first cause that any of its events gives.
    """
    failed_at = F.when(~_success(), F.col("seq"))
    cause = F.try_element_at("additional_info", F.lit("error"))
    stages = log.groupBy("job_name", "run_id", "stage").agg(
        F.min("logged_at").alias("first_logged"), F.max("logged_at").alias("last_logged"),
        F.max_by("duration_seconds", "seq").alias("seconds"), F.min(failed_at).alias("failed_at"),
        F.min_by(cause, F.when(cause.isNotNull(), F.col("seq"))).alias("cause"),
    )
    runs = stages.groupBy("job_name", "run_id").agg(
        F.min("first_logged").alias("first_logged"), F.max("last_logged").alias("last_logged"),
        F.count(F.lit(1)).alias("stage_count"), F.sum("seconds").alias("total_seconds"),
        F.min_by(F.struct("stage", "cause"), "failed_at").alias("failed"),
    )
    return runs.select(
        "job_name", "run_id", "first_logged", "last_logged", "stage_count", "total_seconds",
        F.when(F.col("failed").isNull(), SUCCESS).otherwise("failed").alias("outcome"),
        F.col("failed.stage").alias("failed_stage"),
        F.substring_index("failed.cause", "\n", 1).alias("error"),
    )
