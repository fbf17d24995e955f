"""Where the saved models for an input folder live, within one application.

A training job records the folder of its saved models and of the feature
table they were trained on; scoring then loads exactly those instead of
training again. Entries are per Spark application and state of the input
tables, so neither another build of the code nor a new delivery ever gets
models of the past.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from churnwise.session import table_state
from churnwise.sources.tables import table_path

TRAINED_ON = ("customer_accounts", "account_transactions", "support_tickets")


@dataclass(frozen=True)
class SavedRun:
    models: str
    feature_store: str


_runs: dict[tuple, SavedRun] = {}


def data_state(spark: SparkSession, data_dir: str) -> tuple:
    """Names the application, the folder, and what its training tables hold at present."""
    tables = tuple(table_state(spark, table_path(data_dir, name)) for name in TRAINED_ON)
    return spark.sparkContext.applicationId, data_dir.rstrip("/"), tables


def remember(spark: SparkSession, data_dir: str, models: str, feature_store: str) -> None:
    _runs[data_state(spark, data_dir)] = SavedRun(models, feature_store)


def recall(spark: SparkSession, data_dir: str) -> SavedRun | None:
    return _runs.get(data_state(spark, data_dir))
