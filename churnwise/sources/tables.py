"""Readers for the input tables with their declared schemas.

A data folder holds one Parquet dataset per table (``<folder>/<name>.parquet``,
a file or a directory of part files). Reads are lazy: projections and filters
applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.sources.schemas import INPUT_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema."""
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def current_snapshot_id(snapshots: DataFrame) -> str | None:
    """The snapshot id that sorts last (text comparison).

    One small aggregate; on a snapshot-partitioned layout it touches only the
    partition column.
    """
    return snapshots.agg(F.max("snapshot_id").alias("s")).first()["s"]


def snapshot_filter(snapshot_id: str | None) -> Column:
    if snapshot_id is None:
        return F.lit(False)
    return F.col("snapshot_id") == F.lit(snapshot_id)


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Rows of the current snapshot only.

    The id is resolved first so the filter is a literal: it is pushed into
    the Parquet scan, and on a layout partitioned by ``snapshot_id`` only the
    chosen partition's files are listed and read.
    """
    return snapshots.where(snapshot_filter(current_snapshot_id(snapshots)))


def read_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_snapshot(read_table(spark, data_dir, "customer_accounts"))
