"""Shared steps of the corpus operators: reading inputs, hash slices and stored intermediate tables."""

from __future__ import annotations

from contextlib import AbstractContextManager

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from churnwise.session import new_work_dir, setting


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def slice_count(spark: SparkSession) -> int:
    """Into how many hash slices packed keys are dealt.

    It follows spark.sql.shuffle.partitions, which is sized with the input, so
    that one slice stays a small part of a task's memory.
    """
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Jobs that run inside hand long rows to Python in batches of about 8 MB.

    A batch lies in memory several times over, in the executor and in its
    Python worker; Spark's own limit is 64 MB.
    """
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def shuffles_removed(spark: SparkSession) -> AbstractContextManager[None]:
    """Jobs that run inside remove their shuffle files as soon as they end."""
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def gathered(df: DataFrame) -> pa.Table:
    """A small table, read at once; its shuffle files go with it."""
    with shuffles_removed(df.sparkSession):
        return df.toArrow()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table into a new shared folder and read it back.

    This cuts the lineage: later stages survive a lost executor without
    computing the table again. Shuffle files behind the table go at once.
    """
    path = new_work_dir(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def squeeze(data: bytes) -> bytes:
    """Packed columns for a shuffle, whose own compression does not shorten frequent bytes."""
    return zstandard.ZstdCompressor(level=1).compress(data)


def unsqueeze(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)
