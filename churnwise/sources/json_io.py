"""JSON logs: the run log and the manifest as nested JSON records.

One record per line keeps the files splittable, so a long history is read by
many tasks; a declared schema keeps nested payloads typed (a map of strings
for event payloads, an array of structs for manifest files) instead of
inferring them from a sample. A history kept as one document, an object that
holds a list of records, can be read too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.sources.schemas import DATA_VERSIONS, STAGE_RUNS


def write_json_lines(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").json(path)
    return path


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType, mode: str = "FAILFAST") -> DataFrame:
    """Read JSON records with ``schema``; a malformed record fails the read."""
    return spark.read.schema(schema).option("mode", mode).json(path)


def read_json_document(
    spark: SparkSession, path: str, schema: T.StructType, records: str, mode: str = "FAILFAST"
) -> DataFrame:
    """Read the records that each JSON document at ``path`` lists under the key ``records``.

    A document without the key, or with an empty list, has no records. One
    task reads a whole document, so long histories belong in JSON lines.
    """
    document = T.StructType([T.StructField(records, T.ArrayType(schema))])
    found = spark.read.schema(document).option("mode", mode).option("multiLine", True).json(path)
    return found.select(F.inline(records))


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    return read_json_lines(spark, path, STAGE_RUNS)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return read_json_lines(spark, path, DATA_VERSIONS)
