"""The stored feature table, its catalog, and key lookups.

The table lives under one folder as Parquet; every write publishes a new
generation of it. Column descriptions ride along as column metadata (which Parquet
keeps) and are also written as a small catalog table next to it.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.sources.event_log import GenerationalTable
from churnwise.sources.schemas import CUSTOMER_FEATURES, FEATURE_COLUMNS

CATALOG_VERSION = "1.0"

# What each described column means here, its unit, and what missing data becomes: name -> (text, kind).
FEATURE_CATALOG = {
    "customer_id": ("Key of the account; one row per key", "categorical"),
    "age": ("Years at the snapshot, held within 18 to 100; the median if unknown", "numerical"),
    "income": ("Yearly income in account currency; the median if unknown", "numerical"),
    "tenure_months": ("Whole months from sign-up to the snapshot", "numerical"),
    "total_amount": ("Sum of all transactions, refunds deducted; 0 without any", "numerical"),
    "transaction_count": ("Transactions counted once per record id; 0 without any", "numerical"),
    "avg_satisfaction": ("Mean ticket rating from 1 to 5; 0 without a rated ticket", "numerical"),
    "is_high_value": ("1 if total_amount lies above the 80th percentile of all customers", "binary"),
    "has_complaints": ("1 if the customer ever opened a ticket", "binary"),
}


def table_dir(root: str) -> str:
    return f"{root.rstrip('/')}/customer_features"


def catalog_dir(root: str) -> str:
    return f"{root.rstrip('/')}/feature_catalog"


def with_descriptions(features: DataFrame) -> DataFrame:
    """Attach description and kind as column metadata."""
    out = features
    for name, (description, kind) in FEATURE_CATALOG.items():
        if name in features.columns:
            out = out.withMetadata(name, {"description": description, "type": kind})
    return out


def catalog_frame(spark: SparkSession, created: dt.datetime | None = None) -> DataFrame:
    created = created or dt.datetime.now().replace(microsecond=0)
    rows = [(n, d, k, CATALOG_VERSION, created) for n, (d, k) in FEATURE_CATALOG.items()]
    return spark.createDataFrame(
        rows, "name string, description string, type string, version string, created_date timestamp_ntz"
    )


def feature_table(spark: SparkSession, root: str) -> GenerationalTable:
    return GenerationalTable(spark, table_dir(root), CUSTOMER_FEATURES)


def write_feature_table(features: DataFrame, root: str, created: dt.datetime | None = None) -> str:
    """Replace the feature table (and its catalog) under ``root``.

    The rows become a new generation, which readers see once it is complete,
    so ``features`` may be read from the table itself.
    """
    spark = features.sparkSession
    table = feature_table(spark, root)
    table.replace(with_descriptions(features.select(*FEATURE_COLUMNS)))
    catalog_frame(spark, created).coalesce(1).write.mode("overwrite").parquet(catalog_dir(root))
    return table.current_path()


def read_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored feature table, with its column descriptions.

    Read with the stored schema (which carries the column metadata) and
    checked against the declared one, so a drifted table fails here.
    """
    path = feature_table(spark, root).current_path()
    if path is None:
        raise FileNotFoundError(f"no feature table has been written under {root}")
    stored = spark.read.parquet(path)
    found = {f.name: f.dataType for f in stored.schema.fields}
    wrong = [f.name for f in CUSTOMER_FEATURES.fields if found.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"stored feature table does not match the declared schema: {wrong}")
    return stored.select(*FEATURE_COLUMNS)


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(catalog_dir(root))


def lookup(features: DataFrame, keys: Iterable[str] | DataFrame | None) -> DataFrame:
    """Feature rows whose customer_id equals a requested key exactly.

    ``keys`` may be a list or a DataFrame with a ``customer_id`` column; an
    empty one means every row. Repeated, null and unknown keys add nothing: a
    key table is reduced to its distinct keys before a semi join, so a key
    requested very often does not skew the join.
    """
    if keys is None:
        return features
    if not isinstance(keys, DataFrame):
        keys = features.sparkSession.createDataFrame([(k,) for k in keys], "customer_id string")
    if keys.isEmpty():
        return features
    wanted = keys.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return features.join(wanted, "customer_id", "left_semi")


def describe_features(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalog of described features with a profile of the stored rows.

    Descriptions and kinds come from the stored table's column metadata;
    row and null counts of every described column come from one aggregation
    over the table. Columns: name, description, type, version, created_date,
    row_count, null_count.
    """
    described = [f for f in stored.schema.fields if "description" in (f.metadata or {})]
    meta = stored.sparkSession.createDataFrame(
        [(f.name, f.metadata["description"], f.metadata.get("type")) for f in described],
        "name string, description string, type string",
    )
    counts = stored.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f.name).isNull()).alias(f.name) for f in described],
    )
    nulls = counts.unpivot(["_rows"], [f.name for f in described], "name", "null_count")
    versions = catalog.select("name", "version", "created_date")
    return (
        meta.join(versions, "name", "left")
        .join(nulls, "name", "left")
        .select(
            "name", "description", "type", "version", "created_date",
            F.col("_rows").cast("long").alias("row_count"), F.col("null_count").cast("long"),
        )
    )
