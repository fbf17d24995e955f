"""Data-quality checks on the customer snapshot and on the fact deliveries.

All value checks of the report are measured in one aggregation over the
snapshot (the type check reads only the schema) and reshaped into report
rows inside Spark; only the decision "does a blocking check fail" reaches
the driver.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import parse_strict_timestamp
from churnwise.sources.schemas import CUSTOMER_SOURCE_COLUMNS

# Expected types of the checked customer columns.
TYPE_EXPECTATIONS = (
    ("customer_id", "string"),
    ("age", "bigint"),
    ("income", "bigint"),
    ("churn", "bigint"),
)
AGE_VALID_RANGE = (18, 100)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
STRING_TYPES = (T.StringType, T.CharType, T.VarcharType)
FACT_PROFILE_SCHEMA = (
    "table_name string, row_count long, repeated_id_rows long, null_key_rows long, "
    "bad_date_rows long, orphan_rows long"
)


class QualityGateError(RuntimeError):
    """A blocking quality check failed; the report was written first."""


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def null_profile(df: DataFrame, columns: Sequence[str] = CUSTOMER_SOURCE_COLUMNS) -> DataFrame:
    """(column_name, null_count) for every column, from a single aggregation."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "null_count")


def duplicate_keys(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Rows beyond the first per key; a null key counts as one value."""
    return df.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(key)))).alias("duplicate_count")
    )


def type_check(df: DataFrame, expectations=TYPE_EXPECTATIONS, strict: bool = False) -> list[tuple[str, str, str, bool]]:
    """(column_name, expected_type, actual_type, passed) from the schema of ``df``.

    Pass a table as it is stored: one read with a declared schema always has
    the declared types. Text passes for string expectations, any integer type
    for 'bigint'; a missing column gives no row. Nulls pass, but with
    ``strict`` an integer column that holds one fails, as it would in tools
    that have no missing integers.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    holed: set[str] = set()
    if strict:
        whole = [name for name, expected in expectations if expected != "string" and name in fields]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in whole]).first() if whole else {}
        holed = {c for c in whole if counts[c]}
    rows = []
    for name, expected in expectations:
        if name not in fields:
            continue
        dtype = fields[name]
        wanted = STRING_TYPES if expected == "string" else INTEGRAL_TYPES
        rows.append((name, expected, dtype.simpleString(), isinstance(dtype, wanted) and name not in holed))
    return rows


def type_check_frame(df: DataFrame, expectations=TYPE_EXPECTATIONS, strict: bool = False) -> DataFrame:
    return df.sparkSession.createDataFrame(
        type_check(df, expectations, strict),
        "column_name string, expected_type string, actual_type string, passed boolean",
    )


def non_negative(df: DataFrame, column: str = "income") -> DataFrame:
    c = F.col(column)
    return df.agg(
        F.min(c).alias(f"min_{column}"),
        F.count_if(c < 0).alias("violation_count"),
    ).withColumn("passed", F.col("violation_count") == 0)


def range_check(df: DataFrame, column: str = "age", bounds: tuple[int, int] = AGE_VALID_RANGE) -> DataFrame:
    low, high = bounds
    c = F.col(column)
    return df.agg(
        F.min(c).alias(f"min_{column}"),
        F.max(c).alias(f"max_{column}"),
        F.count_if(c.isNotNull() & ~c.between(low, high)).alias("violation_count"),
    ).withColumn("passed", F.col("violation_count") == 0)


def _report_row(check: str, column: str, value: Column, passed: Column | bool, blocking: bool) -> Column:
    passed_col = passed if isinstance(passed, Column) else F.lit(passed)
    return F.struct(
        F.lit(check).alias("check_name"),
        F.lit(column).alias("column_name"),
        value.cast("long").alias("value"),
        passed_col.alias("passed"),
        F.lit(blocking).alias("blocking"),
    )


def quality_report(
    snapshot: DataFrame,
    columns: Sequence[str] = CUSTOMER_SOURCE_COLUMNS,
    key: str = "customer_id",
    age_range: tuple[int, int] = AGE_VALID_RANGE,
    as_stored: DataFrame | None = None,
    strict_types: bool = False,
) -> DataFrame:
    """The 18-row customer report: (check_name, column_name, value, passed, blocking).

    Row count, per-column nulls and duplicate keys are informational; type
    and negative-income failures block the run; the age range is reported
    without blocking. Types are those of ``as_stored``, the same table read
    without a declared schema, if it is given.
    """
    low, high = age_range
    measures = snapshot.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in columns],
        (F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(key)))).alias("_dups"),
        F.count_if(F.col("income") < 0).alias("_neg_income"),
        F.count_if(F.col("age").isNotNull() & ~F.col("age").between(low, high)).alias("_bad_age"),
    )
    entries = [_report_row("row_count", "", F.col("_rows"), True, False)]
    entries += [_report_row("null_count", c, F.col(f"_null_{c}"), True, False) for c in columns]
    entries.append(_report_row("duplicate_keys", key, F.col("_dups"), True, False))
    for name, _expected, _actual, ok in type_check(snapshot if as_stored is None else as_stored, strict=strict_types):
        entries.append(_report_row("type", name, F.lit(0 if ok else 1), ok, True))
    entries.append(_report_row("non_negative", "income", F.col("_neg_income"), F.col("_neg_income") == 0, True))
    entries.append(_report_row("range", "age", F.col("_bad_age"), F.col("_bad_age") == 0, False))
    return measures.select(F.inline(F.array(*entries)))


def blocking_failures(report: DataFrame) -> list[tuple[str, str]]:
    """(check_name, column_name) of every failed blocking row (few rows)."""
    rows = report.where(F.col("blocking") & ~F.col("passed")).select("check_name", "column_name").collect()
    return [(r["check_name"], r["column_name"]) for r in rows]


def fact_profile(
    table_name: str,
    facts: DataFrame,
    id_column: str,
    date_column: str,
    customer_keys: DataFrame,
) -> DataFrame:
    """Delivery profile of one fact table (one row).

    Rows are first counted per customer key (combined map-side), so the
    orphan test joins one row per key against the snapshot keys instead of
    every fact row -- a key holding a large share of the rows does not skew
    the join. The two one-row aggregates (per-key totals, distinct ids) are
    read on the driver and combined there.
    """
    bad_date = parse_strict_timestamp(date_column).isNull()
    per_key = facts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(bad_date).alias("_bad")
    )
    known = customer_keys.select("customer_id").distinct().withColumn("_known", F.lit(True))
    marked = per_key.join(known, "customer_id", "left")
    keyed = marked.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("_rows"))), F.lit(0)).alias("null_key_rows"),
        F.coalesce(F.sum("_bad"), F.lit(0)).alias("bad_date_rows"),
        F.coalesce(
            F.sum(F.when(F.col("customer_id").isNotNull() & F.col("_known").isNull(), F.col("_rows"))), F.lit(0)
        ).alias("orphan_rows"),
    ).first()
    distinct_ids = facts.agg(F.count_distinct(F.col(id_column)).alias("n")).first()["n"]
    row = (
        table_name, keyed["row_count"], keyed["row_count"] - distinct_ids,
        keyed["null_key_rows"], keyed["bad_date_rows"], keyed["orphan_rows"],
    )
    return facts.sparkSession.createDataFrame([row], FACT_PROFILE_SCHEMA)
