"""Checks on tables as they are stored, scaling of constant columns, and small input rules."""

from pyspark.sql import functions as F

from churnwise.functions.columns import parse_strict_timestamp
from churnwise.operators.modeling import apply_scaler, fit_scaler
from churnwise.operators.quality import type_check
from churnwise.plans.quality_queries import dq_type_check
from churnwise.sources.feature_store import lookup
from churnwise.sources.tables import read_table


def test_type_check_reads_the_stored_types(spark, small_dir, scratch):
    customers = read_table(spark, small_dir, "customer_accounts")
    customers.drop("income").withColumn("age", F.col("age").cast("string")).write.parquet(f"{scratch}/customer_accounts.parquet")
    rows = {r.column_name: r for r in dq_type_check(spark, scratch).collect()}
    assert set(rows) == {"customer_id", "age", "churn"}
    assert not rows["age"].passed and rows["age"].actual_type == "string" and rows["churn"].passed


def test_strict_type_check_fails_on_missing_integers(spark):
    rows = spark.createDataFrame([("a", 1), ("b", None)], "customer_id string, age long")
    assert [r[3] for r in type_check(rows)] == [True, True]
    assert [r[3] for r in type_check(rows, strict=True)] == [True, False]


def test_constant_columns_scale_to_zero(spark):
    rows = spark.range(12_000, numPartitions=7).select(F.lit(3.3).alias("a"), F.lit(24.6).alias("b"), F.col("id").cast("double").alias("c"))
    scaled = apply_scaler(rows, fit_scaler(rows, ["a", "b", "c"]))
    assert scaled.agg(F.max(F.abs("a")), F.max(F.abs("b"))).first() == (0.0, 0.0)


def test_timestamp_with_a_trailing_newline_is_malformed(spark):
    row = spark.createDataFrame([("2026-01-02 03:04:05\n",)], "t string").select(parse_strict_timestamp("t")).first()
    assert row[0] is None


def test_empty_key_table_means_every_row(spark):
    rows = spark.createDataFrame([("a",), ("b",)], "customer_id string")
    assert lookup(rows, rows.limit(0)).count() == lookup(rows, []).count() == 2
    assert lookup(rows, [None, "b", "b", "x"]).count() == 1
