"""What must hold of the histories over customer snapshots, whatever the data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from churnwise.operators import evaluation, history
from churnwise.operators.drift import distribution_drift
from churnwise.plans import snapshot_queries as sq
from churnwise.sources.tables import read_table


@pytest.fixture(scope="module")
def stored(spark, data_root):
    return sq.feature_history(spark, os.path.join(data_root, "sf0.01")).cache()


def test_later_data_changes_no_earlier_row(spark, data_root, stored):
    folder = os.path.join(data_root, "sf0.01")
    accounts, transactions, tickets = (read_table(spark, folder, t) for t in ("customer_accounts", "account_transactions", "support_tickets"))
    ids = history.snapshot_ids(accounts)
    until = history.snapshot_time(ids[1])
    known = [t.where(F.col("loaded_at") <= F.lit(until).cast("timestamp_ntz")) for t in (transactions, tickets)]
    build = history.point_in_time_features(accounts.where(F.col("snapshot_id") <= ids[1]), *known)
    key = ["snapshot_id", "customer_id"]
    then = build.rows.toPandas().sort_values(key, ignore_index=True)
    now = stored.where(F.col("snapshot_id") <= ids[1]).toPandas().sort_values(key, ignore_index=True)
    build.release()
    first = then["snapshot_id"] == ids[0]
    assert len(then) == len(now)
    assert then.loc[~first, "churned_next"].isna().all()
    for column in set(then.columns) - {"churned_next"}:
        exact = then[column].dtype == object or column in ("transaction_count", "is_high_value")
        same = then[column].eq(now[column]) | (then[column].isna() & now[column].isna())
        assert same.all() if exact else ((then[column] - now[column]).abs().fillna(0) <= 1e-6).all(), column
    assert then.loc[first, "churned_next"].dropna().tolist() == now.loc[first, "churned_next"].dropna().tolist()


def test_periods_restore_every_snapshot(spark, data_root):
    accounts = read_table(spark, os.path.join(data_root, "odd"), "customer_accounts")
    periods = history.customer_periods(accounts).cache()
    ids = history.snapshot_ids(accounts)
    columns = ["customer_id", *history.PERIOD_COLUMNS]
    for place, s in enumerate(ids):
        restored = periods.where((F.col("valid_from") <= s) & ((F.col("valid_to") > s) | F.col("valid_to").isNull())).select(*columns)
        expected = history.snapshot_rows(accounts, ids).where(F.col("slot") == place).select(*columns)
        assert restored.exceptAll(expected).count() == 0 == expected.exceptAll(restored).count()


def test_a_customer_who_returns_starts_a_new_period(spark):
    row = lambda snapshot, customer, line, age: (customer, age, None, "Basic", line, None, 1, 1, 1, 0, snapshot, line)
    columns = "customer_id string, age long, income long, account_type string, tenure_months long, location string, has_credit_card long, num_products long, is_active_member long, churn long, snapshot_id string, line_no long"
    rows = [row("s1", "a", 1, 30), row("s2", "b", 1, 40), row("s3", "a", 2, 30), row("s3", "a", 3, 31), row("s4", "a", 1, 30), row("s4", "b", 2, None)]
    got = history.customer_periods(spark.createDataFrame(rows, columns)).select("customer_id", "valid_from", "valid_to", "age")
    assert sorted(map(tuple, got.collect())) == [("a", "s1", "s2", 30), ("a", "s3", None, 30), ("b", "s2", "s3", 40), ("b", "s4", None, None)]
    assert history.customer_periods(spark.createDataFrame([], columns)).collect() == []


def test_drift_of_equal_disjoint_and_swapped_rows(spark):
    rows = [(s, float(v) * 10**s, t) for s, t in ((0, "a"), (1, "b")) for v in range(-1, 50) if s == 0 or v > 5]
    table = spark.createDataFrame(rows, "slot int, v double, t string").withColumn("same", F.pmod("v", F.lit(1)))
    distance = lambda df: {r["column_name"]: r["distance"] for r in distribution_drift(df, ["v", "same"], ["t"]).collect()}
    there, back = distance(table), distance(table.withColumn("slot", 1 - F.col("slot")))
    assert there["t"] == pytest.approx(1) and there["same"] == 0
    assert there == pytest.approx(back)
    # 60 and more against at most 49: no common range
    assert there["v"] == 1
    assert distance(table.where("slot = 0")) == {}


def test_backtest_metrics_match_the_stored_predictions(spark, stored, scratch):
    path = f"{scratch}/predictions"
    report = {r["model"]: r for r in sq.backtest(stored, path).collect()}
    assert set(report) == {"logistic_regression", "random_forest"}
    for name, row in report.items():
        scored = spark.read.parquet(path).where(F.col("model") == name)
        assert scored.count() == row["test_rows"] and scored.where("churn = 1").count() == row["test_positives"]
        assert scored.where("prediction = churn").count() / row["test_rows"] == pytest.approx(row["accuracy"])
        assert evaluation.roc_auc(scored) == pytest.approx(row["auc"]) and 0 < row["auc"] <= 1
    assert spark.read.parquet(path).select("snapshot_id").distinct().count() == 1


def test_backtest_without_a_class_has_no_metrics(spark, stored, scratch):
    for row in sq.backtest(stored.where("churned_next = 0"), f"{scratch}/none").collect():
        assert row["train_rows"] > 0 and row["train_positives"] == 0 and row["auc"] is None and row["accuracy"] is None
    assert [r["test_rows"] for r in sq.backtest(stored.limit(0), f"{scratch}/empty").collect()] == [0, 0]


def test_a_failure_logged_twice_counts_once(spark):
    """A made-up run whose second stage fails, is logged again with its cause, and is followed by a report."""
    from churnwise.operators.run_log import run_history

    events = [
        (1, "ingest", 2.0, "success", {}), (2, "validate", 5.0, "failed", {}),
        (3, "validate", 6.0, "failed", {"error": "bad rows\nline two"}), (4, "monitoring", None, "success", {}),
    ]
    log = spark.createDataFrame(events, "seq long, stage string, duration_seconds double, status string, additional_info map<string,string>")
    row = run_history(log.select("*", F.lit("j").alias("job_name"), F.lit("r").alias("run_id"), F.lit("2026-01-01").cast("timestamp_ntz").alias("logged_at"))).first()
    assert (row["stage_count"], row["total_seconds"], row["outcome"], row["failed_stage"], row["error"]) == (3, 8.0, "failed", "validate", "bad rows")


def test_cleanup_plan_names_all_four_states(spark):
    from churnwise.operators.lineage import cleanup_plan

    listing = spark.createDataFrame(
        [(f"raw/j/customers/{n}.csv", "j", "customers", size, n) for n, size in (("a", 1), ("b", 2), ("c", 3), ("d", 4))],
        "path string, job_name string, dataset string, size_bytes long, modified_at string")
    files = [("customers", f"raw/j/customers/{n}.csv", size) for n, size in (("a", 1), ("b", 9), ("gone", 5))] + [("customers", None, 1)]
    manifest = spark.createDataFrame([(1, "j", "v1", files)], "version_seq long, job_name string, version_id string, files array<struct<type:string,path:string,size:long>>")
    got = {r["path"][len("raw/j/customers/"):-4]: (r["state"], r["purgeable"]) for r in cleanup_plan(listing, manifest).collect()}
    assert got == {"a": ("intact", False), "b": ("altered", False), "c": ("unlisted", True), "d": ("unlisted", False), "gone": ("missing", False)}
