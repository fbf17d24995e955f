"""Edge cases of the operators on small rows built in the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnwise.functions.columns import days_between, parse_strict_timestamp
from churnwise.operators import cleaning, evaluation, features, quality, quantiles, rollups, run_log, scoring
from churnwise.sources import feature_store
from churnwise.sources.schemas import ACCOUNT_TRANSACTIONS, SUPPORT_TICKETS


def _values(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def test_exact_median_and_quantile(spark):
    df = _values(spark, [1.0, 2.0, 3.0, 10.0, None])
    got = quantiles.exact_quantiles(df, {"x": [0.5, 0.8]})
    assert got[("x", 0.5)] == pytest.approx(2.5)
    assert got[("x", 0.8)] == pytest.approx(5.8)


def test_quantile_of_empty_column_is_none(spark):
    assert quantiles.exact_quantile(_values(spark, [None, None]), "x", 0.5) is None


def test_population_deviation_in_scaler(spark):
    from churnwise.operators.modeling import fit_scaler

    stats = fit_scaler(_values(spark, [1.0, 2.0, 3.0, 10.0]), ["x"])
    assert stats.stds["x"] == pytest.approx(3.5355, abs=1e-4)


def test_dedupe_keeps_lowest_line_and_null_key_is_one_value(spark):
    rows = spark.createDataFrame(
        [("A", 1, 10), ("A", 2, 20), (None, 3, 30), (None, 4, 40)],
        "customer_id string, line_no long, age long",
    )
    assert quality.duplicate_keys(rows).first()["duplicate_count"] == 2
    kept = {(r.customer_id, r.line_no) for r in cleaning.dedupe_keep_first(rows).collect()}
    assert kept == {("A", 1), (None, 3)}


def test_clip_keeps_null(spark):
    rows = spark.createDataFrame([(v,) for v in [17, 18, 80, 81, None]], "age long")
    assert [r.age for r in cleaning.clip_range(rows).collect()] == [18, 18, 80, 80, None]


def test_label_codes_follow_code_point_order(spark):
    rows = spark.createDataFrame(
        [(v, "x") for v in ["a", "NATION_2", "B", "NATION_10", None]], "account_type string, location string"
    )
    codes = {r.value: r.code for r in cleaning.label_encode_dictionary(rows).where("column_name = 'account_type'").collect()}
    assert codes == {"a": 3, "NATION_2": 2, "B": 0, "NATION_10": 1}


def test_days_between_rounds_down_on_elapsed_time(spark):
    rows = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 23, 0),), (dt.datetime(2024, 1, 2, 3, 0),)], "ts timestamp_ntz"
    )
    got = [r.d for r in rows.select(days_between("ts", "2024-01-02 01:00:00").alias("d")).collect()]
    assert got == [0, -1]


@pytest.mark.parametrize(
    "text,ok",
    [("2024-02-29 10:00:00", True), ("2025-02-29 10:00:00", False), ("2024-01-01 23:59:60", False),
     ("2025-13-41 25:61:00", False), ("", False), ("N/A", False), (" 2024-01-01 10:00:00", False),
     ("2024-01-01 24:00:00", False), (None, False)],
)
def test_strict_timestamp(spark, text, ok):
    row = spark.createDataFrame([(text,)], "s string").select(parse_strict_timestamp("s").alias("t")).first()
    assert (row.t is not None) == ok


def _tx(spark, rows):
    loaded = dt.datetime(2025, 1, 1)
    full = [(f"TX{i:012d}", c, d, a, t, m, loaded + dt.timedelta(minutes=i)) for i, (c, d, a, t, m) in enumerate(rows)]
    return spark.createDataFrame(full, ACCOUNT_TRANSACTIONS)


def test_rollup_single_and_all_null_amounts(spark):
    tx = _tx(spark, [
        ("C1", "2025-01-01 00:00:00", 5.0, "Purchase", "Home"),
        ("C2", "2025-01-01 00:00:00", None, None, None),
        ("C2", "bad", None, None, None),
    ])
    got = {r.customer_id: r for r in rollups.transaction_rollup(tx).collect()}
    assert got["C1"].amount_std == 0.0 and got["C1"].transaction_count == 1
    assert got["C2"].total_amount == 0.0 and got["C2"].transaction_count == 0
    assert got["C2"].avg_amount is None and got["C2"].most_frequent_type == "Purchase"
    assert got["C2"].unique_merchants == 0


def test_mode_ties_go_to_smallest(spark):
    types = ["b", "a", "c", "c", "a", "b"]
    tx = _tx(spark, [("C1", "2025-01-01 00:00:00", 1.0, t, "M") for t in types])
    assert rollups.transaction_rollup(tx).first().most_frequent_type == "a"


def test_redelivery_counts_once_with_first_values(spark):
    base = ("TX1", "C1", "2025-01-01 00:00:00", 10.0, "Purchase", "Home")
    rows = [base + (dt.datetime(2025, 1, 1, 1),), base[:3] + (99.0,) + base[4:] + (dt.datetime(2025, 3, 1),)]
    tx = spark.createDataFrame(rows, ACCOUNT_TRANSACTIONS)
    r = rollups.transaction_rollup(tx).first()
    assert r.transaction_count == 1 and r.total_amount == 10.0


def test_customer_without_facts_and_orphan_fact(spark):
    clean = spark.createDataFrame(
        [("C1", 30.0, 100.0, "Basic", 5, "X", 1, -1, 1, 0, 0, 0)],
        "customer_id string, age double, income double, account_type string, tenure_months long, "
        "location string, has_credit_card long, num_products long, is_active_member long, churn long, "
        "account_type_encoded long, location_encoded long",
    )
    tx = rollups.transaction_rollup(_tx(spark, [("ORPHAN", "2025-01-01 00:00:00", 1.0, "Purchase", "M")]))
    tickets = spark.createDataFrame([], SUPPORT_TICKETS)
    filled = features.joined_measures(clean, tx, rollups.support_rollup(tickets))
    out = features.derive_features(filled, features.spend_cutoff(filled)).collect()
    assert len(out) == 1
    r = out[0]
    assert r.total_amount == 0.0 and r.transaction_count == 0 and r.most_frequent_type is None
    assert r.total_tickets == 0 and r.avg_satisfaction == 0.0
    assert r.income_per_product is None
    assert r.is_high_value == 0 and r.is_recent_customer == 1 and r.has_complaints == 0


def test_empty_support_gives_four_columns(spark):
    out = rollups.support_rollup(spark.createDataFrame([], SUPPORT_TICKETS))
    assert out.columns == ["customer_id", "total_tickets", "avg_resolution_time", "avg_satisfaction"]
    assert out.count() == 0


def test_equal_spend_flags_nobody(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "total_amount double")
    cut = features.spend_cutoff(df)
    assert df.select(features.is_high_value(cut)).where("is_high_value = 1").count() == 0


def test_recent_flag(spark):
    df = spark.createDataFrame([(11,), (12,), (None,)], "tenure_months long")
    assert [r[0] for r in df.select(features.is_recent_customer()).collect()] == [1, 0, 0]


def test_income_zero_passes_negative_fails(spark):
    ok = spark.createDataFrame([(0,), (5,)], "income long")
    bad = spark.createDataFrame([(-1,), (5,)], "income long")
    assert quality.non_negative(ok).first().passed
    assert not quality.non_negative(bad).first().passed


def test_lookup_keys(spark):
    feats = spark.createDataFrame([("C1", 1), ("C2", 2)], "customer_id string, v int")
    assert feature_store.lookup(feats, []).count() == 2
    assert feature_store.lookup(feats, ["C1", "C1", "C9"]).count() == 1
    assert feature_store.lookup(feats, [None]).count() == 0
    keys = spark.createDataFrame([("C1",), ("C1",), (None,), ("c1",)], "customer_id string")
    assert feature_store.lookup(feats, keys).count() == 1


def test_half_is_low_risk_and_no_positive_predictions(spark):
    scores = spark.createDataFrame([(0.5, 1, 0), (0.2, 0, 0)], "churn_probability double, churn long, prediction int")
    assert scoring.risk_level(scores).first().risk_level == "Low"
    report = {r.class_label: r for r in evaluation.classification_report(scores).collect()}
    assert report["1"].precision == 0.0 and report["1"].recall == 0.0


def test_score_summary_golden_and_empty_is_error(spark):
    scores = _values(spark, [0.23, 0.78, 0.45, 0.12, 0.67], "churn_probability")
    got = scoring.summarize_scores(scores)
    assert got["customers_scored"] == 5 and got["high_risk_customers"] == 2
    assert got["avg_churn_probability"] == pytest.approx(0.45)
    with pytest.raises(scoring.NothingScoredError):
        scoring.summarize_scores(scores.where(F.lit(False)))


def test_auc_ties_count_half(spark):
    scored = spark.createDataFrame([(0.5, 1), (0.5, 0), (0.9, 1), (0.1, 0)], "probability double, churn long")
    assert evaluation.roc_auc(scored) == pytest.approx((1 + 1 + 1 + 0.5) / 4)


def test_auc_without_a_class_is_none(spark):
    scored = spark.createDataFrame([(0.5, 1), (0.7, 1)], "probability double, churn long")
    assert evaluation.roc_auc(scored) is None


def test_best_model_tie_goes_to_first(spark):
    metrics = spark.createDataFrame(
        [("b", 2, 0.7, 0.9), ("a", 1, 0.7, 0.8)], "model string, model_order int, auc double, accuracy double"
    )
    assert evaluation.best_model(metrics).first().model == "a"


def test_empty_run_log_is_no_data(spark):
    from churnwise.sources.schemas import STAGE_RUNS

    health = run_log.run_health(spark.createDataFrame([], STAGE_RUNS)).collect()
    assert len(health) == 1 and health[0].status == "no_data" and health[0].total_runs == 0
    assert run_log.health_alerts(run_log.run_health(spark.createDataFrame([], STAGE_RUNS))).count() == 0


def test_days_between_ignores_session_time_zone(spark):
    rows = spark.createDataFrame(
        [(dt.datetime(2024, 3, 9, 2, 30),), (dt.datetime(2024, 11, 3, 1, 30, 0, 250),)], "ts timestamp_ntz"
    )
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r.d for r in rows.select(days_between("ts", "2024-03-10 02:30:00").alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1, -238]


def test_auc_matches_pair_count_on_clustered_scores(spark):
    import random

    rng = random.Random(7)
    rows = [(round(0.5 + rng.random() * 1e-3, 6) if i % 3 else rng.random(), i % 2) for i in range(3000)]
    scored = spark.createDataFrame(rows, "probability double, churn long")
    pos = [s for s, y in rows if y == 1]
    neg = sorted(s for s, y in rows if y == 0)
    import bisect

    wins = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p)) for p in pos)
    assert evaluation.roc_auc(scored, scores_per_bucket=100) == pytest.approx(wins / (len(pos) * len(neg)), rel=1e-12)
