"""Physical-plan invariants: pruning and pushdown reach the scan, no Python
runs per row, heavy aggregations combine map-side, results ignore
partitioning."""

from __future__ import annotations

import os

import pytest

from churnwise.operators import rollups
from churnwise.plans import feature_queries
from churnwise.sources.tables import read_table
from oracle import assert_same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_feature_plan(spark, small_dir):
    plan = _plan(feature_queries.customer_features(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_snapshot_filter_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(feature_queries.clip_range(spark, small_dir))
    assert "PushedFilters: [IsNotNull(snapshot_id), EqualTo(snapshot_id," in plan
    assert "ReadSchema: struct<age:bigint,snapshot_id:string,line_no:bigint>" in plan


def test_rollup_combines_before_each_shuffle(spark, small_dir):
    plan = _plan(rollups.transaction_rollup(read_table(spark, small_dir, "account_transactions")))
    assert plan.count("partial_") >= 2
    assert "Exchange hashpartitioning(transaction_id" in plan
    assert "Exchange hashpartitioning(customer_id" in plan


def test_rollup_sorts_by_a_number_before_the_key(spark, small_dir):
    """Keys that begin alike are slow to compare, so a hash of them decides first."""
    plan = _plan(rollups.transaction_rollup(read_table(spark, small_dir, "account_transactions")))
    assert "Sort [transaction_id_hash#" in plan
    assert "ObjectHashAggregate(keys=[customer_id_hash#" in plan or "ObjectHashAggregate(key=[customer_id_hash#" in plan


def test_features_ignore_partition_count(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        few = feature_queries.customer_features(spark, data_dir).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(feature_queries.customer_features(spark, data_dir), few, key=["customer_id"], rel=1e-9)


@pytest.mark.parametrize(
    "query",
    ["customer_features", "dq_fact_profile", "dq_report", "run_summary", "run_health",
     "version_summary", "stratified_split", "feature_lookup_plan"],
)
def test_no_cross_join_or_python(spark, small_dir, query):
    from churnwise.plans import history_queries, model_queries, quality_queries
    from churnwise.sources import feature_store

    if query == "feature_lookup_plan":
        feats = feature_queries.customer_features(spark, small_dir)
        df = feature_store.lookup(feats, read_table(spark, small_dir, "scoring_requests"))
    else:
        module = next(m for m in (feature_queries, quality_queries, history_queries, model_queries) if hasattr(m, query))
        df = getattr(module, query)(spark, small_dir)
    plan = _plan(df)
    for marker in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert marker not in plan
