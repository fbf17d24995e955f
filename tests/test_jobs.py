"""Jobs: landing replaces a snapshot, the quality gate fails after writing its
report, the feature table is replaced whole, and every stage logs one event."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnwise.operators.quality import QualityGateError
from churnwise.plans.jobs import RetentionJob
from churnwise.sources import feature_store
from churnwise.sources.tables import read_current_customers, read_table


def _sources(spark, data_dir):
    return {
        "customers": read_current_customers(spark, data_dir),
        "transactions": read_table(spark, data_dir, "account_transactions"),
        "tickets": read_table(spark, data_dir, "support_tickets"),
    }


def test_quality_gate_writes_report_then_fails(spark, small_dir, scratch):
    job = RetentionJob(spark, scratch, "test_job")
    snapshot = read_current_customers(spark, small_dir).withColumn("income", F.lit(-1).cast("long"))
    with pytest.raises(QualityGateError):
        job.validate(snapshot)
    event = job.events.read().first()
    assert event.status == "failed"
    report = spark.read.parquet(event.additional_info["report"])
    assert report.count() == 18
    assert report.where("check_name = 'non_negative' AND NOT passed").count() == 1


def test_feature_table_is_replaced_whole(spark, small_dir, scratch):
    job = RetentionJob(spark, scratch, "test_job")
    src = _sources(spark, small_dir)
    stored = job.build_features(src["customers"], src["transactions"], src["tickets"]).count()
    job.build_features(src["customers"], src["transactions"], src["tickets"])
    assert job.features().count() == stored
    feature_store.write_feature_table(job.features(), job.store)  # from itself
    assert job.features().count() == stored
    assert feature_store.read_catalog(spark, job.store).count() == 9


def test_feature_catalog_reads_metadata_back(spark, small_dir, scratch):
    job = RetentionJob(spark, scratch, "test_job")
    src = _sources(spark, small_dir)
    stored = job.build_features(src["customers"], src["transactions"], src["tickets"])
    rows = {r.name: r for r in feature_store.describe_features(stored, feature_store.read_catalog(spark, job.store)).collect()}
    assert set(rows) == set(feature_store.FEATURE_CATALOG)
    assert rows["is_high_value"].type == "binary" and rows["age"].description.startswith("Years at")
    assert all(r.version == "1.0" and r.row_count == stored.count() for r in rows.values())
    assert rows["customer_id"].null_count == 0


def test_failed_stage_ends_the_run_with_its_cause(spark, small_dir, scratch):
    from churnwise.operators.quality import QualityGateError
    from churnwise.plans.jobs import DailyRunError, daily_run

    job = RetentionJob(spark, scratch, "test_job")
    sources = _sources(spark, small_dir)
    sources["customers"] = sources["customers"].withColumn("income", F.lit(-5).cast("long"))  # made up for the test
    with pytest.raises(DailyRunError) as raised:
        daily_run(spark, job, sources, read_table(spark, small_dir, "scoring_requests"))
    assert isinstance(raised.value.__cause__, QualityGateError)
    logged = [(e.stage, e.status) for e in job.events.read().orderBy("seq").collect()]
    assert logged == [("ingest", "success"), ("versioning", "success"), ("validate", "failed"), ("monitoring", "success")]
