"""Recorded input/output pairs of the daily job: run log, manifest, metrics."""

from __future__ import annotations

import datetime as dt

import pytest

from churnwise.operators import evaluation, lineage, run_log
from churnwise.sources.schemas import DATA_VERSIONS, STAGE_RUNS

# Sixteen logged stage events in order: (stage, status, duration seconds).
EVENTS = [
    *[("data_ingestion", "failed", d) for d in (0.0132, 0.0138, 0.0078, 0.0091, 0.0134, 0.0146, 0.0047, 0.0054)],
    ("data_ingestion", "success", 10.0884),
    ("data_versioning_summary", "success", 0.0027),
    ("data_preparation_training", "success", 5.9104),
    ("monitoring_summary", "success", 0.0022),
    ("data_ingestion", "success", 5.1656),
    ("data_versioning_summary", "success", 0.0052),
    ("data_preparation_training", "success", 6.7543),
    ("inference", "success", 0.0114),
]


def _log(spark, n):
    start = dt.datetime(2025, 8, 24, 15, 0)
    rows = [
        (i + 1, "pipeline", "run", start + dt.timedelta(minutes=i), stage, dur, status, {})
        for i, (stage, status, dur) in enumerate(EVENTS[:n])
    ]
    return spark.createDataFrame(rows, STAGE_RUNS)


def test_health_after_eleven_events(spark):
    log = _log(spark, 11)
    h = run_log.run_health(log).first()
    assert h.status == "warning" and h.total_runs == 11
    assert h.success_rate == pytest.approx(0.3)
    assert h.avg_duration == pytest.approx(1.61, abs=0.01)
    per_stage = {r.stage: r for r in run_log.stage_performance(log).collect()}
    assert per_stage["data_ingestion"].success_rate == pytest.approx(0.125)
    assert per_stage["data_ingestion"].avg_duration == pytest.approx(1.27, abs=0.01)
    assert per_stage["data_ingestion"].event_count == 8
    assert per_stage["data_versioning_summary"].event_count == 1
    assert per_stage["data_preparation_training"].avg_duration == pytest.approx(5.91, abs=0.01)
    assert run_log.health_alerts(run_log.run_health(log)).count() == 1


def test_health_after_all_sixteen_is_exactly_healthy(spark):
    h = run_log.run_health(_log(spark, 16)).first()
    assert h.success_rate == pytest.approx(0.8) and h.status == "healthy"
    assert run_log.health_alerts(run_log.run_health(_log(spark, 16))).count() == 0


def test_retention_limits(spark):
    start = dt.datetime(2025, 1, 1)
    many = spark.createDataFrame(
        [(i, "j", "r", start, "ingest", 1.0, "success", {}) for i in range(101)], STAGE_RUNS
    )
    kept = run_log.retain_events(many)
    assert kept.count() == 100 and kept.agg({"seq": "min"}).first()[0] == 1
    files = [("customers", "p", 1)]
    versions = spark.createDataFrame(
        [(i, "j", f"v{i}", start, "scheduled ingest", files) for i in range(11)], DATA_VERSIONS
    )
    assert lineage.version_retention(versions).count() == 10


def test_manifest_summary(spark):
    files = [("customers", "a", 451173), ("transactions", "b", 14456225), ("tickets", "c", 435107)]
    versions = spark.createDataFrame(
        [(1, "j", "v20250824_150654", dt.datetime(2025, 8, 24, 15, 6, 54), "d", files),
         (2, "j", "v20250824_151104", dt.datetime(2025, 8, 24, 15, 11, 4), "d", files)],
        DATA_VERSIONS,
    )
    rows = lineage.version_summary(versions).orderBy("recent_rank").collect()
    assert rows[0].current_version_id == "v20250824_151104" and rows[0].total_versions == 2
    assert all(r.file_count == 3 and round(r.total_mb, 2) == 14.63 for r in rows)


@pytest.mark.parametrize(
    "tp,fp,fn,tn,acc,prec,rec,f1",
    [(255, 140, 390, 1215, 0.7350, 0.6456, 0.3953, 0.4904), (281, 178, 364, 1177, 0.7290, 0.6122, 0.4357, 0.5091)],
)
def test_class_one_metrics_from_confusion_counts(spark, tp, fp, fn, tn, acc, prec, rec, f1):
    rows = [(1, 1)] * tp + [(0, 1)] * fp + [(1, 0)] * fn + [(0, 0)] * tn
    m = evaluation.class_one_metrics(spark.createDataFrame(rows, "churn long, prediction int")).first()
    assert (round(m.accuracy, 4), round(m.precision, 4), round(m.recall, 4), round(m.f1, 4)) == (acc, prec, rec, f1)
