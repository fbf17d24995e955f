"""Run-log and data-version queries over a folder of input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import lineage, run_log
from churnwise.sources.tables import read_table

CATALOG_VERSION = "1.0"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stage_runs")


def _manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "data_versions")


# --- run log ------------------------------------------------------------------------

def run_log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_log.retain_events(_log(spark, data_dir))


def _last_n_sql(table: str, n: int, order: str = "seq") -> str:
    return f"""(SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY {order} DESC) AS rn FROM {table}
) WHERE rn <= {n})"""


RUN_LOG_RETENTION_SQL = f"SELECT * FROM {_last_n_sql('stage_runs', 100)}"


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_log.run_health(_log(spark, data_dir))


RUN_HEALTH_SQL = f"""
WITH recent AS {_last_n_sql('stage_runs', 10)},
h AS (
  SELECT job_name, count_if(status = 'success') / count(*) AS success_rate,
         avg(duration_seconds) AS avg_duration, arg_max(logged_at, seq) AS last_run
  FROM recent GROUP BY job_name
),
t AS (SELECT job_name, least(count(*), 100) AS total_runs FROM stage_runs GROUP BY job_name)
SELECT h.job_name, CASE WHEN success_rate >= 0.8 THEN 'healthy' ELSE 'warning' END AS status,
       success_rate, avg_duration, last_run, total_runs::BIGINT AS total_runs
FROM h JOIN t USING (job_name)
UNION ALL
SELECT NULL, 'no_data', NULL, NULL, NULL, 0 WHERE (SELECT count(*) FROM stage_runs) = 0"""


def stage_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_log.stage_performance(_log(spark, data_dir))


STAGE_PERFORMANCE_SQL = f"""
SELECT job_name, stage, count_if(status = 'success') / count(*) AS success_rate,
       avg(duration_seconds) AS avg_duration, count(*) AS event_count
FROM {_last_n_sql('stage_runs', 10)} GROUP BY job_name, stage"""


def health_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_log.health_alerts(run_log.run_health(_log(spark, data_dir)))


def monitoring_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_log.monitoring_report(_log(spark, data_dir))


MONITORING_REPORT_SQL = f"""
WITH rh AS ({RUN_HEALTH_SQL})
SELECT *, coalesce(success_rate < 0.8, false) AS alert FROM rh"""


def run_log_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_log.payload_entries(_log(spark, data_dir))


RUN_LOG_PAYLOAD_SQL = """
SELECT seq, job_name, stage, status, e.key AS info_key, e.value AS info_value
FROM (SELECT *, unnest(map_entries(additional_info)) AS e FROM stage_runs)"""


def run_summary_rows(log: DataFrame, manifest: DataFrame) -> DataFrame:
    """One record per job seen in either table."""
    jobs = log.select("job_name").union(manifest.select("job_name")).distinct()
    health = run_log.run_health(log).where(F.col("job_name").isNotNull())
    return (
        jobs.join(lineage.current_versions(manifest), "job_name", "left")
        .join(run_log.latest_training_result(log), "job_name", "left")
        .join(health.select("job_name", "status", "success_rate"), "job_name", "left")
        .select(
            "job_name", "current_version_id", "best_model", "best_auc",
            F.lit(CATALOG_VERSION).alias("catalog_version"),
            F.coalesce(F.col("status"), F.lit("no_data")).alias("status"),
            "success_rate",
        )
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_summary_rows(_log(spark, data_dir), _manifest(spark, data_dir))


RUN_SUMMARY_SQL = f"""
WITH jobs AS (SELECT job_name FROM stage_runs UNION SELECT job_name FROM data_versions),
cv AS (SELECT job_name, arg_max(version_id, version_seq) AS current_version_id FROM data_versions GROUP BY 1),
tr AS (
  SELECT job_name, arg_max(additional_info, seq) AS info FROM stage_runs
  WHERE stage = 'prepare_train' AND status = 'success' GROUP BY 1
),
rh AS ({RUN_HEALTH_SQL})
SELECT jobs.job_name, cv.current_version_id, tr.info['best_model'] AS best_model,
       TRY_CAST(tr.info['best_auc'] AS DOUBLE) AS best_auc, '1.0' AS catalog_version,
       coalesce(rh.status, 'no_data') AS status, rh.success_rate
FROM jobs LEFT JOIN cv USING (job_name) LEFT JOIN tr USING (job_name)
LEFT JOIN rh ON rh.job_name = jobs.job_name"""


# --- versions and landed files ------------------------------------------------------

def latest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.latest_files(read_table(spark, data_dir, "landed_files"))


LATEST_FILES_SQL = """
SELECT job_name, dataset, arg_max(path, (modified_at, path)) AS path,
       arg_max(size_bytes, (modified_at, path)) AS size_bytes, max(modified_at) AS modified_at
FROM landed_files WHERE suffix(path, '.csv') GROUP BY job_name, dataset"""


def version_manifest(
    spark: SparkSession,
    data_dir: str,
    created_at: str | dt.datetime | None = None,
    description: str = "scheduled ingest",
) -> DataFrame:
    latest = lineage.latest_files(read_table(spark, data_dir, "landed_files"))
    return lineage.new_versions(latest, created_at, description)


VERSION_MANIFEST_SQL = f"""
WITH lf AS ({LATEST_FILES_SQL})
SELECT job_name, 'v20260501_000000' AS version_id, TIMESTAMP '2026-05-01 00:00:00' AS created_at,
       'scheduled ingest' AS description,
       list({{'type': dataset, 'path': path, 'size': size_bytes}}
            ORDER BY CASE dataset WHEN 'customers' THEN 0 WHEN 'transactions' THEN 1
                                  WHEN 'tickets' THEN 2 ELSE 3 END, dataset) AS files
FROM lf GROUP BY job_name"""


def version_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.version_summary(_manifest(spark, data_dir))


VERSION_SUMMARY_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY version_seq DESC) AS recent_rank
  FROM data_versions
),
t AS (
  SELECT job_name, arg_max(version_id, version_seq) AS current_version_id, count(*) AS total_versions
  FROM data_versions GROUP BY 1
)
SELECT r.job_name, recent_rank::INTEGER AS recent_rank, version_seq, version_id,
       len(files)::INTEGER AS file_count,
       coalesce(list_sum([coalesce(f.size, 0) FOR f IN files]), 0) / 1048576.0 AS total_mb,
       current_version_id, total_versions
FROM r JOIN t USING (job_name) WHERE recent_rank <= 5"""


def version_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.version_retention(_manifest(spark, data_dir))


VERSION_RETENTION_SQL = f"SELECT * FROM {_last_n_sql('data_versions', 10, 'version_seq')}"


def landing_cleanup_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which versioned files are missing or altered, and which landed files can go; deletes nothing."""
    return lineage.cleanup_plan(read_table(spark, data_dir, "landed_files"), _manifest(spark, data_dir))


LANDING_CLEANUP_PLAN_SQL = f"""
WITH kept AS {_last_n_sql('data_versions', 10, 'version_seq')},
files AS (SELECT version_seq, f.path AS path, f.size AS size FROM (SELECT version_seq, unnest(files) AS f FROM kept)),
named AS (
  SELECT path, count(DISTINCT version_seq) AS version_count,
         max(size) FILTER (version_seq = last_seq) AS listed_size
  FROM (SELECT *, max(version_seq) OVER (PARTITION BY path) AS last_seq FROM files) WHERE path IS NOT NULL GROUP BY path
),
newest AS ({LATEST_FILES_SQL}),
landed AS (SELECT path, size_bytes FROM landed_files)
SELECT coalesce(l.path, n.path) AS path, coalesce(version_count, 0) AS version_count, listed_size, l.size_bytes AS landed_size,
       CASE WHEN l.path IS NULL THEN 'missing' WHEN n.path IS NULL THEN 'unlisted'
            WHEN listed_size = l.size_bytes THEN 'intact' ELSE 'altered' END AS state,
       n.path IS NULL AND l.path NOT IN (SELECT path FROM newest) AS purgeable
FROM landed l FULL JOIN named n ON l.path = n.path"""


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_log.run_history(_log(spark, data_dir))


RUN_HISTORY_SQL = """
WITH stages AS (
  SELECT job_name, run_id, stage, arg_max_null(duration_seconds, seq) AS seconds FROM stage_runs GROUP BY ALL
),
spans AS (
  SELECT job_name, run_id, min(logged_at) AS first_logged, max(logged_at) AS last_logged, count(DISTINCT stage) AS stage_count,
         arg_min(stage, seq) FILTER (status <> 'success') AS failed_stage
  FROM stage_runs GROUP BY ALL
),
causes AS (
  SELECT s.job_name, s.run_id, arg_min(additional_info['error'], seq) AS cause
  FROM stage_runs r JOIN spans s ON r.job_name = s.job_name AND r.run_id = s.run_id AND r.stage = s.failed_stage
  WHERE additional_info['error'] IS NOT NULL GROUP BY ALL
)
SELECT s.job_name, s.run_id, first_logged, last_logged, stage_count,
       (SELECT sum(seconds) FROM stages t WHERE t.job_name = s.job_name AND t.run_id = s.run_id) AS total_seconds,
       CASE WHEN failed_stage IS NULL THEN 'success' ELSE 'failed' END AS outcome,
       failed_stage, split_part(cause, chr(10), 1) AS error
FROM spans s LEFT JOIN causes c ON s.job_name = c.job_name AND s.run_id = c.run_id"""
