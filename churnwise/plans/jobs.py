"""The daily retention jobs.

A ``RetentionJob`` owns one storage folder with the job's tables:

    raw/<dataset>/snapshot_id=...   landed snapshots
    data_versions/gen=...           the data-version manifest
    stage_runs/                     the stage-event log
    feature_store/                  the feature table and its catalog
    feature_state/                  medians, code dictionaries, spend cutoff
    models/                         both models, scaler statistics, choice
    reports/, exports/              quality, model, monitoring and score output

Every stage logs exactly one event with its duration and status. Stages that
must run after a failure (versioning, monitoring) are called by the daily run
whatever happened before them.
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import lineage, quality, run_log, scoring
from churnwise.operators.features import FeatureBuild, build_customer_features
from churnwise.plans import training
from churnwise.plans.history_queries import run_summary_rows
from churnwise.sources import csv_io, feature_store, snapshots
from churnwise.sources.event_log import EventLog, manifest_table
from churnwise.sources.schemas import QUALITY_REPORT, SCORES

log = logging.getLogger("churnwise")

DEFAULT_JOB = "retention_daily"


def _stamp(moment: dt.datetime | None = None) -> str:
    return (moment or dt.datetime.now()).strftime("%Y%m%d_%H%M%S")


class RetentionJob:
    def __init__(self, spark: SparkSession, root: str, job_name: str = DEFAULT_JOB):
        self.spark = spark
        self.root = root.rstrip("/")
        self.job_name = job_name
        self.events = EventLog(spark, self.root, job_name)
        self.manifest = manifest_table(spark, self.root)

    # paths
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    @property
    def landing(self) -> str:
        return self.path("raw")

    @property
    def store(self) -> str:
        return self.path("feature_store")

    @property
    def models(self) -> str:
        return self.path("models")

    # --- ingest and versioning ------------------------------------------------------

    def ingest(self, sources: dict[str, DataFrame], snapshot_id: str | None = None) -> DataFrame:
        """Land customers, transactions and tickets as one snapshot, then
        append a manifest entry for it."""
        snapshot_id = snapshot_id or _stamp()
        with self.events.stage("ingest") as info:
            landed = snapshots.land_all(sources, self.landing, snapshot_id)
            for dataset, _, count in landed:
                info[f"rows_{dataset}"] = count
            self.record_version(snapshot_id)
        return self.spark.createDataFrame(landed, "dataset string, snapshot_id string, row_count long")

    def record_version(self, snapshot_id: str, description: str = "scheduled ingest") -> None:
        files = snapshots.landed_file_sizes(self.spark, self.landing, snapshot_id)
        listing = files.select(
            F.lit(self.job_name).alias("job_name"), "dataset", "path",
            F.col("size").alias("size_bytes"),
            F.to_timestamp_ntz(F.lit(snapshot_id), F.lit("yyyyMMdd_HHmmss")).alias("modified_at"),
        )
        created = dt.datetime.strptime(snapshot_id, "%Y%m%d_%H%M%S")
        entry = lineage.new_versions(listing, created, description)
        self.manifest.append(lineage.with_version_seq(entry, self.manifest.read()))

    def record_files(self, landed_files: DataFrame, created_at: str | None = None) -> None:
        """Add a manifest entry for the newest landed files of every job in a listing."""
        entries = lineage.new_versions(lineage.latest_files(landed_files), created_at)
        self.manifest.append(lineage.with_version_seq(entries, self.manifest.read()))

    def import_events(self, events: DataFrame) -> None:
        """Continue the run log from existing events."""
        events.write.mode("append").parquet(self.events.path)

    def import_manifest(self, versions: DataFrame) -> None:
        """Start the job's manifest from existing entries."""
        self.manifest.replace(versions)

    def versioning_report(self) -> DataFrame:
        """Summarise the manifest, write the summary, then trim the manifest."""
        with self.events.stage("versioning") as info:
            current = self.manifest.read()
            summary_path = self.path("reports", f"data_versioning_{_stamp()}")
            lineage.version_summary(current).write.mode("overwrite").parquet(summary_path)
            self.manifest.replace(lineage.version_retention(current))
            info["summary"] = summary_path
        return self.spark.read.parquet(summary_path)

    # --- validation -----------------------------------------------------------------

    def validate(self, snapshot: DataFrame, raise_on_failure: bool = True, as_stored: DataFrame | None = None) -> DataFrame:
        """Write the quality report of the current snapshot, then fail on a
        blocking check. The stage is logged as failed also where the caller
        wants the report instead of an error."""
        report_path = self.path("reports", f"data_quality_{_stamp()}")
        with self.events.stage("validate") as info:
            quality.quality_report(snapshot, as_stored=as_stored).write.mode("overwrite").parquet(report_path)
            report = self.spark.read.schema(QUALITY_REPORT).parquet(report_path)
            failures = quality.blocking_failures(report)
            info["report"] = report_path
            info["blocking_failures"] = len(failures)
            info["failed"] = bool(failures)
            if failures and raise_on_failure:
                raise quality.QualityGateError(f"blocking checks failed: {failures}")
        return report

    # --- features -------------------------------------------------------------------

    def build_features(
        self,
        snapshot: DataFrame,
        transactions: DataFrame,
        tickets: DataFrame,
        as_of: str | None = None,
        approximate: bool = False,
    ) -> DataFrame:
        """Clean, roll up, join and derive; store the table, its catalog, a
        CSV export and the learned state."""
        with self.events.stage("prepare") as info:
            build = build_customer_features(snapshot, transactions, tickets, as_of, approximate)
            feature_store.write_feature_table(build.features, self.store)
            self._write_state(build)
            build.release()
            stored = feature_store.read_feature_table(self.spark, self.store)
            export = csv_io.export_csv(stored, self.path("exports"), "customer_features")
            info["features"] = feature_store.table_dir(self.store)
            info["export"] = export
        return stored

    def _write_state(self, build: FeatureBuild) -> None:
        state = {"medians": build.medians, "spend_cutoff": build.spend_cutoff}
        self.spark.createDataFrame([(json.dumps(state),)], "state string").coalesce(1).write.mode(
            "overwrite"
        ).text(self.path("feature_state", "values"))
        build.dictionary.coalesce(1).write.mode("overwrite").parquet(self.path("feature_state", "dictionary"))

    def features(self) -> DataFrame:
        return feature_store.read_feature_table(self.spark, self.store)

    # --- training -------------------------------------------------------------------

    def train(self, max_depth: int = 10, num_trees: int = 100) -> DataFrame:
        """Train both models on the stored features, report, pick, save."""
        with self.events.stage("prepare_train") as info:
            trained = training.train_models(self.features(), max_depth=max_depth, num_trees=num_trees)
            rows = training.comparison_rows(trained)
            best = training.pick_best(rows)
            dictionary = self.spark.read.parquet(self.path("feature_state", "dictionary"))
            state = json.loads(self.spark.read.text(self.path("feature_state", "values")).first()[0])
            training.save_artifacts(
                self.spark, self.models, trained, best[0], dictionary,
                state.get("medians"), state.get("spend_cutoff"),
            )
            report = self.spark.createDataFrame(
                [r + (r[0] == best[0],) for r in rows], training.COMPARISON_SCHEMA + ", is_best boolean"
            )
            report_path = self.path("reports", f"model_performance_{_stamp()}")
            report.coalesce(1).write.mode("overwrite").parquet(report_path)
            info.update(best_model=best[0], best_auc=best[6], report=report_path)
        return self.spark.read.parquet(report_path)

    # --- scoring --------------------------------------------------------------------

    def score(self, requests: DataFrame | None = None, cut: float = scoring.DEFAULT_CUT) -> DataFrame:
        """Score requested (or all) customers with the saved best model."""
        with self.events.stage("inference") as info:
            saved = training.load_artifacts(self.spark, self.models)
            scores = scoring.risk_level(training.score(self.features(), saved, requests), cut)
            out = self.path("exports", f"inference_results_{_stamp()}")
            csv_io.write_csv(scores, out)
            written = csv_io.read_csv(self.spark, out, SCORES)
            figures = scoring.summarize_scores(written, cut)
            info.update(figures)
            info["scores"] = out
        return written

    # --- monitoring -----------------------------------------------------------------

    def monitoring_report(self, events: DataFrame | None = None) -> DataFrame:
        """Run health per job with alerts; stage performance as a side table."""
        events = self.events.read() if events is None else events
        with self.events.stage("monitoring") as info:
            stamp = _stamp()
            report_path = self.path("reports", f"pipeline_monitoring_{stamp}")
            run_log.monitoring_report(events).write.mode("overwrite").parquet(report_path)
            run_log.stage_performance(events).write.mode("overwrite").parquet(
                self.path("reports", f"stage_performance_{stamp}")
            )
            report = self.spark.read.parquet(report_path)
            alerts = run_log.health_alerts(report).collect()
            for alert in alerts:
                log.warning(alert["message"])
            info["alerts"] = len(alerts)
        return report

    def run_summary(self) -> DataFrame:
        """Write and return the summary record: current version, best model, health."""
        with self.events.stage("reports") as info:
            path = self.path("reports", f"run_summary_{_stamp()}")
            run_summary_rows(self.events.read(), self.manifest.read()).write.mode("overwrite").parquet(path)
            info["summary"] = path
        return self.spark.read.parquet(path)


class DailyRunError(RuntimeError):
    """A stage of a daily run failed. ``outcomes`` has what every stage did."""

    def __init__(self, outcomes: list[tuple[str, str, int | None]], cause: Exception):
        super().__init__(f"daily run failed: {type(cause).__name__}: {cause}")
        self.outcomes = outcomes


def daily_run(
    spark: SparkSession,
    job: RetentionJob,
    sources: dict[str, DataFrame],
    requests: DataFrame,
    snapshot_id: str | None = None,
    as_of: str | None = None,
    landed_files: DataFrame | None = None,
) -> list[tuple[str, str, int | None]]:
    """All stages of one day in order: (stage, status, row_count) for each.

    A stage is skipped once an earlier one has failed, but versioning and
    monitoring always run, and a failed versioning stops nothing. A run with a
    failed stage then raises DailyRunError from the first cause. Files listed
    in ``landed_files`` get manifest entries of their own.
    """
    snapshot_id = snapshot_id or _stamp()
    landed = lambda dataset: snapshots.read_snapshot(spark, job.landing, dataset, snapshot_id)

    def ingest() -> int:
        return sum(r["row_count"] for r in job.ingest(sources, snapshot_id).collect())

    def versioning() -> int:
        if landed_files is not None:
            job.record_files(landed_files, as_of)
        job.versioning_report()
        return job.manifest.read().count()

    def prepare_train() -> int:
        rows = job.build_features(landed("customers"), landed("transactions"), landed("tickets"), as_of).count()
        job.train()
        return rows

    stages = {
        "ingest": ingest,
        "versioning": versioning,
        "validate": lambda: job.validate(landed("customers").drop("seq")).count(),
        "prepare_train": prepare_train,
        "inference": lambda: job.score(requests).count(),
        "reports": lambda: job.run_summary().count(),
        "monitoring": lambda: job.monitoring_report().count(),
    }
    outcomes: list[tuple[str, str, int | None]] = []
    causes: list[Exception] = []
    stopped = False
    for stage, work in stages.items():
        if stopped and stage not in ("versioning", "monitoring"):
            outcomes.append((stage, "skipped", None))
            continue
        try:
            outcomes.append((stage, "success", work()))
        except Exception as exc:
            log.error("%s failed: %s", stage, exc)
            outcomes.append((stage, "failed", None))
            causes.append(exc)
            stopped = stopped or stage != "versioning"
    if causes:
        raise DailyRunError(outcomes, causes[0]) from causes[0]
    return outcomes
