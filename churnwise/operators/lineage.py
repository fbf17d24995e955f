"""Data lineage: landed raw files and the data-version manifest.

The manifest is an append-only table of entries (one per versioning step),
each listing the newest landed file of every dataset at that time. Queries
here read it like any other table; "current" is the highest ``version_seq``
of a job, and trimming keeps the newest entries without deleting any data
file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import as_of_literal
from churnwise.operators.run_log import last_events

# Order of datasets inside a manifest entry.
DATASET_ORDER = ("customers", "transactions", "tickets")
SUMMARY_ENTRIES = 5
RETAINED_VERSIONS = 10
BYTES_PER_MB = 1024 * 1024


def latest_files(listing: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Newest file ending exactly in ``suffix`` per (job_name, dataset).

    Latest ``modified_at`` wins, ties to the greatest path. A grouped
    ``max_by`` (combined map-side), not a sort of the listing.
    """
    files = listing.where(F.col("path").endswith(suffix))
    best = files.groupBy("job_name", "dataset").agg(
        F.max_by(
            F.struct("path", "size_bytes", "modified_at"), F.struct("modified_at", "path")
        ).alias("_f")
    )
    return best.select("job_name", "dataset", "_f.path", "_f.size_bytes", "_f.modified_at")


def _dataset_rank(dataset: Column) -> Column:
    rank = F.lit(len(DATASET_ORDER))
    for i, name in reversed(list(enumerate(DATASET_ORDER))):
        rank = F.when(dataset == name, F.lit(i)).otherwise(rank)
    return rank


def version_id_for(created_at: Column) -> Column:
    """'v' + YYYYmmdd_HHMMSS of the creation time."""
    return F.concat(F.lit("v"), F.date_format(created_at, "yyyyMMdd_HHmmss"))


def new_versions(
    latest: DataFrame,
    created_at: str | dt.datetime | None = None,
    description: str = "scheduled ingest",
) -> DataFrame:
    """One new manifest entry per job that has landed files.

    ``files`` lists (type, path, size) in the order customers, transactions,
    tickets (other datasets after them, by name).
    """
    created = as_of_literal(created_at)
    per_job = latest.groupBy("job_name").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    _dataset_rank(F.col("dataset")).alias("rank"),
                    F.col("dataset").alias("type"),
                    F.col("path"),
                    F.col("size_bytes").alias("size"),
                )
            )
        ).alias("_files")
    )
    return per_job.select(
        "job_name",
        version_id_for(created).alias("version_id"),
        created.alias("created_at"),
        F.lit(description).alias("description"),
        F.transform(
            "_files", lambda f: F.struct(f["type"].alias("type"), f["path"].alias("path"), f["size"].alias("size"))
        ).alias("files"),
    )


def with_version_seq(entries: DataFrame, manifest: DataFrame) -> DataFrame:
    """Give new entries ``version_seq`` values above every existing entry.

    ``entries`` holds one row per job, so numbering them in job order is a
    short list, not a table-sized ranking.
    """
    top = manifest.agg(F.max("version_seq").alias("m")).first()["m"] or 0
    order = Window.orderBy("job_name")
    return entries.select(
        (F.lit(top) + F.row_number().over(order)).cast("long").alias("version_seq"),
        "job_name", "version_id", "created_at", "description", "files",
    )


def total_mb(files: Column) -> Column:
    size_sum = F.aggregate(files, F.lit(0).cast("long"), lambda acc, f: acc + F.coalesce(f["size"], F.lit(0)))
    return (size_sum / F.lit(BYTES_PER_MB)).alias("total_mb")


def version_summary(manifest: DataFrame, entries: int = SUMMARY_ENTRIES) -> DataFrame:
    """Per job, the ``entries`` newest versions with file count and size,
    the current version id and the number of versions."""
    recent = last_events(manifest, entries, order="version_seq")
    totals = manifest.groupBy("job_name").agg(
        F.max_by("version_id", "version_seq").alias("current_version_id"),
        F.count(F.lit(1)).alias("total_versions"),
    )
    return recent.join(totals, "job_name").select(
        "job_name",
        F.col("recent_rank").cast("int"),
        "version_seq",
        "version_id",
        F.size("files").cast("int").alias("file_count"),
        total_mb(F.col("files")),
        "current_version_id",
        "total_versions",
    )


def version_retention(manifest: DataFrame, keep: int = RETAINED_VERSIONS) -> DataFrame:
    """The ``keep`` newest entries of each job, columns unchanged."""
    return last_events(manifest, keep, order="version_seq").drop("recent_rank")


def current_versions(manifest: DataFrame) -> DataFrame:
    return manifest.groupBy("job_name").agg(
        F.max_by("version_id", "version_seq").alias("current_version_id")
    )


def manifest_files(manifest: DataFrame) -> DataFrame:
    """One row per manifest entry and listed file, in list order:
    (version_seq, job_name, version_id, file_position, type, path, size)."""
    return manifest.select(
        "version_seq", "job_name", "version_id",
        F.posexplode("files").alias("file_position", "f"),
    ).select("version_seq", "job_name", "version_id", "file_position", "f.type", "f.path", "f.size")


def cleanup_plan(listing: DataFrame, manifest: DataFrame, keep: int = RETAINED_VERSIONS) -> DataFrame:
    """What the landing area and the kept data versions say of every file.

    A file is ``missing`` if a kept version names it but it isn't there,
    ``unlisted`` if only the landing area knows it, ``intact`` if both agree on
    its size and else ``altered``. Only unlisted files may go, and of those not
    the newest of a dataset, which the next version will name.
    """
    files = manifest_files(version_retention(manifest, keep)).where(F.col("path").isNotNull())
    named = files.groupBy("path").agg(
        F.count_distinct("version_seq").alias("version_count"),
        F.max(F.struct("version_seq", "size"))["size"].alias("listed_size"),
    )
    newest = latest_files(listing).select("path", F.lit(True).alias("newest"))
    landed = listing.where(F.col("path").isNotNull()).select("path", F.col("size_bytes").alias("landed_size"), F.lit(True).alias("landed"))
    both = landed.join(newest, "path", "left").join(named, "path", "full")
    state = (
        F.when(F.col("landed").isNull(), "missing")
        .when(F.col("version_count").isNull(), "unlisted")
        .when(F.col("listed_size") == F.col("landed_size"), "intact")
        .otherwise("altered")
    )
    return both.select(
        "path", F.coalesce("version_count", F.lit(0)).cast("long").alias("version_count"), "listed_size", "landed_size",
        state.alias("state"), ((state == "unlisted") & F.col("newest").isNull()).alias("purgeable"),
    )
