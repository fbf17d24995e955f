"""Session construction and the shared storage folder.

Jobs that persist tables, models or streaming progress write below one
storage root. On a cluster that root is the shared folder named by
``spark.checkpoint.dir``; it is read from the running session and only set
here when it is missing and the session runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Streaming state (one entry per transaction id) lives on local disk in
# RocksDB instead of the executor heap. A micro-batch checkpoints what it
# changed, not the whole state, and looks no id up just to count the ids.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    **STATE_CONF,
}


def build_session(
    app_name: str = "churnwise",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with adaptive execution and the library's defaults.

    ``shuffle_partitions`` should be sized so that one shuffle partition of
    the largest input fits comfortably in executor memory (roughly input
    bytes / 128 MB); adaptive execution coalesces small ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    storage_root(spark)
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Jobs that run inside use this setting of the session."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def storage_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses the session's checkpoint directory (``spark.checkpoint.dir``). Only
    a local session without one gets a fresh temporary folder; a cluster
    session without one is an error, because a machine-local folder is not
    visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="churnwise-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the storage root for one run of a job."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as an object of it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any storage that the session can read."""
    fs, found = hadoop_path(spark, path)
    return fs.exists(found)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder; none if it does not exist."""
    fs, found = hadoop_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(found)) if fs.exists(found) else []


def table_state(spark: SparkSession, path: str) -> tuple[int, int]:
    """Size and last change of a table's files: differs once new data has landed."""
    fs, found = hadoop_path(spark, path)
    return fs.getContentSummary(found).getLength(), fs.getFileStatus(found).getModificationTime()
