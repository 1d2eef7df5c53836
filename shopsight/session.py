"""Session settings and the shared working folder.

``build_session`` returns a session with the settings the jobs are planned
for: adaptive query execution with partition coalescing and skew-join
splitting, ANSI SQL, UTC session time, no web UI, and the RocksDB state store
for streams, whose join and de-duplication state is kept for the life of a
job (nothing is dropped as late) and so must live on disk, not on the heap. On a cluster, pass the
number of shuffle partitions that keeps a partition around 128-256 MB at the
target scale; AQE coalesces the small ones.

``workspace`` names the folder for one session's working tables, models and stream
progress: the session's ``spark.checkpoint.dir``, which on a cluster must be
shared storage that outlives executors. Only a local-mode session without one
(a local test) gets a fresh local folder registered as its checkpoint folder;
a cluster session without one is an error. ``output_folder`` names the folder for
tables that later sessions replace.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_SUBDIR = "shopsight"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    master: str | None = None,
    app_name: str = "shopsight",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        # Groups whose distinct-count sketches a task keeps before it sorts instead.
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


class CheckpointFolderMissing(RuntimeError):
    """A cluster session has no shared ``spark.checkpoint.dir``."""


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    It is the folder already set on the context, else ``spark.checkpoint.dir``.
    Only a local-mode session with neither (a test or a laptop run) gets a
    fresh local folder; a cluster session must name shared storage, because
    executors and restarted drivers read what is written there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopsight-checkpoints-"))
    else:
        raise CheckpointFolderMissing(
            "set spark.checkpoint.dir to a folder on shared storage (HDFS, S3, ...)"
        )
    return sc.getCheckpointDir()


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint location for this library's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, WORKSPACE_SUBDIR, *parts])


def output_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for published tables, the same in every session with this ``spark.checkpoint.dir``.

    Spark adds a folder of the session's own to the checkpoint location; this one does not use it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return "/".join([root.rstrip("/"), WORKSPACE_SUBDIR, *parts])


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return workspace(spark, "runs", f"{job}-{uuid.uuid4().hex[:12]}")
