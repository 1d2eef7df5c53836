"""Publishing tables whole: a run's output appears when it is complete, or not at all.

Every version of a table has a folder of its own that is never moved or changed,
so whoever has opened a version can go on reading it while newer ones appear.
Spark writes the ``_SUCCESS`` marker when the whole job has committed; that one
file makes the new version current. One writer at a time is assumed.

``write_table`` replaces the table at a lasting address and ``open_table`` opens
its current version there, from any session. The versions lie in a folder that
Spark's own readers skip, so reading the address as plain files is an error, never a
mix of versions. ``name_table`` gives a version a name in the session's catalog,
for readers that know nothing of this library. ``superseded_versions`` lists what an
operator may delete.

``publish_table`` and ``read_published`` do the same for outputs that are partitions of
a larger whole, like a stream's micro-batches: ``<target>/v=<utc time>-<random>``.
"""

from __future__ import annotations

import time
import uuid
from urllib.parse import urlparse

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="
COMMIT_MARKER = "_SUCCESS"


# Hadoop's names for object stores, mapped to the schemes pyarrow knows.
HADOOP_SCHEMES = {"s3a": "s3", "s3n": "s3", "abfss": "abfs", "wasbs": "abfs"}


def _filesystem(target: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path that list ``target``'s version folders.

    Local paths, HDFS and the object stores pyarrow supports (S3, GCS, Azure)
    are listed directly; Hadoop's scheme names for them are accepted too.
    """
    parsed = urlparse(target)
    if parsed.scheme in ("", "file"):
        return pafs.LocalFileSystem(), parsed.path or target
    scheme = HADOOP_SCHEMES.get(parsed.scheme)
    if scheme:
        target = f"{scheme}://{target.split('://', 1)[1]}"
    return pafs.FileSystem.from_uri(target)


def new_version_name() -> str:
    now = time.time()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now))
    return f"{VERSION_PREFIX}{stamp}{int(now * 1000) % 1000:03d}Z-{uuid.uuid4().hex[:8]}"


def committed_versions(target: str) -> list[str]:
    """Version folders of ``target`` whose write committed, oldest first."""
    fs, root = _filesystem(target)
    info = fs.get_file_info(root)
    if info.type != pafs.FileType.Directory:
        return []
    found = []
    for entry in fs.get_file_info(pafs.FileSelector(root, recursive=False)):
        if entry.type == pafs.FileType.Directory and entry.base_name.startswith(VERSION_PREFIX):
            marker = fs.get_file_info(f"{entry.path}/{COMMIT_MARKER}")
            if marker.type == pafs.FileType.File:
                found.append(entry.base_name)
    return sorted(found)


def latest_version_path(target: str) -> str | None:
    versions = committed_versions(target)
    return f"{target.rstrip('/')}/{versions[-1]}" if versions else None


def publish_table(
    df: DataFrame, target: str, fmt: str = "parquet", partition_by: tuple[str, ...] = (), **options
) -> str:
    """Write ``df`` as the new current version of the table at ``target``,
    in one folder per value of the ``partition_by`` columns if any.

    Returns the folder of the new version.
    """
    path = f"{target.rstrip('/')}/{new_version_name()}"
    writer = df.write.format(fmt).options(**options).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_published(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Read the current (newest committed) version of a published table."""
    path = latest_version_path(target)
    if path is None:
        raise FileNotFoundError(f"no committed version of a table at {target}")
    return spark.read.format(fmt).load(path)


def write_table(df: DataFrame, address: str, fmt: str = "parquet", **options) -> str:
    """Replace the table at ``address`` by the rows of ``df``; returns the folder of this version."""
    return publish_table(df, _versions(address), fmt, **options)


def open_table(spark: SparkSession, address: str, fmt: str = "parquet") -> DataFrame:
    """The current version of the table at ``address``."""
    return read_published(spark, _versions(address), fmt)


def name_table(spark: SparkSession, name: str, version: str, fmt: str = "parquet") -> None:
    """Let ``name`` stand for the table in the folder ``version``, in one step.

    The name lasts as long as the session's catalog, so for all sessions where
    they share a metastore.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {fmt}.`{version}`")


def superseded_versions(address: str, keep: int = 1) -> list[str]:
    """Folders of all but the newest ``keep`` versions of the table at ``address``, oldest first."""
    versions = committed_versions(_versions(address))
    return [f"{_versions(address)}/{version}" for version in versions[: max(0, len(versions) - keep)]]


def _versions(address: str) -> str:
    return f"{address.rstrip('/')}/_versions"
