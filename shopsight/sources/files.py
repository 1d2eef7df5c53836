"""Looking up, moving and removing folders on any storage that Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and ``path`` as it takes it."""
    context = spark.sparkContext
    located = context._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(context._jsc.hadoopConfiguration()), located


def exists(spark: SparkSession, path: str) -> bool:
    files, located = _located(spark, path)
    return files.exists(located)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; ``target`` must not exist, its parent folder is made."""
    files, old = _located(spark, source)
    _, new = _located(spark, target)
    if files.exists(new):
        raise FileExistsError(target)
    files.mkdirs(new.getParent())
    if not files.rename(old, new):
        raise OSError(f"could not move {source} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself in this run."""
    files, located = _located(spark, path)
    files.delete(located, True)
