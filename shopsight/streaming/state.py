"""Per-micro-batch outputs that make ``foreachBatch`` sinks exactly-once.

Structured Streaming replays a micro-batch with the same id and the same rows
after a failure. Each batch therefore writes its outputs to its own folder
``<root>/batch=<id>`` as a new committed version (see ``sources.publish``),
and readers take the newest committed version of every batch. A replay adds
a version with identical contents instead of appending rows twice, and a
batch that failed half-way is never read.
"""

from __future__ import annotations

import os

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopsight.sources.publish import _filesystem, latest_version_path, publish_table

BATCH_PREFIX = "batch="

#: Input of one micro-batch: large, since each one has costs of its own.
BYTES_PER_TRIGGER = 64 * 1024**3


def stream_source(path: str) -> str:
    """A path the file stream source accepts for ``path``.

    A folder is used as it is. A single file is turned into a glob that
    matches exactly that file, because the file source reads folders.
    """
    fs, local = _filesystem(path)
    if fs.get_file_info(local).type == pafs.FileType.Directory:
        return path
    head, tail = os.path.split(path.rstrip("/"))
    return f"{head}/{tail[:-1]}[{tail[-1]}]"


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_PREFIX}{batch_id:012d}"


def read_stream(spark: SparkSession, path: str, schema: StructType, bytes_per_trigger: int) -> DataFrame:
    """Files arriving in ``path``, as many for each micro-batch as fit in ``bytes_per_trigger``."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger)
    return reader.parquet(stream_source(path))


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> str:
    return publish_table(df, batch_folder(root, batch_id), partition_by=partition_by)


def _batch_ids(root: str, before: int | None) -> list[int]:
    """Batches (below ``before``) that have a folder, oldest first."""
    fs, local = _filesystem(root)
    if fs.get_file_info(local).type != pafs.FileType.Directory:
        return []
    ids = [
        int(entry.base_name[len(BATCH_PREFIX):])
        for entry in fs.get_file_info(pafs.FileSelector(local, recursive=False))
        if entry.type == pafs.FileType.Directory and entry.base_name.startswith(BATCH_PREFIX)
    ]
    return sorted(b for b in ids if before is None or b < before)


def committed_batches(root: str, before: int | None = None) -> dict[int, str]:
    """Batch id -> folder of its newest committed output, oldest batch first."""
    found = {b: latest_version_path(batch_folder(root, b)) for b in _batch_ids(root, before)}
    return {b: path for b, path in found.items() if path is not None}


def read_batches(
    spark: SparkSession, root: str, schema: StructType, before: int | None = None
) -> DataFrame:
    """Union of the committed outputs of all batches (only those below ``before``)."""
    paths = list(committed_batches(root, before).values())
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_partitioned_batches(
    spark: SparkSession, root: str, schema: str, partitions: Column, before: int | None = None
) -> DataFrame:
    """Committed outputs written with ``write_batch(..., partition_by=...)``, reading
    only the partition folders that ``partitions`` selects.

    ``schema`` is a DDL string naming the columns to return, partition columns
    included; the filter must use partition columns only, so Spark prunes
    folders before it opens a file.
    """
    empty = spark.createDataFrame([], schema)
    paths = list(committed_batches(root, before).values())
    if not paths:
        return empty
    # With ``root`` as the base path the batch and version folders become extra
    # partition columns; only the declared columns are kept.
    found = spark.read.option("basePath", root).schema(empty.schema).parquet(*paths)
    return found.where(partitions).select(*empty.columns)


def latest_batch(root: str, before: int | None = None) -> str | None:
    """Folder of the newest committed batch output (below ``before``)."""
    paths = (latest_version_path(batch_folder(root, b)) for b in reversed(_batch_ids(root, before)))
    return next((path for path in paths if path is not None), None)
