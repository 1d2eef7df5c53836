"""Vectors of whole numbers in blocks, for comparing a set of query vectors with all others.

Components are scaled and rounded down once, so every score is an exact integer.
Queries and candidates are packed into blocks of bounded size, each a table row,
and every query block meets every candidate block in some task. A task keeps no
more than the best rows of each query.

Only rows with an id and a vector of non-null, finite components take part. A
shorter vector counts as if it were filled up with zeros. Scaled components must
stay below ``LARGEST`` in size; larger ones are an error, since scores would no
longer fit 64 bits. Rows equal in everything count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.llm.stored import stored

LARGEST = 1 << 24
#: Query rows that one task packs, and the least number of tasks that pack them.
PACKED_AT_ONCE = 100_000
PACKING_TASKS = 8
#: Result rows a task holds before it leaves out all but the best of each query.
HELD_ROWS = 1_000_000


def scaled_vectors(column: pa.Array, factor: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows that hold a vector of finite components, and floor(factor * x) of each component x of those."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    numbers = np.floor(pc.cast(column.flatten(), pa.float64()).to_numpy(zero_copy_only=False) * factor)
    owners = np.repeat(np.arange(len(column)), lengths)
    spoilt = np.bincount(owners[~np.isfinite(numbers)], minlength=len(column)) > 0
    rows = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False) & ~spoilt)
    places = np.arange(len(numbers)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    vectors = np.zeros((len(column), lengths.max(initial=0)))
    vectors[owners, places] = numbers
    vectors = vectors[rows]
    if vectors.size and np.abs(vectors).max() >= LARGEST:
        raise ValueError(f"a vector component times {factor} is {LARGEST} or more in size")
    return rows, vectors.astype(np.int64)


@dataclass(frozen=True)
class VectorBlock:
    """Vectors in the order of their ids, with a label each."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _block(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> VectorBlock:
    width = max(vectors.shape[1] for _, _, vectors in parts)
    ids, labels = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
    vectors = np.concatenate([np.pad(v, ((0, 0), (0, width - v.shape[1]))) for _, _, v in parts])
    order = np.argsort(ids, kind="stable")
    ids, labels, vectors = ids[order], labels[order], vectors[order]
    if (ids[1:] == ids[:-1]).any():
        rows = np.unique(np.column_stack([ids, labels, vectors]), axis=0)
        ids, labels, vectors = rows[:, 0], rows[:, 1], rows[:, 2:]
    return VectorBlock(ids, labels, vectors)


def blocks(batches: Iterator[pa.RecordBatch], factor: int, block_rows: int) -> Iterator[VectorBlock]:
    """The usable rows of a task's batches (``vec_id``, ``label``, ``embedding``), at most ``block_rows`` in a block."""
    waiting, size = [], 0
    for batch in batches:
        rows, vectors = scaled_vectors(batch["embedding"], factor)
        ids = batch["vec_id"].to_numpy(zero_copy_only=False)[rows]
        labels = batch["label"].to_numpy(zero_copy_only=False)[rows]
        begin = 0
        while begin < len(rows):
            end = min(len(rows), begin + block_rows - size)
            waiting.append((ids[begin:end], labels[begin:end], vectors[begin:end]))
            size += end - begin
            begin = end
            if size == block_rows:
                yield _block(waiting)
                waiting, size = [], 0
    if size:
        yield _block(waiting)


def labelled_vectors(table: DataFrame, label: str | None = None) -> DataFrame:
    """``vec_id``, ``label`` and ``embedding`` of the rows that have an id and a label; 0 stands for no label column."""
    label = F.lit(0) if label is None else F.col(label)
    return table.select(F.col("vec_id").cast("long"), label.cast("long").alias("label"), "embedding").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    )


def query_vectors(rows: DataFrame) -> DataFrame:
    """The usable ``rows``, one for each id (that with the greatest label and vector), in few partitions."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    one = rows.where(finite).groupBy("vec_id").agg(F.max(F.struct("label", "embedding")).alias("row"))
    return in_few_partitions(one.select("vec_id", "row.*"))


def in_few_partitions(queries: DataFrame) -> DataFrame:
    """The rows in as many partitions as fill the query blocks well."""
    queries = stored(queries)
    return queries.coalesce(PACKING_TASKS + queries.count() // PACKED_AT_ONCE)


def best_of_each(rows: np.ndarray, keys: int, k: int) -> np.ndarray:
    """The first ``k`` distinct rows of each key: by falling score, then by rising id.

    ``rows`` is an array of whole numbers whose columns are the keys, the score,
    the id and whatever else there is.
    """
    rank = np.column_stack([rows[:, :keys], -rows[:, keys], rows[:, keys + 1 :]])
    order = np.lexsort(rank.T[::-1])
    rows = rows[order]
    rows = rows[np.append(True, (rows[1:] != rows[:-1]).any(axis=1))[: len(rows)]]
    firsts = np.flatnonzero(np.append(True, (rows[1:, :keys] != rows[:-1, :keys]).any(axis=1))[: len(rows)])
    place = np.arange(len(rows)) - np.repeat(firsts, np.diff(np.append(firsts, len(rows))))
    return rows[place < k]


def running_best(found: Iterator[np.ndarray], names: list[str], keys: int, k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` rows of each key among all that a task finds, with a bounded number of rows in memory."""

    def batch(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(rows[:, c]) for c in range(len(names))], names)

    held, size = [np.empty((0, len(names)), np.int64)], 0
    for rows in found:
        held.append(rows)
        size += len(rows)
        if size > HELD_ROWS:
            held = [best_of_each(np.concatenate(held), keys, k)]
            size = len(held[0])
            if size > HELD_ROWS // 2:
                yield batch(held[0])
                held, size = [held[0][:0]], 0
    yield batch(best_of_each(np.concatenate(held), keys, k))


def best_overall(found: DataFrame, keys: list[str], score: str, row_id: str, k: int) -> DataFrame:
    """The best ``k`` distinct rows of each key, with their ``rank`` from 1, from the tasks' best."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k).distinct()
