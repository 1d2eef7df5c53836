"""Exact top-k search by inner product over a bit-sliced index.

A block of vectors is kept as bitmaps: slice b of component j has bit b of that
component for every row of the block. A query's inner products with all rows are
added up slice by slice with bitmap arithmetic: each bit of a query component
selects the slices of its attribute, shifted by its weight, and full adders
(three bitmaps in, a sum and a carry out) reduce them to the slices of the
scores. The best rows are then selected from the most significant score slice
downward. Rows that are still level after the last slice have equal scores; of
these, the smallest ids fill the remaining places.

Which rows take part, and what repeated ones mean, is said in ``vectors``: of
several rows with a query's id, one asks, and none of them is a candidate.
A table without usable rows gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.llm.stored import stored
from shopsight.llm.vectors import best_overall, blocks, labelled_vectors, query_vectors, running_best

K = 20
FACTOR = 64
BLOCK_ROWS = 1 << 15
QUERY_ROWS = 512


def _bitmaps(bits: np.ndarray) -> np.ndarray:
    """The last axis packed into 64-bit words, filled up with zeros."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    return np.pad(packed, [(0, 0)] * (bits.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


def _set_rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _added(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The sum of bitmaps of one weight: a bitmap of that weight, and carries of the next."""
    carries = []
    while len(bitmaps) > 1:
        third = max(1, len(bitmaps) // 3)
        one, two = bitmaps[:third], bitmaps[third : 2 * third]
        three = bitmaps[2 * third : 3 * third] if len(bitmaps) > 2 else np.zeros_like(one)
        either = one ^ two
        carries.append(one & two | either & three)
        bitmaps = np.concatenate([either ^ three, bitmaps[3 * third :]])
    return bitmaps[0], carries


class BitSlicedIndex:
    """The bit slices of a block of vectors.

    ``slices[b, j]`` is bit b of component j above its smallest value in the
    block, ``lowest[j]``.
    """

    def __init__(self, ids: np.ndarray, lowest: np.ndarray, slices: np.ndarray):
        self.ids, self.lowest = ids, lowest
        # A negative query component multiplies the complement of its attribute.
        self._slices = np.concatenate([slices, ~slices], axis=1)
        self._rows = _bitmaps(np.ones(len(ids), bool))

    @staticmethod
    def packed(ids: np.ndarray, vectors: np.ndarray) -> tuple[bytes, bytes, bytes]:
        """The index of some vectors as bytes: ids, smallest values and slices."""
        lowest = vectors.min(axis=0)
        above = np.ascontiguousarray((vectors - lowest).T)
        bits = int(above.max(initial=0)).bit_length()
        slices = [_bitmaps(above >> b & 1 == 1) for b in range(bits)]
        return ids.tobytes(), lowest.tobytes(), b"".join(s.tobytes() for s in slices)

    @classmethod
    def unpacked(cls, ids: bytes, lowest: bytes, slices: bytes) -> BitSlicedIndex:
        ids, lowest = np.frombuffer(ids, np.int64), np.frombuffer(lowest, np.int64)
        words = -(-len(ids) // 64)
        bits = len(slices) // max(1, 8 * words * len(lowest))
        return cls(ids, lowest, np.frombuffer(slices, np.uint64).reshape(bits, len(lowest), words))

    def scores(self, query: np.ndarray) -> tuple[np.ndarray, int]:
        """The slices of every row's inner product with ``query``, lowest first, and what to add to each score."""
        size = min(len(query), len(self.lowest))
        query = query[:size]
        bits = len(self._slices)
        negative = query < 0
        attributes = np.arange(size) + negative * len(self.lowest)
        by_weight: dict[int, list[np.ndarray]] = {}
        for place in range(int(np.abs(query).max(initial=0)).bit_length()):
            selected = attributes[np.abs(query) >> place & 1 == 1]
            for b in range(bits if len(selected) else 0):
                by_weight.setdefault(place + b, []).append(self._slices[b, selected])
        sums = []
        while by_weight:
            bitmaps = by_weight.pop(len(sums), None)
            if bitmaps is None:
                sums.append(np.zeros_like(self._rows))
                continue
            total, carries = _added(np.concatenate(bitmaps))
            if carries:
                by_weight.setdefault(len(sums) + 1, []).extend(carries)
            sums.append(total)
        base = int(query @ self.lowest[:size]) + int(query[negative].sum()) * ((1 << bits) - 1)
        return np.array(sums, np.uint64).reshape(len(sums), len(self._rows)), base

    def top(self, query: np.ndarray, k: int, own_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows whose id isn't ``own_id``."""
        slices, base = self.scores(query)
        level, chosen = self._rows.copy(), np.zeros_like(self._rows)
        begin, end = np.searchsorted(self.ids, [own_id, own_id + 1])
        for own in range(begin, end):
            level[own >> 6] &= ~np.uint64(1 << (own & 63))
        for bitmap in slices[::-1]:
            higher = level & bitmap
            count = int(np.bitwise_count(higher).sum())
            if count > k:
                level = higher
            else:
                chosen |= higher
                level &= ~bitmap
                k -= count
        rows = np.concatenate([_set_rows(chosen), _set_rows(level)[:k]])
        bits = slices[:, rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)
        weights = np.int64(1) << np.arange(len(slices), dtype=np.int64)
        return self.ids[rows], weights @ bits.astype(np.int64) + base


def _index(batches: Iterator[pa.RecordBatch], factor: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, factor, BLOCK_ROWS):
        packed = BitSlicedIndex.packed(block.ids, block.vectors)
        yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in packed], ["ids", "lowest", "slices"])


def _queries(batches: Iterator[pa.RecordBatch], factor: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, factor, QUERY_ROWS):
        packed = block.ids.tobytes(), block.vectors.tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in packed], ["query_ids", "queries"])


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    def found() -> Iterator[np.ndarray]:
        for batch in batches:
            for pair in zip(*batch.columns, strict=True):
                ids, lowest, slices, query_ids, queries = (value.as_py() for value in pair)
                index = BitSlicedIndex.unpacked(ids, lowest, slices)
                query_ids = np.frombuffer(query_ids, np.int64)
                queries = np.frombuffer(queries, np.int64).reshape(len(query_ids), -1)
                for own, query in zip(query_ids.tolist(), queries, strict=True):
                    ids, scores = index.top(query, k, own)
                    yield np.column_stack([np.full(len(ids), own), scores, ids])

    return running_best(found(), ["query_id", "score", "vec_id"], 1, k)


def top_k(table: DataFrame, is_query: Column, k: int = K, factor: int = FACTOR) -> DataFrame:
    """The ``k`` rows of ``table`` with the highest inner product for each row that ``is_query`` selects.

    ``table`` has ``vec_id`` and ``embedding``; a score is the inner product of
    the components times ``factor``, rounded down. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; equal scores go by smaller id.
    """
    rows = labelled_vectors(table)
    index = stored(rows.mapInArrow(partial(_index, factor=factor), "ids binary, lowest binary, slices binary"))
    queries = query_vectors(rows.where(is_query))
    queries = stored(queries.mapInArrow(partial(_queries, factor=factor), "query_ids binary, queries binary"))
    found = index.crossJoin(queries).mapInArrow(partial(_search, k=k), "query_id long, score long, vec_id long")
    return best_overall(found, ["query_id"], "score", "vec_id", k).select(
        "query_id", F.col("rank").cast("int"), "vec_id", "score"
    )


def nearest_vectors(spark, data_dir: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth vector of ``embeddings``."""
    return top_k(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
