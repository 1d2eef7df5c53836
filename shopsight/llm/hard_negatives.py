"""Hard negatives for contrastive training: vectors of another label that score close to a positive.

Scores are inner products, computed by Kronecker-packed products: the components
of several candidates, biased so that none is negative, lie in separate fields of
one 64-bit integer. One multiplication by a component of the anchor so serves all
of them, and the fields of the summed products are the exact scores. Fields are
as wide as the vectors at hand require.

An anchor's positives are its nearest vectors of the same label. For each of them,
the negatives are the best vectors of other labels whose score lies between two
percentages of the positive's score. Both searches compare the anchors with all
rows, in blocks, and equal scores go by smaller id.

Which rows take part is said in ``vectors``; a row without a label takes no part
either. Of several rows with an anchor's id, one is the anchor, and none of them
is its positive or negative. An anchor without positives has no negatives, and a
positive of a negative score has none either, since no score lies in its range.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.llm.stored import stored
from shopsight.llm.vectors import (
    best_overall,
    blocks,
    in_few_partitions,
    labelled_vectors,
    query_vectors,
    running_best,
    scaled_vectors,
)

POSITIVES = 5
NEGATIVES = 10
#: Negatives score between these percentages of the positive's score.
SCORE_PERCENT = 30, 90
FACTOR = 256
BLOCK_ROWS = 1 << 14
ANCHOR_ROWS = 128

_ANCHORS = ["anchor_ids", "anchor_labels", "anchors", "positives"]
_POSITIVES = pa.list_(pa.list_(pa.struct({"positive_id": pa.int64(), "positive_score": pa.int64()})))


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The inner product of every anchor with every row."""
    size = min(anchors.shape[1], rows.shape[1])
    anchors, rows = anchors[:, :size], rows[:, :size]
    lowest = int(rows.min(initial=0))
    biased = (rows - lowest).astype(np.uint64)
    largest = int(np.abs(anchors).sum(axis=1).max(initial=0)) * int(biased.max(initial=0))
    width = largest.bit_length() + 1
    fields = max(1, 64 // width)
    biased = np.pad(biased, ((0, -len(rows) % fields), (0, 0)))
    words = np.zeros((len(biased) // fields, size), np.uint64)
    middle = 0
    for field in range(fields):
        words |= biased[field::fields] << np.uint64(field * width)
        middle |= 1 << width - 1 << field * width
    # Sums may be negative; with half a field added, none borrows from the next.
    sums = anchors.astype(np.uint64) @ words.T + np.uint64(middle)
    scores = np.empty((len(anchors), len(biased)), np.int64)
    for field in range(fields):
        own = sums >> np.uint64(field * width) & np.uint64((1 << width) - 1)
        scores[:, field::fields] = own.astype(np.int64) - (1 << width - 1)
    return scores[:, : len(rows)] + lowest * anchors.sum(axis=1)[:, None]


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """The allowed places of the ``k`` highest scores; of equal ones the first."""
    places = np.flatnonzero(allowed)
    if len(places) > k:
        own = scores[places]
        places = places[own >= np.partition(own, len(own) - k)[len(own) - k]]
    return places[np.argsort(-scores[places], kind="stable")[:k]]


def _pack_rows(batches: Iterator[pa.RecordBatch], factor: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, factor, BLOCK_ROWS):
        packed = (block.ids, block.labels, block.vectors)
        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in packed], ["ids", "labels", "vectors"])


def _pack_anchors(batches: Iterator[pa.RecordBatch], factor: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), ANCHOR_ROWS):
            part = batch.slice(start, ANCHOR_ROWS)
            _, vectors = scaled_vectors(part["embedding"], factor)
            packed = [part["vec_id"].to_numpy(), part["label"].to_numpy(), vectors]
            packed = [pa.array([x.tobytes()], pa.binary()) for x in packed]
            yield pa.RecordBatch.from_arrays([*packed, pa.array([part["positives"].to_pylist()], _POSITIVES)], _ANCHORS)


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict], np.ndarray, np.ndarray, np.ndarray]]:
    """Each anchor's id and positives with a block of rows: their ids, whether their label is the anchor's, and their scores."""
    for batch in batches:
        for *numbers, positives in zip(*batch.columns, strict=True):
            ids, labels, vectors, anchor_ids, anchor_labels, anchors = (np.frombuffer(x.as_py(), np.int64) for x in numbers)
            scores = packed_products(anchors.reshape(len(anchor_ids), -1), vectors.reshape(len(ids), -1))
            for anchor, label, own, known in zip(anchor_ids.tolist(), anchor_labels, scores, positives.as_py(), strict=True):
                yield anchor, known, ids, labels == label, own


def _find_positives(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    def found() -> Iterator[np.ndarray]:
        for anchor, _, ids, same, scores in _scored(batches):
            best = _best(scores, same & (ids != anchor), k)
            yield np.column_stack([np.full(len(best), anchor), scores[best], ids[best]])

    return running_best(found(), ["anchor_id", "positive_score", "positive_id"], 1, k)


def _find_negatives(batches: Iterator[pa.RecordBatch], k: int, percent: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    def found() -> Iterator[np.ndarray]:
        for anchor, positives, ids, same, scores in _scored(batches):
            other = ~same & (ids != anchor)
            for positive in positives:
                own = positive["positive_score"]
                near = other & (100 * scores >= percent[0] * own) & (100 * scores <= percent[1] * own)
                best = _best(scores, near, k)
                given = np.full((len(best), 3), (anchor, positive["positive_id"], own))
                yield np.column_stack([given, scores[best], ids[best]])

    return running_best(found(), ["anchor_id", "positive_id", "positive_score", "negative_score", "negative_id"], 3, k)


def hard_negatives(
    table: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    score_percent: tuple[int, int] = SCORE_PERCENT,
    factor: int = FACTOR,
) -> DataFrame:
    """Up to ``negatives`` rows for each anchor that ``is_anchor`` selects and each of its ``positives``.

    ``table`` has ``vec_id``, ``label`` and ``embedding``; scores are inner
    products of the components times ``factor``, rounded down. ``rank`` counts
    the negatives of an anchor and positive from 1.
    """
    rows = labelled_vectors(table, "label")
    candidates = stored(rows.mapInArrow(partial(_pack_rows, factor=factor), "ids binary, labels binary, vectors binary"))

    def meet(anchors: DataFrame) -> DataFrame:
        kinds = "anchor_ids binary, anchor_labels binary, anchors binary, positives array<array<struct<positive_id:long,positive_score:long>>>"
        return candidates.crossJoin(stored(anchors.mapInArrow(partial(_pack_anchors, factor=factor), kinds)))

    anchors = query_vectors(rows.where(is_anchor))
    none = F.array().cast("array<struct<positive_id:long,positive_score:long>>")
    nearest = meet(anchors.withColumn("positives", none)).mapInArrow(
        partial(_find_positives, k=positives), "anchor_id long, positive_score long, positive_id long"
    )
    nearest = best_overall(nearest, ["anchor_id"], "positive_score", "positive_id", positives)
    lists = nearest.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    found = meet(in_few_partitions(anchors.join(lists, "vec_id"))).mapInArrow(
        partial(_find_negatives, k=negatives, percent=score_percent),
        "anchor_id long, positive_id long, positive_score long, negative_score long, negative_id long",
    )
    best = best_overall(found, ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id", negatives)
    return best.select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score"
    )
