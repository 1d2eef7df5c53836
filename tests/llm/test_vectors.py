"""Clustering, top-k search and hard negatives against plain versions that compare everything with everything."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopsight.llm.centroids import Orchard, clusters
from shopsight.llm.hard_negatives import hard_negatives, packed_products
from shopsight.llm.top_k import BitSlicedIndex, top_k
from shopsight.llm.vectors import LARGEST, best_of_each, scaled_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score long, rank int, ids binary, cluster int"


def table(spark, rows):
    """Vectors with labels, beside columns whose names the operators use themselves."""
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], y, 7, 7, b"x", 7) for i, v, y in rows]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Vectors with ties, equal vectors, zeros and rows that cannot take part."""
    random = np.random.default_rng(3)
    centres = random.normal(size=(4, 6))
    rows = [(int(i), np.round(centres[i % 4] + random.normal(size=6) / 2, 1), int(i % 4)) for i in range(-40, 260)]
    rows += [(i, rows[5][1], i % 3) for i in range(300, 340)]
    rows += [(400, [0.0] * 6, 1), (420, [1e3] * 6, 2), (440, [-0.001] * 6, 2)]
    unusable = [(460, None, 1), (480, [1, None, 1, 1, 1, 1], 1), (500, [float("nan")] * 6, 1), (520, [float("inf")] * 6, 1)]
    return rows, [*rows, *unusable, (None, [1.0] * 6, 1), (540, [1.0] * 6, None), (541, [], None)]


def whole(rows, factor):
    return np.array([np.floor(np.asarray(v, np.float32).astype(float) * factor) for _, v, _ in rows], np.int64)


def test_top_k_equals_a_full_sort(spark, rows):
    usable = [*rows[0], (540, [1.0] * 6, None), (541, [0.0] * 6, None)]
    vectors, ids = whole(usable, 64), np.array([i for i, _, _ in usable])
    expected = []
    for own in np.flatnonzero(ids % 20 == 0):
        scores = vectors @ vectors[own]
        best = [j for j in np.lexsort((ids, -scores)) if j != own][:15]
        expected += [(ids[own], rank, ids[j], scores[j]) for rank, j in enumerate(best, 1)]
    found = top_k(table(spark, rows[1]), F.col("vec_id") % 20 == 0, k=15)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_top_k_of_fewer_rows_than_asked_for_and_of_repeated_rows(spark):
    few = [(0, [1, 2], 1), (0, [1, 2], 1), (1, [1, 1], 1), (1, [1, 1], 1), (2, [1], 1)]
    found = top_k(table(spark, few), F.col("vec_id") == 0, factor=1).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 3), (0, 2, 2, 1)]


def test_bit_slices_add_up_to_the_scores():
    random = np.random.default_rng(5)
    for largest in (1, 50, 1 << 20):
        vectors = random.integers(-largest, largest + 1, (130, 9))
        index = BitSlicedIndex.unpacked(*BitSlicedIndex.packed(np.arange(130), vectors))
        for query in (*random.integers(-largest, largest + 1, (5, 9)), np.zeros(9, np.int64)):
            ids, scores = index.top(query, 130, -1)
            assert sorted(ids) == list(range(130))
            assert (scores == vectors[ids] @ query).all()


def test_hard_negatives_equal_a_full_comparison(spark, rows):
    usable, vectors = rows[0], whole(rows[0], 256)
    ids, labels = np.array([i for i, _, _ in usable]), np.array([y for _, _, y in usable])
    expected = []
    for own in np.flatnonzero(ids % 50 == 0):
        scores = vectors @ vectors[own]
        order = [j for j in np.lexsort((ids, -scores)) if j != own]
        for p in [j for j in order if labels[j] == labels[own]][:3]:
            near = [j for j in order if labels[j] != labels[own] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            expected += [(ids[own], ids[p], rank, ids[j], scores[p], scores[j]) for rank, j in enumerate(near[:4], 1)]
    found = hard_negatives(table(spark, rows[1]), F.col("vec_id") % 50 == 0, positives=3, negatives=4)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)


def test_packed_products_are_exact_at_every_field_width():
    random = np.random.default_rng(7)
    for largest in (1, 100, 1 << 12, LARGEST - 1):
        anchors, others = (random.integers(-largest, largest + 1, (n, 33)) for n in (4, 50))
        assert (packed_products(anchors, others) == anchors @ others.T).all()
        assert (packed_products(-np.abs(anchors), np.abs(others)) == -np.abs(anchors) @ np.abs(others).T).all()


def test_clusters_equal_plain_k_means(spark, rows):
    usable = [*rows[0], (540, [1.0] * 6, None)]
    vectors, ids = whole(usable, 256), [i for i, _, _ in usable]
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"9:{ids[i]}".encode()).hexdigest())[:12]
    centroids = vectors[first]
    for last in (False, False, False, True):
        distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest, distance = distances.argmin(axis=1), distances.min(axis=1)
        for c in set(nearest.tolist()) if not last else ():
            centroids[c] = vectors[nearest == c].sum(axis=0) // (nearest == c).sum()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    expected = [
        (i, c, d, distance[nearest == c].sum(), distance.sum(), digests[c])
        for i, c, d in zip(ids, nearest, distance, strict=True)
    ]
    given = [row for row in rows[1] if row[0] is not None]
    found = clusters(table(spark, given), count=12, rounds=3, seed=9, dimensions=6)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_orchard_search_keeps_the_first_of_equally_near_centroids():
    random = np.random.default_rng(11)
    centroids = random.integers(-2, 3, (30, 2))
    vectors = random.integers(-3, 4, (500, 2))
    distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    nearest, distance = Orchard(centroids).nearest(vectors)
    assert (nearest == distances.argmin(axis=1)).all()
    assert (distance == distances.min(axis=1)).all()


def test_tables_without_usable_vectors_give_nothing(spark):
    for rows in ([], [(0, None, 1), (100, [float("nan")], 1), (None, None, None)]):
        given = table(spark, rows)
        assert top_k(given, F.col("vec_id") % 20 == 0).collect() == []
        assert hard_negatives(given, F.col("vec_id") % 100 == 0).collect() == []
        assert clusters(given, dimensions=1).collect() == []


def test_best_of_each_orders_by_score_then_id_and_drops_repetitions():
    rows = np.array([[1, 5, 9], [1, 5, 3], [1, 7, 4], [1, 7, 4], [2, 0, 1]])
    assert best_of_each(rows, 1, 2).tolist() == [[1, 7, 4], [1, 5, 3], [2, 0, 1]]


def test_components_too_large_for_exact_scores_are_an_error():
    import pyarrow as pa

    with pytest.raises(ValueError, match="or more in size"):
        scaled_vectors(pa.array([[1e9]]), 64)
