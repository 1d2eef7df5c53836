"""Centroid clustering (k-means) of embeddings with exact, repeatable results.

Components are scaled and rounded down to whole numbers, and so are the means,
so neither partitioning nor row order changes a result. Each round assigns every
vector to its nearest centroid and moves the centroids to the means.

The nearest centroid is found by Orchard's search: every centroid has a list of
all centroids by their distance from it. A vector walks down the list of its best
centroid so far and jumps to the list of a closer one as soon as it meets it.
Centroids already met are marked and skipped. By the triangle inequality none
beyond twice the vector's own distance can be as close, so the walk stops there,
strictly beyond it, which keeps ties exact.

Only vectors with exactly ``dimensions`` components, none of them null or not
finite, are clustered, repeated rows as often as they occur; a row without an id
never starts a centroid. With fewer vectors than centroids there are as many
centroids as vectors with an id. A table without vectors gives an empty result.
The driver holds the centroids and their sums, never vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.stored import stored
from shopsight.llm.vectors import scaled_vectors

CENTROIDS = 40
ROUNDS = 5
SEED = 2
DIMENSIONS = 64
FACTOR = 256


class Orchard:
    """Finds the nearest of some centroids; of equally near ones, the first."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        gaps = np.array([((centroids - c) ** 2).sum(axis=1) for c in centroids])
        self._neighbours = np.argsort(gaps, axis=1, kind="stable")
        self._gaps = np.take_along_axis(gaps, self._neighbours, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's centroid and squared distance."""
        best = np.zeros(len(vectors), np.int64)
        distance = ((vectors - self.centroids[0]) ** 2).sum(axis=1)
        met = np.zeros((len(vectors), len(self.centroids)), bool)
        met[:, 0] = True
        place = np.zeros(len(vectors), np.int64)  # in the list of the best centroid
        walking = np.arange(len(vectors))
        while True:
            walking = walking[place[walking] < len(self.centroids)]
            # Squared distances: twice as far is four times as much.
            walking = walking[self._gaps[best[walking], place[walking]] <= 4 * distance[walking]]
            if not len(walking):
                return best, distance
            other = self._neighbours[best[walking], place[walking]]
            place[walking] += 1
            new = ~met[walking, other]
            rows, other = walking[new], other[new]
            met[rows, other] = True
            gap = ((vectors[rows] - self.centroids[other]) ** 2).sum(axis=1)
            closer = (gap < distance[rows]) | (gap == distance[rows]) & (other < best[rows])
            rows = rows[closer]
            best[rows], distance[rows], place[rows] = other[closer], gap[closer], 0


def _vectors(batch: pa.RecordBatch, dimensions: int, factor: int) -> tuple[np.ndarray, np.ndarray]:
    rows, vectors = scaled_vectors(batch["embedding"], factor)
    return rows, vectors.reshape(len(rows), -1 if len(rows) else dimensions)


def _first_centroids(table: DataFrame, count: int, seed: int, dimensions: int, factor: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    first = table.where(finite & F.col("vec_id").isNotNull()).orderBy(key, "embedding").limit(count)
    return scaled_vectors(first.select("embedding").toArrow()["embedding"], factor)[1].reshape(-1, dimensions)


def _moved(table: DataFrame, centroids: np.ndarray, factor: int) -> np.ndarray:
    """The centroids after one round."""
    dimensions = centroids.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Orchard(centroids)
        counts, totals = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            _, vectors = _vectors(batch, dimensions, factor)
            cluster, _ = search.nearest(vectors)
            counts += np.bincount(cluster, minlength=len(centroids))
            np.add.at(totals, cluster, vectors)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[used]), pa.array(list(totals[used]), pa.list_(pa.int64()))], ["cluster", "n", "totals"]
        )

    found = table.select("embedding").mapInArrow(sums, "cluster long, n long, totals array<long>")
    means = (
        found.select("cluster", "n", F.posexplode("totals").alias("component", "total"))
        .groupBy("cluster", "component")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        .toArrow()
    )
    cluster, component, total, n = (means[c].to_numpy() for c in ("cluster", "component", "total", "n"))
    moved = centroids.copy()
    moved[cluster, component] = total // n
    return moved


def clusters(
    table: DataFrame,
    count: int = CENTROIDS,
    rounds: int = ROUNDS,
    seed: int = SEED,
    dimensions: int = DIMENSIONS,
    factor: int = FACTOR,
) -> DataFrame:
    """``cluster`` and squared ``distance`` of every vector after ``rounds`` rounds.

    ``cluster_inertia`` and ``inertia`` are the distances summed over the
    vector's cluster and over all; ``centroid_sha256`` identifies the centroid.
    """
    spark = table.sparkSession
    table = table.select(F.col("vec_id").cast("long"), "embedding").where(F.size("embedding") == dimensions)
    centroids = _first_centroids(table, count, seed, dimensions, factor)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(table, centroids, factor)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Orchard(centroids) if len(centroids) else None
        for batch in batches:
            rows, vectors = _vectors(batch, dimensions, factor)
            if search:
                cluster, distance = search.nearest(vectors)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].take(pa.array(rows)), pa.array(cluster, pa.int32()), pa.array(distance)],
                    ["vec_id", "cluster", "distance"],
                )

    assigned = stored(table.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    sums = {row.cluster: row.total for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    summary = [(c, total, sum(sums.values()), digests[c]) for c, total in sums.items()]
    summary = spark.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each centroid, so its size is known.
    return assigned.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark, data_dir: str) -> DataFrame:
    """The cluster of every usable vector of ``embeddings``."""
    return clusters(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
