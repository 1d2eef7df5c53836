"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.stored import stored

EDGES_A_PARTITION = 500_000


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) of every node in ``edges`` (``a``, ``b``: long).

    Alternates two steps on edges that point from the larger to the smaller
    node: hang every larger neighbour on a node's smallest neighbour, then every
    smaller one. Both keep components together, and after a few rounds each
    component is a star around its smallest node. A node with very many edges is
    combined before the shuffle.
    """
    edges = stored(_downwards(edges.select("a", "b")))
    before = _state(edges)
    while before[0]:
        # Few edges need few partitions, whatever the session's number for large tables is.
        parts = 1 + before[0] // EDGES_A_PARTITION
        edges = edges.coalesce(parts)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.min("b").alias("least")).coalesce(parts))
        least = least.withColumn("least", F.least("a", "least"))
        larger = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(_downwards(larger).coalesce(parts))
        least = stored(edges.groupBy("a").agg(F.min("b").alias("least")).coalesce(parts))
        smaller = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(_downwards(smaller.unionByName(least.select("a", F.col("least").alias("b")))).coalesce(parts))
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("node"), "root")
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())


def _downwards(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(a, b))").alias("x")).first()
    return row.n, row.x or 0
