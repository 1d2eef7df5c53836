"""Which products buyers take in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.operators.facts import broadcast_if_small


def products_bought_together(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every pair of products that share an order, and how much more often than by chance they do.

    A basket is the set of products of one order, so quantities and repeated rows
    change nothing. ``product_a`` is the first of the two by code points.
    """
    placed = orders.select("order_id").distinct()
    baskets = items.join(placed, "order_id", "left_semi").select("order_id", "product_id").distinct()
    other = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(other, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    sold = broadcast_if_small(baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")))
    every = baskets.agg(F.count_distinct("order_id").alias("n_baskets"))
    together, with_a, with_b = F.col("orders_together"), F.col("with_a"), F.col("with_b")
    return (
        pairs.join(sold.select(F.col("product_id").alias("product_a"), F.col("n").alias("with_a")), "product_a")
        .join(sold.select(F.col("product_id").alias("product_b"), F.col("n").alias("with_b")), "product_b")
        .join(F.broadcast(every))
        .select(
            "product_a",
            "product_b",
            "orders_together",
            (together / with_a).alias("confidence_a"),
            (together / with_b).alias("confidence_b"),
            (together * F.col("n_baskets") / (with_a * with_b)).alias("lift"),
        )
    )
