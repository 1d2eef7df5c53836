"""Repairs of the commerce sources, and what they change in the published revenue."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL = "decimal(38,2)"


def plain_name(text: Column) -> Column:
    """``text`` without outer spaces and with its ASCII letters in lower case."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def repaired_orders(orders: DataFrame) -> DataFrame:
    """Every different order row once, with ``conflicting``: whether its order_id has others that differ."""
    rows = orders.withColumn("order_status", plain_name(F.col("order_status"))).distinct()
    conflicts = rows.groupBy("order_id").count().where("count > 1").select("order_id", F.lit(True).alias("conflicting"))
    return rows.join(conflicts, "order_id", "left").select(
        *orders.columns, F.coalesce("conflicting", F.lit(False)).alias("conflicting")
    )


def repaired_products(products: DataFrame) -> DataFrame:
    """Products with their category written like a slug."""
    return products.withColumn(
        "product_category_name", F.replace(plain_name(F.col("product_category_name")), F.lit(" "), F.lit("_"))
    )


def revenue_change(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Revenue by month and category in two versions of the monthly report, and the difference.

    A row that one version lacks, or whose revenue is null, counts as 0. Nulls among
    the keys are values like any other.
    """
    zero = F.lit(0).cast(TOTAL)
    revenue = F.coalesce("total_revenue", zero)
    keys = ("year_month", "category_final")
    both = published.select(*keys, revenue.alias("published"), zero.alias("restated")).unionByName(
        restated.select(*keys, zero.alias("published"), revenue.alias("restated"))
    )
    return (
        both.groupBy(*keys)
        .agg(*(F.sum(side).cast(TOTAL).alias(f"{side}_revenue") for side in ("published", "restated")))
        .withColumn("difference", (F.col("restated_revenue") - F.col("published_revenue")).cast(TOTAL))
    )
