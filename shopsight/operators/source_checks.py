"""Counts of source rows that would silently distort the reports: repeated, conflicting, unmatched or misspelt ones.

Keys are matched on counts of rows for each key, never row by row, so a key that
occurs very often moves one row from each task and multiplies nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.operators.facts import PAYABLE_STATUSES


def _rows(table: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """One row for each check with the value of its aggregate, 0 where there is nothing to add up."""
    counts = table.agg(*(F.coalesce(value, F.lit(0)).cast("long").alias(name) for name, value in checks.items()))
    pairs = ", ".join(f"'{name}', `{name}`" for name in checks)
    return counts.selectExpr(f"stack({len(checks)}, {pairs}) AS (check_name, row_count)")


def _matched(key: str, tables: dict[str, DataFrame]) -> DataFrame:
    """How many rows of each table carry each value of ``key``."""
    counts = [
        table.select(key, *(F.lit(int(name == own)).alias(own) for own in tables)) for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts).groupBy(key).agg(*(F.sum(name).alias(name) for name in tables))


def source_audit(
    orders: DataFrame, items: DataFrame, products: DataFrame, payments: DataFrame, statuses=PAYABLE_STATUSES
) -> DataFrame:
    """``row_count`` of ten checks, always all of them.

    Text is compared exactly, case and white space included; nulls are equal when
    whole rows are compared and match no key.
    """
    distinct_orders = orders.groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("copies"))
    by_order = distinct_orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("copies")
    )
    repeated = {"repeated_items": items, "repeated_payments": payments}
    surplus = F.sum(F.col("copies") - 1)

    by_id = _matched("order_id", {"n_orders": orders, "n_items": items, "n_payments": payments})
    known = F.col("order_id").isNotNull() & (F.col("n_orders") > 0)
    by_product = _matched("product_id", {"n_products": products, "n_items": items})
    sold = F.col("product_id").isNotNull() & (F.col("n_products") > 0)

    status = F.col("order_status")
    misspelt = ~status.isin(*statuses) & F.lower(F.trim(status)).isin(*statuses)
    parts = [
        _rows(by_order, {
            "repeated_orders": F.sum(F.col("copies") - F.col("versions")),
            "conflicting_orders": F.count_if(F.col("order_id").isNotNull() & (F.col("versions") > 1)),
        }),
        *(
            _rows(table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("copies")), {name: surplus})
            for name, table in repeated.items()
        ),
        _rows(by_id, {
            "items_without_order": F.sum(F.when(~known, F.col("n_items"))),
            "payments_without_order": F.sum(F.when(~known, F.col("n_payments"))),
            "orders_without_items": F.count_if(known & (F.col("n_items") == 0)),
            "orders_without_payments": F.count_if(known & (F.col("n_payments") == 0)),
        }),
        _rows(by_product, {"items_without_product": F.sum(F.when(~sold, F.col("n_items")))}),
        _rows(orders, {"misspelt_statuses": F.count_if(misspelt)}),
    ]
    return reduce(DataFrame.unionByName, parts)
