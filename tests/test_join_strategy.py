"""The product dimension is broadcast only behind a proven size bound, and the
fact joins keep filters and column pruning at the scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopsight.operators import facts
from shopsight.plans import payments, sales


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _join_plan(spark, dim) -> str:
    left = spark.range(100).select(F.col("id").cast("string").alias("k"))
    return _physical(left.join(dim, "k", "left"))


def test_small_dimension_is_broadcast(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dim = spark.range(10).select(F.col("id").cast("string").alias("k"), F.lit("x").alias("v"))
        hinted = facts.broadcast_if_small(dim)
        assert "BroadcastHashJoin" in _join_plan(spark, hinted)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_dimension_over_either_bound_is_shuffled(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dim = spark.range(10).select(F.col("id").cast("string").alias("k"), F.repeat(F.lit("x"), 100).alias("v"))
        by_rows = facts.broadcast_if_small(dim, max_rows=9)
        by_bytes = facts.broadcast_if_small(dim, max_bytes=500)
        for df in (by_rows, by_bytes):
            assert "BroadcastHashJoin" not in _join_plan(spark, df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_sales_fact_scan_is_pruned_and_filtered(spark, sf001):
    plan = _physical(sales.sales_fact(spark, sf001))
    items_scan = [line for line in plan.splitlines() if "order_items.parquet" in line]
    assert items_scan
    for line in items_scan:
        assert "IsNotNull(product_id)" in line and "IsNotNull(price)" in line
        assert "seller_id" not in line and "shipping_limit_date" not in line
    orders_scan = [line for line in plan.splitlines() if "shop_orders.parquet" in line]
    assert orders_scan and all("EqualTo(order_status,delivered)" in line for line in orders_scan)


def test_payment_fact_scan_is_pruned_and_filtered(spark, sf001):
    plan = _physical(payments.payment_fact(spark, sf001))
    pays = [line for line in plan.splitlines() if "payments.parquet" in line]
    assert pays and all("GreaterThan(payment_value" in line for line in pays)
    orders = [line for line in plan.splitlines() if "shop_orders.parquet" in line]
    assert orders and all("In(order_status, [delivered,invoiced,shipped])" in line for line in orders)
    assert all("customer_id" not in line for line in orders)
