"""How well each seller sells and delivers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.commerce import line_revenue
from shopsight.session import checkpoint_root

TOTAL = "decimal(38,2)"


def _band(amount: Column) -> Column:
    """A whole number that never falls as ``amount`` rises: sixteen bands for each doubling."""
    size = F.log2(1 + F.abs(amount).cast("double"))
    return F.floor(16 * F.signum(amount.cast("double")) * size)


def revenue_rank(sellers: DataFrame) -> DataFrame:
    """``sellers`` with ``revenue_rank``: 1 + the sellers with a strictly higher total, null being lowest.

    Sellers are ranked inside bands of revenue. What ranks above a whole band is
    added from the sizes of the bands, of which there are some hundreds, so no
    task sorts all sellers.
    """
    banded = sellers.withColumn("band", F.coalesce(_band(F.col("total_revenue")), F.lit(-(2**31))))
    higher = Window.orderBy(F.col("band").desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = (
        banded.groupBy("band")
        .agg(F.count(F.lit(1)).alias("size"))
        .select("band", F.coalesce(F.sum("size").over(higher), F.lit(0)).alias("above"))
    )
    inside = F.rank().over(Window.partitionBy("band").orderBy(F.col("total_revenue").desc_nulls_last()))
    return (
        banded.withColumn("inside", inside)
        .join(F.broadcast(above), "band")
        .withColumn("revenue_rank", (F.col("above") + F.col("inside")).cast("int"))
        .drop("band", "above", "inside")
    )


def seller_scorecard(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue, its rank, and the share of late orders of every seller, over delivered orders.

    Repeated rows add to the revenue, as in the sales reports, but an order counts
    once for each of its sellers. It is late if it reached the buyer on a later day than
    promised. Orders and lines are each reduced to one row for an order (and seller)
    before they are joined.
    """
    arrived, promised = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    placed = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(arrived.isNotNull()).alias("dated"),
        F.coalesce(F.max(arrived.cast("date") > promised.cast("date")), F.lit(False)).alias("late"),
    )
    sold = items.groupBy("order_id", "seller_id").agg(F.sum(line_revenue()).alias("revenue"))
    sellers = (
        sold.join(placed, "order_id")
        .groupBy("seller_id")
        .agg(
            F.sum((F.col("revenue") * F.col("copies")).cast(TOTAL)).cast(TOTAL).alias("total_revenue"),
            F.count(F.lit(1)).alias("delivered_orders"),
            F.count_if("dated").alias("dated_orders"),
            F.count_if("late").alias("late_orders"),
        )
    )
    # The ranking reads the sellers twice; they are kept so that the item lines are read once.
    checkpoint_root(orders.sparkSession)
    return revenue_rank(sellers.checkpoint()).select(
        "seller_id",
        "total_revenue",
        "revenue_rank",
        "delivered_orders",
        "dated_orders",
        "late_orders",
        F.try_divide("late_orders", "dated_orders").alias("late_share"),
    )
