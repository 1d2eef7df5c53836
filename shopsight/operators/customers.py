"""How many of each month's new customers buy again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def customer_retention(orders: DataFrame) -> DataFrame:
    """Customers active in each month after their first, by the month of their first purchase.

    ``orders`` are purchases; those without a purchase time do not count. A
    customer is reduced to the months they bought in before anything is joined or
    ranked, so repeated orders change nothing.
    """
    month = F.trunc(F.col("order_purchase_timestamp").cast("date"), "month")
    months = (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(month).alias("first"), F.collect_set(month).alias("months"))
    )
    active = (
        months.select("first", F.explode("months").alias("month"))
        .withColumn("months_since", F.months_between("month", "first").cast("int"))
        .groupBy("first", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    # Everyone is active in their first month, which makes that count the cohort's size.
    size = F.first("active_customers").over(Window.partitionBy("first").orderBy("months_since"))
    return active.withColumn("cohort_size", size).select(
        F.date_format("first", "yyyy-MM").alias("cohort_month"),
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )
