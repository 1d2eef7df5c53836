"""Forecasts of how many items each category will sell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Months with known demand that are forecast too, as a track record, and months to come.
PAST_MONTHS, COMING_MONTHS = 12, 3
#: A forecast is the mean demand of this many months before it.
AVERAGED_MONTHS = 6


def demand_forecast(
    sold: DataFrame, past: int = PAST_MONTHS, coming: int = COMING_MONTHS, averaged: int = AVERAGED_MONTHS
) -> DataFrame:
    """Actual and forecast items of every category for the last ``past`` months and the ``coming`` ones.

    ``sold`` has one row for each item with ``category_final`` and ``purchased``, its
    time of purchase; items without one do not count. A month's forecast is the mean of the
    ``averaged`` months before it, months without sales included; the coming months
    all take the last months with known demand. After the first aggregation there
    is one number for each category and month.
    """
    month = (F.year("purchased") * 12 + F.month("purchased") - 1).alias("month")
    monthly = sold.where(F.col("purchased").isNotNull()).groupBy("category_final", month).agg(F.count(F.lit(1)).alias("n"))
    by_category = monthly.groupBy("category_final").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("demand"), F.max("month").alias("latest")
    )
    last = by_category.agg(F.max("latest").alias("last"))

    def demand(of) -> F.Column:
        return F.coalesce(F.try_element_at("demand", of), F.lit(0))

    known_until = F.least(F.col("month") - 1, F.col("last"))
    before = F.transform(F.sequence(known_until - (averaged - 1), known_until), demand)
    total = F.aggregate(before, F.lit(0).cast("long"), lambda total, n: total + n)
    return (
        by_category.join(F.broadcast(last))
        .withColumn("month", F.explode(F.sequence(F.col("last") - (past - 1), F.col("last") + coming)))
        .select(
            F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("year_month"),
            "category_final",
            F.when(F.col("month") <= F.col("last"), demand(F.col("month"))).alias("actual_items"),
            (total / averaged).alias("forecast_items"),
        )
    )
