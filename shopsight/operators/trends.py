"""Window functions over the monthly reports: rank, percentile, moving
averages, growth and running totals.

They run on aggregated rows (months x categories or months x payment types),
never on the facts, so each window shuffle moves a few rows per group. All
windows of one partition key share a single sort: Spark plans one ``Window``
node per key. "Previous" and "3-month" mean rows: a month without sales is
skipped, not filled. Months order ascending with a NULL month first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.commerce import growth_percent, mean_of_decimal


def _series(key: str, period: str = "year_month"):
    return Window.partitionBy(key).orderBy(F.col(period).asc_nulls_first())


def _trailing(key: str, rows: int, period: str = "year_month"):
    return _series(key, period).rowsBetween(-(rows - 1), Window.currentRow)


def _month_ranking(period: str = "year_month", value: str = "total_revenue"):
    return Window.partitionBy(period).orderBy(F.col(value).desc_nulls_last())


def rank_columns(value: str = "total_revenue", period: str = "year_month") -> list:
    w = _month_ranking(period, value)
    return [
        F.rank().over(w).alias("rank_in_month"),
        F.percent_rank().over(w).alias("revenue_percentile"),
    ]


def moving_mean(col: str, window) -> F.Column:
    """Mean over a frame as exact sum / count; NULLs are left out."""
    return mean_of_decimal(F.sum(col).over(window), F.count(col).over(window))


def category_rank(monthly: DataFrame) -> DataFrame:
    """Rank within the month by revenue; ties share a rank and leave a gap,
    NULL revenue ranks after all others."""
    return monthly.select(
        "year_month",
        "category_final",
        "total_revenue",
        F.rank().over(_month_ranking()).alias("rank_in_month"),
    )


def category_percentile(monthly: DataFrame) -> DataFrame:
    """(rank - 1) / (n - 1) within the month: 0 for the best, 0 for a lone category."""
    return monthly.select("year_month", "category_final", "total_revenue", *rank_columns())


def category_moving_averages(monthly: DataFrame, rows: int = 3) -> DataFrame:
    w = _trailing("category_final", rows)
    return monthly.select(
        "year_month",
        "category_final",
        "total_revenue",
        "total_orders",
        moving_mean("total_revenue", w).alias("revenue_3month_avg"),
        moving_mean("total_orders", w).alias("orders_3month_avg"),
    )


def category_growth(monthly: DataFrame) -> DataFrame:
    prev = F.lag("total_revenue", 1).over(_series("category_final"))
    return (
        monthly.select("year_month", "category_final", "total_revenue", prev.alias("prev_month_revenue"))
        .withColumn("growth_rate", growth_percent("total_revenue", "prev_month_revenue"))
    )


def category_monthly_performance(monthly: DataFrame, rows: int = 3) -> DataFrame:
    """The flagship report: monthly sales with rank, percentile, moving averages
    and growth over the previous row."""
    by_cat = _series("category_final")
    trailing = _trailing("category_final", rows)
    return (
        monthly.select(
            "*",
            *rank_columns(),
            moving_mean("total_revenue", trailing).alias("revenue_3month_avg"),
            moving_mean("total_orders", trailing).alias("orders_3month_avg"),
            F.lag("total_revenue", 1).over(by_cat).alias("prev_month_revenue"),
        )
        .withColumn("growth_rate", growth_percent("total_revenue", "prev_month_revenue"))
        .select(
            "year_month",
            "category_final",
            "total_revenue",
            "total_orders",
            "avg_price",
            "total_freight",
            "unique_orders",
            "unique_products",
            "rank_in_month",
            "revenue_percentile",
            "revenue_3month_avg",
            "orders_3month_avg",
            "prev_month_revenue",
            "growth_rate",
        )
    )


# --- payments -------------------------------------------------------------

def payment_cumulative(monthly: DataFrame) -> DataFrame:
    """Running total of monthly value per payment type, never reset."""
    running = _series("payment_type").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "year_month",
        "payment_type",
        "total_value",
        F.sum("total_value").over(running).cast("decimal(38,2)").alias("cumulative_value"),
    )


def payment_moving_average(monthly: DataFrame, rows: int = 3) -> DataFrame:
    return monthly.select(
        "year_month",
        "payment_type",
        "total_value",
        moving_mean("total_value", _trailing("payment_type", rows)).alias("moving_avg_3month"),
    )


def payment_growth(monthly: DataFrame) -> DataFrame:
    prev = F.lag("total_value", 1).over(_series("payment_type"))
    return (
        monthly.select("year_month", "payment_type", "total_value", prev.alias("prev_month_value"))
        .withColumn("growth_rate", growth_percent("total_value", "prev_month_value"))
    )


def payment_growth_trends(monthly: DataFrame, rows: int = 3) -> DataFrame:
    """Monthly payment trends plus running total, moving average and growth."""
    series = _series("payment_type")
    running = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "year_month",
        "payment_type",
        "transaction_count",
        "total_value",
        "avg_value",
        "avg_installments",
        F.sum("total_value").over(running).cast("decimal(38,2)").alias("cumulative_value"),
        moving_mean("total_value", _trailing("payment_type", rows)).alias("moving_avg_3month"),
        F.lag("total_value", 1).over(series).alias("prev_month_value"),
    ).withColumn("growth_rate", growth_percent("total_value", "prev_month_value"))
