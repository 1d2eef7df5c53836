"""Sorted previews, top-k cuts and selections over the published reports.

A global top-k is a sort followed by a limit, which Spark plans as
``TakeOrderedAndProject``: each task keeps only its own k best rows, so no
full sort or single-task gather of the report happens. Per-month cuts filter
on ranks computed over the whole month, so ties at the edge are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_key(name: str, descending: bool = False) -> Column:
    """NULLs first when ascending and last when descending."""
    col = F.col(name)
    return col.desc_nulls_last() if descending else col.asc_nulls_first()


def ordered_report(
    df: DataFrame, keys: Sequence[tuple[str, bool]], n: int | None = None
) -> DataFrame:
    """Sort by ``(column, descending)`` keys, optionally keeping the first ``n`` rows."""
    out = df.orderBy(*[sort_key(name, desc) for name, desc in keys])
    return out.limit(n) if n is not None else out


# Sort orders of the published reports as the reports are printed for review.
QUARTERLY_ORDER = (("year", False), ("quarter", False), ("total_revenue", True), ("category_final", False))


def report_preview(quarterly: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` rows of the quarterly report in its review order."""
    return ordered_report(quarterly, QUARTERLY_ORDER, n)


def top_categories(overall: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the highest revenue; ties by name, NULL first."""
    return ordered_report(overall, (("total_revenue", True), ("category_final", False)), k)


def top_categories_per_month(performance: DataFrame, k: int = 5) -> DataFrame:
    """Rows ranked ``k`` or better in their month, ties at the edge included."""
    return (
        performance.where(F.col("rank_in_month") <= k)
        .select(
            "year_month",
            "category_final",
            "total_revenue",
            "total_orders",
            "unique_orders",
            "rank_in_month",
            "revenue_percentile",
        )
        .orderBy(sort_key("year_month"), sort_key("rank_in_month"))
    )


def category_trend(performance: DataFrame, category: str = "furniture_decor") -> DataFrame:
    """One category's monthly revenue, item lines and moving averages, in month order."""
    return (
        performance.where(F.col("category_final") == category)
        .select(
            "year_month",
            "category_final",
            "total_revenue",
            "total_orders",
            "revenue_3month_avg",
            "orders_3month_avg",
        )
        .orderBy(sort_key("year_month"))
    )


def high_growth_categories(performance: DataFrame, threshold: float = 50) -> DataFrame:
    """Rows of every month whose growth is strictly above ``threshold`` percent."""
    return (
        performance.where(F.col("growth_rate") > threshold)
        .select("year_month", "category_final", "total_revenue", "prev_month_revenue", "growth_rate")
        .orderBy(F.col("growth_rate").desc())
    )
