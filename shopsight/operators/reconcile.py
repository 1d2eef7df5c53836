"""Cross-checks between reports.

Aggregates are stacked and grouped once more instead of being outer-joined: a
NULL key is then an ordinary group, and every input is pre-aggregated before the
final shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOTAL = "decimal(38,2)"


def category_revenue_reconciliation(sales: DataFrame) -> DataFrame:
    """Per category: revenue summed over months, over quarters and all time,
    and whether the three agree (two NULLs agree).

    One pass over the item lines adds up all three; only rows that are already
    summed by month, quarter or category are grouped again.
    """
    summed = sales.groupingSets(
        [["category_final", "year_month"], ["category_final", "year", "quarter"], ["category_final"]],
        "category_final", "year_month", "year", "quarter",
    ).agg(
        F.sum("total_revenue").cast(TOTAL).alias("revenue"),
        (F.grouping("year_month") == 0).alias("by_month"),
        (F.grouping("year") == 0).alias("by_quarter"),
    )

    def revenue_of(rows: F.Column) -> F.Column:
        return F.sum(F.when(rows, F.col("revenue"))).cast(TOTAL)

    by_month, by_quarter = F.col("by_month"), F.col("by_quarter")
    return summed.groupBy("category_final").agg(
        revenue_of(by_month).alias("monthly_revenue"),
        revenue_of(by_quarter).alias("quarterly_revenue"),
        revenue_of(~by_month & ~by_quarter).alias("overall_revenue"),
    ).withColumn(
        "consistent",
        F.col("monthly_revenue").eqNullSafe(F.col("overall_revenue"))
        & F.col("quarterly_revenue").eqNullSafe(F.col("overall_revenue")),
    )


def sales_payment_reconciliation(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Per purchase month: delivered item revenue, accepted payment value and the gap."""
    zero = F.lit(0).cast(TOTAL)
    s = sales.groupBy("year_month").agg(F.sum("total_revenue").cast(TOTAL).alias("sales_revenue"))
    p = payments.groupBy("year_month").agg(F.sum("payment_value").cast(TOTAL).alias("payment_value"))
    stacked = s.select("year_month", "sales_revenue", zero.alias("payment_value")).unionByName(
        p.select("year_month", zero.alias("sales_revenue"), "payment_value")
    )
    return stacked.groupBy("year_month").agg(
        F.sum(F.coalesce("sales_revenue", zero)).cast(TOTAL).alias("sales_revenue"),
        F.sum(F.coalesce("payment_value", zero)).cast(TOTAL).alias("payment_value"),
    ).withColumn("difference", (F.col("payment_value") - F.col("sales_revenue")).cast(TOTAL))
