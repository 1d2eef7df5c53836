"""Aggregations of the commerce facts into report tables.

NULL is an ordinary group key. Money sums stay decimal (widened to
``decimal(38,2)``) so they do not depend on row order; means of money are the
exact decimal sum divided by the count. All aggregations are plain
``groupBy().agg()``, so Spark combines partially on the map side before the
shuffle - a hot key costs one row per map task, not one row per input line -
and exact distinct counts go through Spark's ``Expand``-based plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.commerce import mean_of_decimal

TOTAL = "decimal(38,2)"

# Group keys of the reports: each report has one row per distinct key tuple.
MONTHLY_CATEGORY_KEYS = ("year_month", "category_final")
CATEGORY_KEYS = ("category_final",)
QUARTERLY_CATEGORY_KEYS = ("year", "quarter", "category_final")
PAYMENT_TYPE_KEYS = ("payment_type",)
MONTHLY_PAYMENT_KEYS = ("year_month", "payment_type")
INSTALLMENT_PATTERN_KEYS = ("payment_range", "installment_category")
HOURLY_PAYMENT_KEYS = ("hour", "payment_type")


def _sum_money(col: str) -> F.Column:
    return F.sum(col).cast(TOTAL)


def _mean_money(col: str) -> F.Column:
    return mean_of_decimal(F.sum(col), F.count(col))


# --- sales ----------------------------------------------------------------

def monthly_category_sales(sales: DataFrame) -> DataFrame:
    """Per (year_month, category_final): revenue, item lines, mean price, freight,
    distinct orders and products. ``total_orders`` counts lines, not orders."""
    return sales.groupBy(*MONTHLY_CATEGORY_KEYS).agg(
        _sum_money("total_revenue").alias("total_revenue"),
        F.count("order_id").alias("total_orders"),
        _mean_money("price").alias("avg_price"),
        _sum_money("freight_value").alias("total_freight"),
        F.countDistinct("order_id").alias("unique_orders"),
        F.countDistinct("product_id").alias("unique_products"),
    )


def category_overall_performance(sales: DataFrame) -> DataFrame:
    """All-time sales per category; every category, NULL included, is kept."""
    return sales.groupBy(*CATEGORY_KEYS).agg(
        _sum_money("total_revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_items_sold"),
        F.countDistinct("order_id").alias("unique_orders"),
        _mean_money("price").alias("avg_price"),
        F.countDistinct("product_id").alias("unique_products"),
    )


def category_quarterly_sales(sales: DataFrame) -> DataFrame:
    return sales.groupBy(*QUARTERLY_CATEGORY_KEYS).agg(
        _sum_money("total_revenue").alias("total_revenue"),
        F.count("order_id").alias("total_orders"),
        _mean_money("price").alias("avg_price"),
    )


# --- payments -------------------------------------------------------------

def payment_type_summary(pay: DataFrame) -> DataFrame:
    return pay.groupBy(*PAYMENT_TYPE_KEYS).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.countDistinct("order_id").alias("unique_orders"),
        _sum_money("payment_value").alias("total_value"),
        _mean_money("payment_value").alias("avg_value"),
        F.min("payment_value").alias("min_value"),
        F.max("payment_value").alias("max_value"),
        F.avg("payment_installments").alias("avg_installments"),
    )


def payment_monthly_trends(pay: DataFrame) -> DataFrame:
    return pay.groupBy(*MONTHLY_PAYMENT_KEYS).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        _sum_money("payment_value").alias("total_value"),
        _mean_money("payment_value").alias("avg_value"),
        F.avg("payment_installments").alias("avg_installments"),
    )


def installment_patterns(pay: DataFrame) -> DataFrame:
    return pay.groupBy(*INSTALLMENT_PATTERN_KEYS).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg("payment_installments").alias("avg_installments"),
        _sum_money("payment_value").alias("total_value"),
        _mean_money("payment_value").alias("avg_value"),
    )


def hourly_payment_patterns(pay: DataFrame) -> DataFrame:
    return pay.groupBy(*HOURLY_PAYMENT_KEYS).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        _mean_money("payment_value").alias("avg_value"),
    )


def payment_cash_flow(pay: DataFrame) -> DataFrame:
    """Value ordered and first-month cash inflow: each payment books exactly one
    instalment in its purchase month and nothing later.

    The instalments are added as decimals, so the sum does not depend on the
    order in which tasks finish."""
    return pay.groupBy(*MONTHLY_PAYMENT_KEYS).agg(
        _sum_money("payment_value").alias("total_order_value"),
        F.sum(F.col("monthly_installment_amount").cast("decimal(38,18)")).cast("double").alias(
            "estimated_monthly_cash_inflow"
        ),
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg("payment_installments").alias("avg_installments"),
    )


def count_groups(fact: DataFrame, reports: dict[str, tuple[str, ...]], rows: str | None = None) -> DataFrame:
    """(stage, row_count) rows: for each report, the number of groups its keys
    form over ``fact`` - the report's row count - plus all rows as ``rows``.

    One pass over the fact. Key tuples are counted as structs, so a NULL key
    is a group of its own as in the reports.
    """
    counts = {name: F.countDistinct(F.struct(*keys)) for name, keys in reports.items()}
    if rows:
        counts = {rows: F.count(F.lit(1)), **counts}
    agg = fact.agg(*[c.alias(name) for name, c in counts.items()])
    pairs = ", ".join(f"'{name}', `{name}`" for name in counts)
    return agg.selectExpr(f"stack({len(counts)}, {pairs}) AS (stage, row_count)")


# --- approximate variants for very large inputs ------------------------------

# log2 of the number of HLL buckets of the DataSketches sketches. Small groups
# are counted exactly in the sketch's list and set modes; large ones have a
# relative standard error of 1.04 / sqrt(2^14), about 0.8%, so the 5% error
# budget of these reports is six standard errors.
SKETCH_LG_K = 14


def approx_distinct(col: str, lg_k: int = SKETCH_LG_K) -> F.Column:
    """Approximate distinct count of non-null values from a fixed-size sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_monthly_category_sales(sales: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Monthly category sales with sketch-based distinct counts instead of exact ones.

    Avoids the ``Expand`` of exact distinct counts: each map task keeps one
    bounded sketch per group and the sketches merge after the shuffle, so the
    shuffle does not grow with the number of distinct orders or products.
    """
    return sales.groupBy(*MONTHLY_CATEGORY_KEYS).agg(
        _sum_money("total_revenue").alias("total_revenue"),
        F.count("order_id").alias("total_orders"),
        _mean_money("price").alias("avg_price"),
        approx_distinct("order_id", lg_k).alias("approx_unique_orders"),
        approx_distinct("product_id", lg_k).alias("approx_unique_products"),
    )


def approx_payment_type_summary(pay: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    agg = pay.groupBy(*PAYMENT_TYPE_KEYS).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        approx_distinct("order_id", lg_k).alias("approx_unique_orders"),
        _sum_money("payment_value").alias("total_value"),
        _mean_money("payment_value").alias("avg_value"),
        F.min("payment_value").alias("min_value"),
        F.max("payment_value").alias("max_value"),
        F.avg("payment_installments").alias("avg_installments"),
    )
    # A group cannot hold more distinct orders than payments.
    return agg.withColumn(
        "approx_unique_orders", F.least("approx_unique_orders", "transaction_count")
    )


def installment_receivables(fact: DataFrame) -> DataFrame:
    """What falls due in each month when every payment is spread evenly over its instalment months.

    The first part falls due in the month of the purchase. Payments without a
    purchase time or with fewer than one instalment are left out. Payments are
    added up by month, type and number of instalments first, so only those sums are
    spread over months.
    """
    plans = (
        fact.where(F.col("year_month").isNotNull() & (F.col("payment_installments") >= 1))
        .groupBy("year_month", "payment_type", "payment_installments")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").cast("double").alias("value"))
    )
    part = F.col("value") / F.col("payment_installments")
    due = plans.select(
        "payment_type", "payments", part.alias("part"), F.to_date("year_month", "yyyy-MM").alias("bought"),
        F.explode(F.sequence(F.lit(0), F.col("payment_installments") - 1)).alias("months_later"),
    )
    due_month = F.date_format(F.add_months("bought", F.col("months_later")), "yyyy-MM")
    return due.groupBy(due_month.alias("due_month"), "payment_type").agg(
        F.sum("payments").alias("instalments_due"),
        F.sum("part").alias("amount_due"),
        F.sum(F.when(F.col("months_later") > 0, F.col("part")).otherwise(0.0)).alias("from_earlier_months"),
    )
