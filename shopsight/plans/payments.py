"""Payment behaviour reports, each a function of (spark, data_dir).

The SQL constants at the end state the same results over views named like
the sources, for checking the Spark plans against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.functions import calendar
from shopsight.functions import commerce as fx
from shopsight.operators import facts, reconcile, reports, trends
from shopsight.plans.inputs import load_commerce
from shopsight.plans.sales import SALES_FACT_SQL
from shopsight.sources.readers import load_source


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_commerce(spark, data_dir).payment_fact()


def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_monthly_trends(_fact(spark, data_dir))


def payable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.payable_orders(load_source(spark, data_dir, "shop_orders"))


def positive_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.positive_payments(load_source(spark, data_dir, "payments"))


def payments_of_payable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_commerce(spark, data_dir)
    return facts.payments_of_payable_orders(c.orders, c.payments)


def payment_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fact(spark, data_dir)


def purchase_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = load_source(spark, data_dir, "shop_orders")
    return orders.select(
        "order_id",
        "order_purchase_timestamp",
        *calendar.calendar_columns("order_purchase_timestamp", calendar.ALL_PARTS),
    )


def payment_range_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load_source(spark, data_dir, "payments")
    return p.select("order_id", "payment_sequential", "payment_value",
                    fx.payment_range().alias("payment_range"))


def installment_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load_source(spark, data_dir, "payments")
    return p.select("order_id", "payment_sequential", "payment_installments",
                    fx.installment_category().alias("installment_category"))


def monthly_installment_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load_source(spark, data_dir, "payments")
    return p.select("order_id", "payment_sequential", "payment_value", "payment_installments",
                    fx.installment_amount().alias("monthly_installment_amount"))


def payment_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_type_summary(_fact(spark, data_dir))


def payment_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return _monthly(spark, data_dir)


def installment_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.installment_patterns(_fact(spark, data_dir))


def hourly_payment_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_payment_patterns(_fact(spark, data_dir))


def payment_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_cash_flow(_fact(spark, data_dir))


def payment_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.payment_cumulative(_monthly(spark, data_dir))


def payment_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.payment_moving_average(_monthly(spark, data_dir))


def payment_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.payment_growth(_monthly(spark, data_dir))


def payment_growth_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.payment_growth_trends(_monthly(spark, data_dir))


def installment_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """What falls due each month from accepted payments, later instalments included."""
    return reports.installment_receivables(load_commerce(spark, data_dir).payment_fact())


def sales_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_commerce(spark, data_dir)
    return reconcile.sales_payment_reconciliation(c.sales_fact(), c.payment_fact())


def approx_payment_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_payment_type_summary(_fact(spark, data_dir))


# --- the same results in SQL ---------------------------------------------------------

PAYMENT_FACT_SQL = """
SELECT p.order_id, p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value,
       o.order_status, o.order_purchase_timestamp,
       strftime(o.order_purchase_timestamp, '%Y-%m') AS year_month,
       CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month,
       CAST(dayofweek(o.order_purchase_timestamp) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(o.order_purchase_timestamp) AS INTEGER) AS hour,
       CASE WHEN p.payment_value < 50 THEN '0-50'
            WHEN p.payment_value < 100 THEN '50-100'
            WHEN p.payment_value < 200 THEN '100-200'
            WHEN p.payment_value < 500 THEN '200-500'
            ELSE '500+' END AS payment_range,
       CASE WHEN p.payment_installments = 1 THEN 'Single Payment'
            WHEN p.payment_installments BETWEEN 2 AND 3 THEN '2-3 Installments'
            WHEN p.payment_installments BETWEEN 4 AND 6 THEN '4-6 Installments'
            WHEN p.payment_installments BETWEEN 7 AND 12 THEN '7-12 Installments'
            ELSE '12+ Installments' END AS installment_category,
       CAST(p.payment_value AS DOUBLE) / NULLIF(CAST(p.payment_installments AS DOUBLE), 0)
         AS monthly_installment_amount
FROM payments p
JOIN shop_orders o ON p.order_id = o.order_id
WHERE p.payment_value > 0 AND o.order_status IN ('delivered', 'invoiced', 'shipped')
"""

PAYABLE_ORDERS_SQL = """
SELECT * FROM shop_orders WHERE order_status IN ('delivered', 'invoiced', 'shipped')
"""

POSITIVE_PAYMENTS_SQL = "SELECT * FROM payments WHERE payment_value > 0"

PAYMENTS_OF_PAYABLE_ORDERS_SQL = """
SELECT p.order_id, p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value,
       o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_customer_date, o.order_estimated_delivery_date
FROM payments p JOIN shop_orders o ON p.order_id = o.order_id
WHERE p.payment_value > 0 AND o.order_status IN ('delivered', 'invoiced', 'shipped')
"""

PURCHASE_CALENDAR_FEATURES_SQL = """
SELECT order_id, order_purchase_timestamp,
       strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
       CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
       CAST(quarter(order_purchase_timestamp) AS INTEGER) AS quarter,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
       CAST(dayofweek(order_purchase_timestamp) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour
FROM shop_orders
"""

PAYMENT_RANGE_BANDS_SQL = """
SELECT order_id, payment_sequential, payment_value,
       CASE WHEN payment_value < 50 THEN '0-50'
            WHEN payment_value < 100 THEN '50-100'
            WHEN payment_value < 200 THEN '100-200'
            WHEN payment_value < 500 THEN '200-500'
            ELSE '500+' END AS payment_range
FROM payments
"""

INSTALLMENT_CATEGORIES_SQL = """
SELECT order_id, payment_sequential, payment_installments,
       CASE WHEN payment_installments = 1 THEN 'Single Payment'
            WHEN payment_installments BETWEEN 2 AND 3 THEN '2-3 Installments'
            WHEN payment_installments BETWEEN 4 AND 6 THEN '4-6 Installments'
            WHEN payment_installments BETWEEN 7 AND 12 THEN '7-12 Installments'
            ELSE '12+ Installments' END AS installment_category
FROM payments
"""

MONTHLY_INSTALLMENT_AMOUNT_SQL = """
SELECT order_id, payment_sequential, payment_value, payment_installments,
       CAST(payment_value AS DOUBLE) / NULLIF(CAST(payment_installments AS DOUBLE), 0)
         AS monthly_installment_amount
FROM payments
"""

PAYMENT_TYPE_SUMMARY_SQL = f"""
SELECT payment_type, count(*) AS transaction_count, count(DISTINCT order_id) AS unique_orders,
       CAST(sum(payment_value) AS DECIMAL(38,2)) AS total_value,
       CAST(sum(payment_value) AS DOUBLE) / NULLIF(count(payment_value), 0) AS avg_value,
       min(payment_value) AS min_value, max(payment_value) AS max_value,
       avg(payment_installments) AS avg_installments
FROM ({PAYMENT_FACT_SQL}) f GROUP BY payment_type
"""

PAYMENT_MONTHLY_TRENDS_SQL = f"""
SELECT year_month, payment_type, count(*) AS transaction_count,
       CAST(sum(payment_value) AS DECIMAL(38,2)) AS total_value,
       CAST(sum(payment_value) AS DOUBLE) / NULLIF(count(payment_value), 0) AS avg_value,
       avg(payment_installments) AS avg_installments
FROM ({PAYMENT_FACT_SQL}) f GROUP BY year_month, payment_type
"""

INSTALLMENT_PATTERNS_SQL = f"""
SELECT payment_range, installment_category, count(*) AS transaction_count,
       avg(payment_installments) AS avg_installments,
       CAST(sum(payment_value) AS DECIMAL(38,2)) AS total_value,
       CAST(sum(payment_value) AS DOUBLE) / NULLIF(count(payment_value), 0) AS avg_value
FROM ({PAYMENT_FACT_SQL}) f GROUP BY payment_range, installment_category
"""

HOURLY_PAYMENT_PATTERNS_SQL = f"""
SELECT hour, payment_type, count(*) AS transaction_count,
       CAST(sum(payment_value) AS DOUBLE) / NULLIF(count(payment_value), 0) AS avg_value
FROM ({PAYMENT_FACT_SQL}) f GROUP BY hour, payment_type
"""

PAYMENT_CASH_FLOW_SQL = f"""
SELECT year_month, payment_type,
       CAST(sum(payment_value) AS DECIMAL(38,2)) AS total_order_value,
       sum(monthly_installment_amount) AS estimated_monthly_cash_inflow,
       count(*) AS transaction_count,
       avg(payment_installments) AS avg_installments
FROM ({PAYMENT_FACT_SQL}) f GROUP BY year_month, payment_type
"""

_PAYMENT_SERIES = """
WINDOW s AS (PARTITION BY payment_type ORDER BY year_month ASC NULLS FIRST),
       run AS (PARTITION BY payment_type ORDER BY year_month ASC NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       w3 AS (PARTITION BY payment_type ORDER BY year_month ASC NULLS FIRST
              ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

PAYMENT_CUMULATIVE_SQL = f"""
SELECT year_month, payment_type, total_value,
       CAST(sum(total_value) OVER run AS DECIMAL(38,2)) AS cumulative_value
FROM ({PAYMENT_MONTHLY_TRENDS_SQL}) m
{_PAYMENT_SERIES}
"""

PAYMENT_MOVING_AVERAGE_SQL = f"""
SELECT year_month, payment_type, total_value,
       CAST(sum(total_value) OVER w3 AS DOUBLE) / NULLIF(count(total_value) OVER w3, 0)
         AS moving_avg_3month
FROM ({PAYMENT_MONTHLY_TRENDS_SQL}) m
{_PAYMENT_SERIES}
"""

PAYMENT_GROWTH_SQL = f"""
SELECT year_month, payment_type, total_value, prev_month_value,
       CAST(total_value - prev_month_value AS DOUBLE)
         / NULLIF(CAST(prev_month_value AS DOUBLE), 0) * 100.0 AS growth_rate
FROM (SELECT m.*, lag(total_value) OVER s AS prev_month_value
      FROM ({PAYMENT_MONTHLY_TRENDS_SQL}) m {_PAYMENT_SERIES}) g
"""

PAYMENT_GROWTH_TRENDS_SQL = f"""
SELECT year_month, payment_type, transaction_count, total_value, avg_value, avg_installments,
       cumulative_value, moving_avg_3month, prev_month_value,
       CAST(total_value - prev_month_value AS DOUBLE)
         / NULLIF(CAST(prev_month_value AS DOUBLE), 0) * 100.0 AS growth_rate
FROM (SELECT m.*,
             CAST(sum(total_value) OVER run AS DECIMAL(38,2)) AS cumulative_value,
             CAST(sum(total_value) OVER w3 AS DOUBLE) / NULLIF(count(total_value) OVER w3, 0)
               AS moving_avg_3month,
             lag(total_value) OVER s AS prev_month_value
      FROM ({PAYMENT_MONTHLY_TRENDS_SQL}) m {_PAYMENT_SERIES}) g
"""

SALES_PAYMENT_RECONCILIATION_SQL = f"""
WITH s AS (SELECT year_month, sum(total_revenue) AS r FROM ({SALES_FACT_SQL}) f GROUP BY year_month),
     p AS (SELECT year_month, sum(payment_value) AS v FROM ({PAYMENT_FACT_SQL}) f GROUP BY year_month),
     k AS (SELECT year_month FROM s UNION SELECT year_month FROM p)
SELECT k.year_month,
       CAST(coalesce(s.r, 0) AS DECIMAL(38,2)) AS sales_revenue,
       CAST(coalesce(p.v, 0) AS DECIMAL(38,2)) AS payment_value,
       CAST(coalesce(p.v, 0) - coalesce(s.r, 0) AS DECIMAL(38,2)) AS difference
FROM k
LEFT JOIN s ON s.year_month IS NOT DISTINCT FROM k.year_month
LEFT JOIN p ON p.year_month IS NOT DISTINCT FROM k.year_month
"""
