"""Reports on customers, sellers, demand and the state of the commerce sources, as queries of (spark, data_dir).

SQL constants state the same results over views named like the sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.commerce import reporting_category
from shopsight.operators import baskets, customers, demand, facts, sellers, source_checks
from shopsight.plans.inputs import load_commerce


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new customers buy again in the months that follow, over delivered orders."""
    return customers.customer_retention(facts.delivered_orders(load_commerce(spark, data_dir).orders))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that buyers take in the same order, to recommend them together, over delivered orders."""
    c = load_commerce(spark, data_dir)
    return baskets.products_bought_together(facts.delivered_orders(c.orders), facts.complete_items(c.items))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers by revenue, with the share of their orders that reach the buyer late."""
    c = load_commerce(spark, data_dir)
    return sellers.seller_scorecard(facts.delivered_orders(c.orders), facts.complete_items(c.items))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that each category will sell in the next three months, with the forecasts of the last twelve."""
    c = load_commerce(spark, data_dir)
    purchased = facts.payable_orders(c.orders).select("order_id", F.col("order_purchase_timestamp").alias("purchased"))
    sold = facts.complete_items(c.items).select("order_id", "product_id").join(purchased, "order_id")
    sold = sold.join(facts.product_dimension(c.products, c.translation), "product_id", "left")
    return demand.demand_forecast(sold.select("purchased", reporting_category().alias("category_final")))


def commerce_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the source rows and orders that would distort the reports, to read before they run."""
    c = load_commerce(spark, data_dir)
    return source_checks.source_audit(c.orders, c.items, c.products, c.payments)


CUSTOMER_RETENTION_SQL = """
WITH bought AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_purchase_timestamp) AS m
  FROM shop_orders WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
), cohorts AS (SELECT customer_id, min(m) AS c FROM bought GROUP BY 1),
sizes AS (SELECT c, count(*) AS n FROM cohorts GROUP BY 1)
SELECT strftime(c, '%Y-%m') AS cohort_month, CAST(date_diff('month', c, m) AS INTEGER) AS months_since,
       any_value(n) AS cohort_size, count(*) AS active_customers, count(*) / any_value(n) AS retention
FROM bought JOIN cohorts USING (customer_id) JOIN sizes USING (c)
GROUP BY c, m
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (
  SELECT DISTINCT order_id, product_id FROM order_items
  WHERE product_id IS NOT NULL AND price IS NOT NULL
    AND order_id IN (SELECT order_id FROM shop_orders WHERE order_status = 'delivered')
), c AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, orders_together / ca.n AS confidence_a,
       orders_together / cb.n AS confidence_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM b) / (ca.n * cb.n) AS lift
FROM p JOIN c ca ON ca.product_id = product_a JOIN c cb ON cb.product_id = product_b
"""

SELLER_SCORECARD_SQL = """
WITH pairs AS (
  SELECT i.order_id, seller_id, price + freight_value AS revenue, order_delivered_customer_date AS arrived,
         CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS late
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  WHERE order_status = 'delivered' AND product_id IS NOT NULL AND price IS NOT NULL
), sellers AS (
  SELECT seller_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue,
         count(DISTINCT order_id) AS delivered_orders,
         count(DISTINCT order_id) FILTER (arrived IS NOT NULL) AS dated_orders,
         count(DISTINCT order_id) FILTER (late) AS late_orders
  FROM pairs GROUP BY 1
)
SELECT seller_id, total_revenue, CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       delivered_orders, dated_orders, late_orders, late_orders / nullif(dated_orders, 0) AS late_share
FROM sellers
"""

CATEGORY_DEMAND_FORECAST_SQL = """
WITH sold AS (
  SELECT date_trunc('month', order_purchase_timestamp) AS m,
         coalesce(product_category_name_english, p.product_category_name) AS category_final
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  LEFT JOIN products p ON p.product_id = i.product_id
  LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
  WHERE i.product_id IS NOT NULL AND price IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    AND order_status IN ('delivered', 'invoiced', 'shipped')
), ends AS (SELECT max(m) AS last_month FROM sold),
wanted AS (
  SELECT category_final, last_month, last_month + to_months(CAST(k AS INTEGER)) AS m
  FROM (SELECT DISTINCT category_final FROM sold), ends, range(-11, 4) r(k)
)
SELECT strftime(w.m, '%Y-%m') AS year_month, w.category_final,
       CASE WHEN w.m <= last_month THEN count(*) FILTER (s.m = w.m) END AS actual_items,
       count(*) FILTER (s.m < w.m AND s.m >= least(w.m, last_month + INTERVAL 1 MONTH) - INTERVAL 6 MONTH) / 6 AS forecast_items
FROM wanted w JOIN sold s ON s.category_final IS NOT DISTINCT FROM w.category_final
GROUP BY w.m, w.category_final, last_month
"""


def _repeated(table: str) -> str:
    return f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"


def _unmatched(table: str, key: str, other: str) -> str:
    return f"(SELECT count(*) FROM {table} t WHERE NOT EXISTS (SELECT 1 FROM {other} o WHERE o.{key} = t.{key}))"


def _ids_without(table: str) -> str:
    return f"(SELECT count(DISTINCT order_id) FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM {table} WHERE order_id IS NOT NULL))"


_STATUSES = "('delivered', 'invoiced', 'shipped')"
_CHECKS = {
    "repeated_orders": _repeated("shop_orders"),
    "repeated_items": _repeated("order_items"),
    "repeated_payments": _repeated("payments"),
    "conflicting_orders": "(SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM shop_orders) "
    "WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))",
    "items_without_order": _unmatched("order_items", "order_id", "shop_orders"),
    "payments_without_order": _unmatched("payments", "order_id", "shop_orders"),
    "items_without_product": _unmatched("order_items", "product_id", "products"),
    "orders_without_items": _ids_without("order_items"),
    "orders_without_payments": _ids_without("payments"),
    "misspelt_statuses": f"(SELECT count(*) FROM shop_orders WHERE order_status NOT IN {_STATUSES} "
    f"AND lower(trim(order_status)) IN {_STATUSES})",
}

COMMERCE_SOURCE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, CAST({count} AS BIGINT) AS row_count" for name, count in _CHECKS.items()
)
