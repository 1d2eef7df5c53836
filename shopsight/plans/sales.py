"""Category sales reports, each a function of (spark, data_dir).

``data_dir`` is a folder holding the sources as ``<table>.parquet``. Every
function returns a lazy DataFrame; only counts that check a dimension's size
before it is broadcast run while the query is built. The constants at the end
of the module state the same results in SQL over views named like the
sources, for checking the Spark plans against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.functions import commerce as fx
from shopsight.operators import facts, ranking, reconcile, reports, trends
from shopsight.plans.inputs import load_commerce
from shopsight.sources.readers import load_source


def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_category_sales(load_commerce(spark, data_dir).sales_fact())


def _performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.category_monthly_performance(_monthly(spark, data_dir))


# --- filters and joins ------------------------------------------------------

def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.delivered_orders(load_source(spark, data_dir, "shop_orders"))


def complete_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.complete_items(load_source(spark, data_dir, "order_items"))


def categorized_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.categorized_products(load_source(spark, data_dir, "products"))


def items_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_commerce(spark, data_dir)
    return facts.items_with_products(c.items, c.products)


def items_with_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_commerce(spark, data_dir)
    return facts.items_with_translation(c.items, c.products, c.translation)


def items_of_delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_commerce(spark, data_dir)
    return facts.items_of_delivered_orders(c.orders, c.items, c.products, c.translation)


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_commerce(spark, data_dir).sales_fact()


# --- derivations ---------------------------------------------------------------

def item_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    items = load_source(spark, data_dir, "order_items")
    return items.select(
        "order_id", "order_item_id", "price", "freight_value",
        fx.line_revenue().alias("total_revenue"),
    )


def category_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's reporting category: English name if translated, else original."""
    products = load_source(spark, data_dir, "products")
    translation = load_source(spark, data_dir, "category_translation").select(
        "product_category_name", "product_category_name_english"
    )
    joined = products.select("product_id", "product_category_name").join(
        translation, "product_category_name", "left"
    )
    return joined.select(
        "product_id",
        "product_category_name",
        "product_category_name_english",
        fx.reporting_category("product_category_name_english").alias("category_final"),
    )


# --- reports ------------------------------------------------------------------

def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _monthly(spark, data_dir)


def category_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _performance(spark, data_dir)


def category_overall_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_overall_performance(load_commerce(spark, data_dir).sales_fact())


def category_quarterly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_quarterly_sales(load_commerce(spark, data_dir).sales_fact())


def category_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.category_rank(_monthly(spark, data_dir))


def category_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.category_percentile(_monthly(spark, data_dir))


def category_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.category_moving_averages(_monthly(spark, data_dir))


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.category_growth(_monthly(spark, data_dir))


def category_trend(spark: SparkSession, data_dir: str, category: str = "furniture_decor") -> DataFrame:
    return ranking.category_trend(_performance(spark, data_dir), category)


def high_growth_categories(spark: SparkSession, data_dir: str, threshold: float = 50) -> DataFrame:
    return ranking.high_growth_categories(_performance(spark, data_dir), threshold)


def top_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ranking.top_categories(category_overall_performance(spark, data_dir), k)


def top_categories_per_month(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return ranking.top_categories_per_month(_performance(spark, data_dir), k)


def report_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return ranking.report_preview(category_quarterly_sales(spark, data_dir), n)


def category_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.category_revenue_reconciliation(load_commerce(spark, data_dir).sales_fact())


def approx_category_unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_monthly_category_sales(load_commerce(spark, data_dir).sales_fact())


# --- the same results in SQL ---------------------------------------------------------

SALES_FACT_SQL = """
WITH delivered AS (
  SELECT order_id, order_purchase_timestamp FROM shop_orders WHERE order_status = 'delivered'
), lines AS (
  SELECT order_id, product_id, price, freight_value FROM order_items
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL
), dim AS (
  SELECT p.product_id, p.product_category_name, t.product_category_name_english AS category
  FROM products p LEFT JOIN category_translation t
    ON p.product_category_name = t.product_category_name
  WHERE p.product_category_name IS NOT NULL
)
SELECT l.order_id, l.product_id, l.price, l.freight_value, d.product_category_name, d.category,
       o.order_purchase_timestamp,
       strftime(o.order_purchase_timestamp, '%Y-%m') AS year_month,
       CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
       CAST(quarter(o.order_purchase_timestamp) AS INTEGER) AS quarter,
       l.price + l.freight_value AS total_revenue,
       coalesce(d.category, d.product_category_name) AS category_final
FROM lines l JOIN delivered o ON l.order_id = o.order_id
LEFT JOIN dim d ON l.product_id = d.product_id
"""

MONTHLY_CATEGORY_SALES_SQL = f"""
SELECT year_month, category_final,
       CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue,
       count(order_id) AS total_orders,
       CAST(sum(price) AS DOUBLE) / NULLIF(count(price), 0) AS avg_price,
       CAST(sum(freight_value) AS DECIMAL(38,2)) AS total_freight,
       count(DISTINCT order_id) AS unique_orders,
       count(DISTINCT product_id) AS unique_products
FROM ({SALES_FACT_SQL}) f
GROUP BY year_month, category_final
"""

CATEGORY_MONTHLY_PERFORMANCE_SQL = f"""
WITH m AS ({MONTHLY_CATEGORY_SALES_SQL}),
w AS (
  SELECT m.*,
    CAST(rank() OVER (PARTITION BY year_month ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS rank_in_month,
    percent_rank() OVER (PARTITION BY year_month ORDER BY total_revenue DESC NULLS LAST) AS revenue_percentile,
    CAST(sum(total_revenue) OVER w3 AS DOUBLE) / NULLIF(count(total_revenue) OVER w3, 0) AS revenue_3month_avg,
    CAST(sum(total_orders) OVER w3 AS DOUBLE) / NULLIF(count(total_orders) OVER w3, 0) AS orders_3month_avg,
    lag(total_revenue) OVER wc AS prev_month_revenue
  FROM m
  WINDOW wc AS (PARTITION BY category_final ORDER BY year_month ASC NULLS FIRST),
         w3 AS (PARTITION BY category_final ORDER BY year_month ASC NULLS FIRST
                ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT year_month, category_final, total_revenue, total_orders, avg_price, total_freight,
       unique_orders, unique_products, rank_in_month, revenue_percentile,
       revenue_3month_avg, orders_3month_avg, prev_month_revenue,
       CAST(total_revenue - prev_month_revenue AS DOUBLE)
         / NULLIF(CAST(prev_month_revenue AS DOUBLE), 0) * 100.0 AS growth_rate
FROM w
"""

CATEGORY_OVERALL_PERFORMANCE_SQL = f"""
SELECT category_final,
       CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue,
       count(*) AS total_items_sold,
       count(DISTINCT order_id) AS unique_orders,
       CAST(sum(price) AS DOUBLE) / NULLIF(count(price), 0) AS avg_price,
       count(DISTINCT product_id) AS unique_products
FROM ({SALES_FACT_SQL}) f
GROUP BY category_final
"""

CATEGORY_QUARTERLY_SALES_SQL = f"""
SELECT year, quarter, category_final,
       CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue,
       count(order_id) AS total_orders,
       CAST(sum(price) AS DOUBLE) / NULLIF(count(price), 0) AS avg_price
FROM ({SALES_FACT_SQL}) f
GROUP BY year, quarter, category_final
"""

DELIVERED_ORDERS_SQL = "SELECT * FROM shop_orders WHERE order_status = 'delivered'"

COMPLETE_ITEMS_SQL = """
SELECT * FROM order_items
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL
"""

CATEGORIZED_PRODUCTS_SQL = "SELECT * FROM products WHERE product_category_name IS NOT NULL"

ITEMS_WITH_PRODUCTS_SQL = f"""
SELECT i.*, p.product_category_name
FROM ({COMPLETE_ITEMS_SQL}) i
LEFT JOIN (SELECT product_id, product_category_name FROM products
           WHERE product_category_name IS NOT NULL) p ON i.product_id = p.product_id
"""

ITEMS_WITH_TRANSLATION_SQL = f"""
SELECT i.*, t.product_category_name_english
FROM ({ITEMS_WITH_PRODUCTS_SQL}) i
LEFT JOIN category_translation t ON i.product_category_name = t.product_category_name
"""

ITEMS_OF_DELIVERED_ORDERS_SQL = f"""
SELECT i.order_id, i.product_id, i.price, i.freight_value, i.product_category_name,
       i.product_category_name_english AS category, o.order_purchase_timestamp
FROM ({ITEMS_WITH_TRANSLATION_SQL}) i
JOIN shop_orders o ON i.order_id = o.order_id AND o.order_status = 'delivered'
"""

ITEM_REVENUE_SQL = """
SELECT order_id, order_item_id, price, freight_value, price + freight_value AS total_revenue
FROM order_items
"""

CATEGORY_FALLBACK_SQL = """
SELECT p.product_id, p.product_category_name, t.product_category_name_english,
       coalesce(t.product_category_name_english, p.product_category_name) AS category_final
FROM products p LEFT JOIN category_translation t
  ON p.product_category_name = t.product_category_name
"""

CATEGORY_RANK_SQL = f"""
SELECT year_month, category_final, total_revenue,
       CAST(rank() OVER (PARTITION BY year_month ORDER BY total_revenue DESC NULLS LAST) AS INTEGER)
         AS rank_in_month
FROM ({MONTHLY_CATEGORY_SALES_SQL}) m
"""

CATEGORY_PERCENTILE_SQL = f"""
SELECT year_month, category_final, total_revenue,
       CAST(rank() OVER w AS INTEGER) AS rank_in_month,
       percent_rank() OVER w AS revenue_percentile
FROM ({MONTHLY_CATEGORY_SALES_SQL}) m
WINDOW w AS (PARTITION BY year_month ORDER BY total_revenue DESC NULLS LAST)
"""

CATEGORY_MOVING_AVERAGES_SQL = f"""
SELECT year_month, category_final, total_revenue, total_orders,
       CAST(sum(total_revenue) OVER w3 AS DOUBLE) / NULLIF(count(total_revenue) OVER w3, 0) AS revenue_3month_avg,
       CAST(sum(total_orders) OVER w3 AS DOUBLE) / NULLIF(count(total_orders) OVER w3, 0) AS orders_3month_avg
FROM ({MONTHLY_CATEGORY_SALES_SQL}) m
WINDOW w3 AS (PARTITION BY category_final ORDER BY year_month ASC NULLS FIRST
              ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

CATEGORY_GROWTH_SQL = f"""
SELECT year_month, category_final, total_revenue, prev_month_revenue,
       CAST(total_revenue - prev_month_revenue AS DOUBLE)
         / NULLIF(CAST(prev_month_revenue AS DOUBLE), 0) * 100.0 AS growth_rate
FROM (SELECT m.*, lag(total_revenue) OVER (PARTITION BY category_final
                                             ORDER BY year_month ASC NULLS FIRST) AS prev_month_revenue
      FROM ({MONTHLY_CATEGORY_SALES_SQL}) m) g
"""

CATEGORY_TREND_SQL = f"""
SELECT year_month, category_final, total_revenue, total_orders, revenue_3month_avg, orders_3month_avg
FROM ({CATEGORY_MONTHLY_PERFORMANCE_SQL}) p
WHERE category_final = 'furniture_decor'
ORDER BY year_month ASC NULLS FIRST
"""

HIGH_GROWTH_CATEGORIES_SQL = f"""
SELECT year_month, category_final, total_revenue, prev_month_revenue, growth_rate
FROM ({CATEGORY_MONTHLY_PERFORMANCE_SQL}) p
WHERE growth_rate > 50
ORDER BY growth_rate DESC
"""

TOP_CATEGORIES_SQL = f"""
SELECT * FROM ({CATEGORY_OVERALL_PERFORMANCE_SQL}) o
ORDER BY total_revenue DESC NULLS LAST, category_final ASC NULLS FIRST
LIMIT 10
"""

TOP_CATEGORIES_PER_MONTH_SQL = f"""
SELECT year_month, category_final, total_revenue, total_orders, unique_orders,
       rank_in_month, revenue_percentile
FROM ({CATEGORY_MONTHLY_PERFORMANCE_SQL}) p
WHERE rank_in_month <= 5
ORDER BY year_month ASC NULLS FIRST, rank_in_month
"""

REPORT_PREVIEW_SQL = f"""
SELECT * FROM ({CATEGORY_QUARTERLY_SALES_SQL}) q
ORDER BY year ASC NULLS FIRST, quarter ASC NULLS FIRST, total_revenue DESC NULLS LAST,
         category_final ASC NULLS FIRST
LIMIT 20
"""

CATEGORY_REVENUE_RECONCILIATION_SQL = f"""
WITH m AS (SELECT category_final, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS r
           FROM ({MONTHLY_CATEGORY_SALES_SQL}) x GROUP BY category_final),
     q AS (SELECT category_final, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS r
           FROM ({CATEGORY_QUARTERLY_SALES_SQL}) x GROUP BY category_final),
     o AS ({CATEGORY_OVERALL_PERFORMANCE_SQL})
SELECT o.category_final, m.r AS monthly_revenue, q.r AS quarterly_revenue,
       o.total_revenue AS overall_revenue,
       (m.r IS NOT DISTINCT FROM o.total_revenue) AND (q.r IS NOT DISTINCT FROM o.total_revenue)
         AS consistent
FROM o
LEFT JOIN m ON m.category_final IS NOT DISTINCT FROM o.category_final
LEFT JOIN q ON q.category_final IS NOT DISTINCT FROM o.category_final
"""

APPROX_CATEGORY_UNIQUE_ORDERS_EXACT_SQL = f"""
SELECT year_month, category_final, total_revenue, total_orders, avg_price,
       unique_orders AS approx_unique_orders, unique_products AS approx_unique_products
FROM ({MONTHLY_CATEGORY_SALES_SQL}) m
"""
