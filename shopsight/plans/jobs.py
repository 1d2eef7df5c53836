"""The batch jobs: ingest the commerce sources, and build and publish the
category sales and payment behaviour reports.

Each job reads its sources with declared schemas, builds one shared fact,
keeps the columns its reports use (memory, spilling to disk) while they read it,
replaces every report table whole (see ``sources.publish``) and reports
row counts per stage. A rerun on the same input publishes identical contents.
Published tables live below ``spark.checkpoint.dir``, where the next session
replaces them, unless an output folder is given. What a job returns stays
readable when a later run replaces the tables. ``source_format`` is ``parquet``
or ``csv``.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopsight.operators import extracts, facts, repairs, reports, trends
from shopsight.plans import inputs
from shopsight.plans.inputs import Commerce, load_commerce
from shopsight.session import output_folder
from shopsight.sources.publish import name_table, write_table
from shopsight.sources.readers import load_source
from shopsight.sources.schemas import COMMERCE_SOURCES

SALES_REPORTS = ("category_monthly_performance", "category_overall_performance", "category_quarterly_sales")
PAYMENT_REPORTS = (
    "payment_type_summary",
    "payment_monthly_trends",
    "installment_patterns",
    "hourly_payment_patterns",
    "payment_cash_flow",
    "payment_growth_trends",
)
#: The columns that hold a report's total amount.
AMOUNTS = ("total_revenue", "total_value", "total_order_value")


def _stacked_counts(df: DataFrame, stages: dict[str, Column | None]) -> DataFrame:
    """One scan of ``df`` counting rows per stage (all rows for ``None``), as (stage, row_count) rows."""
    agg = df.agg(*[
        (F.count(F.lit(1)) if cond is None else F.count_if(cond)).alias(name)
        for name, cond in stages.items()
    ])
    pairs = ", ".join(f"'{name}', `{name}`" for name in stages)
    return agg.selectExpr(f"stack({len(stages)}, {pairs}) AS (stage, row_count)")


# What the reports read of each fact.
SALES_REPORT_COLUMNS = (
    "order_id", "product_id", "price", "freight_value", "total_revenue",
    "year_month", "year", "quarter", "category_final",
)
PAYMENT_REPORT_COLUMNS = (
    "order_id", "payment_type", "payment_installments", "payment_value", "year_month", "hour",
    "payment_range", "installment_category", "monthly_installment_amount",
)

SALES_SOURCES = (inputs.ORDERS, inputs.ITEMS, inputs.PRODUCTS, inputs.TRANSLATION)
PAYMENT_SOURCES = (inputs.ORDERS, inputs.PAYMENTS)


def _source_stages(source: str) -> dict[str, Column | None]:
    """Stages counted on one source: all rows as loaded, then the rows each filter keeps."""
    return {
        inputs.ORDERS: {
            "orders_loaded": None,
            "delivered_orders": facts.is_delivered(),
            "payable_orders": facts.is_payable(),
        },
        inputs.ITEMS: {"items_loaded": None, "complete_items": facts.is_complete_item()},
        inputs.PRODUCTS: {"products_loaded": None, "categorized_products": facts.is_categorized()},
        inputs.TRANSLATION: {"translations_loaded": None},
        inputs.PAYMENTS: {"payments_loaded": None, "positive_payments": facts.is_positive_payment()},
    }[source]


def source_stage_counts(
    c: Commerce, sources: tuple[str, ...] = (*SALES_SOURCES, inputs.PAYMENTS), keep: tuple[str, ...] | None = None
) -> DataFrame:
    """Loaded and cleaned row counts of ``sources``, one scan per source;
    only the ``keep`` stages when given."""
    parts = []
    for source in sources:
        stages = {k: v for k, v in _source_stages(source).items() if keep is None or k in keep}
        if stages:
            parts.append(_stacked_counts(c.table(source), stages))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts after load, clean, join and aggregate of both commerce jobs.

    Each source and each fact is read once: a report's row count is the number
    of distinct group keys it has over its fact, so the reports themselves are
    not built.
    """
    c = load_commerce(spark, data_dir)
    sales = reports.count_groups(c.sales_fact(), {
        "category_monthly": reports.MONTHLY_CATEGORY_KEYS,
        "category_overall": reports.CATEGORY_KEYS,
        "category_quarterly": reports.QUARTERLY_CATEGORY_KEYS,
    }, rows="sales_fact")
    pay = reports.count_groups(c.payment_fact(), {
        "payment_type_summary": reports.PAYMENT_TYPE_KEYS,
        "payment_monthly": reports.MONTHLY_PAYMENT_KEYS,
        "installment_patterns": reports.INSTALLMENT_PATTERN_KEYS,
        "hourly_payment": reports.HOURLY_PAYMENT_KEYS,
        "payment_cash_flow": reports.MONTHLY_PAYMENT_KEYS,
    }, rows="payment_fact")
    return source_stage_counts(c).unionByName(sales).unionByName(pay)


def _publish_counted(df: DataFrame, target: str, name: str) -> tuple[str, int]:
    """Publish ``df`` and count its rows in the same pass."""
    obs = Observation(name)
    path = write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), target)
    return path, obs.get["rows"]


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "stage string, row_count bigint")


def run_category_sales(c: Commerce, out_root: str) -> dict[str, str]:
    """Build the sales fact once, publish the three category reports and the stage counts.

    Returns the path of every table.
    """
    spark = c.orders.sparkSession
    fact = c.sales_fact().select(*SALES_REPORT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        monthly = reports.monthly_category_sales(fact)
        outputs = {
            "category_monthly_performance": trends.category_monthly_performance(monthly),
            "category_overall_performance": reports.category_overall_performance(fact),
            "category_quarterly_sales": reports.category_quarterly_sales(fact),
        }
        stage_names = {
            "category_monthly_performance": "category_monthly",
            "category_overall_performance": "category_overall",
            "category_quarterly_sales": "category_quarterly",
        }
        paths, counts = {}, {}
        for name, df in outputs.items():
            paths[name], counts[stage_names[name]] = _publish_counted(df, f"{out_root}/{name}", name)
        counts["sales_fact"] = fact.count()
    finally:
        fact.unpersist()
    sources = source_stage_counts(c, SALES_SOURCES, keep=(
        "orders_loaded", "items_loaded", "products_loaded", "translations_loaded",
        "delivered_orders", "complete_items", "categorized_products",
    ))
    paths["stage_counts"] = write_table(
        sources.unionByName(_counts_frame(spark, counts)), f"{out_root}/category_sales_stage_counts"
    )
    return paths


def run_payment_analysis(c: Commerce, out_root: str) -> dict[str, str]:
    spark = c.orders.sparkSession
    fact = c.payment_fact().select(*PAYMENT_REPORT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        monthly = reports.payment_monthly_trends(fact)
        outputs = {
            "payment_type_summary": reports.payment_type_summary(fact),
            "payment_monthly_trends": monthly,
            "installment_patterns": reports.installment_patterns(fact),
            "hourly_payment_patterns": reports.hourly_payment_patterns(fact),
            "payment_cash_flow": reports.payment_cash_flow(fact),
            "payment_growth_trends": trends.payment_growth_trends(monthly),
        }
        stage_names = {
            "payment_type_summary": "payment_type_summary",
            "payment_monthly_trends": "payment_monthly",
            "installment_patterns": "installment_patterns",
            "hourly_payment_patterns": "hourly_payment",
            "payment_cash_flow": "payment_cash_flow",
            "payment_growth_trends": "payment_growth_trends",
        }
        paths, counts = {}, {}
        for name, df in outputs.items():
            paths[name], counts[stage_names[name]] = _publish_counted(df, f"{out_root}/{name}", name)
        counts["payment_fact"] = fact.count()
    finally:
        fact.unpersist()
    sources = source_stage_counts(c, PAYMENT_SOURCES, keep=(
        "orders_loaded", "payments_loaded", "payable_orders", "positive_payments",
    ))
    paths["stage_counts"] = write_table(
        sources.unionByName(_counts_frame(spark, counts)), f"{out_root}/payment_analysis_stage_counts"
    )
    return paths


def category_sales_job(
    spark: SparkSession, data_dir: str, out_root: str | None = None, source_format: str = "parquet"
) -> DataFrame:
    """Publish the three category reports; returns the published monthly performance table."""
    out_root = out_root or output_folder(spark, "reports")
    paths = run_category_sales(load_commerce(spark, data_dir, source_format), out_root)
    return spark.read.parquet(paths["category_monthly_performance"])


def category_sales_stage_counts(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the category sales job and return the row counts it publishes beside its reports."""
    out_root = out_root or output_folder(spark, "reports")
    return spark.read.parquet(run_category_sales(load_commerce(spark, data_dir), out_root)["stage_counts"])


def payment_analysis_job(
    spark: SparkSession, data_dir: str, out_root: str | None = None, source_format: str = "parquet"
) -> DataFrame:
    """Publish the six payment reports; returns the published growth trends table."""
    out_root = out_root or output_folder(spark, "reports")
    paths = run_payment_analysis(load_commerce(spark, data_dir, source_format), out_root)
    return spark.read.parquet(paths["payment_growth_trends"])


def nightly_report_refresh(
    spark: SparkSession,
    data_dir: str,
    out_root: str | None = None,
    database: str = "default",
    source_format: str = "parquet",
) -> DataFrame:
    """Run both jobs, name their nine reports in ``database`` and open each by its name.

    Returns one row for each report with the columns a reader finds, its rows and
    its total amount. A reader of any of the tables sees the last or the new
    content at all times.
    """
    out_root = out_root or output_folder(spark, "reports")
    sources = load_commerce(spark, data_dir, source_format)
    paths = run_category_sales(sources, out_root) | run_payment_analysis(sources, out_root)
    opened = []
    for report in (*SALES_REPORTS, *PAYMENT_REPORTS):
        name_table(spark, f"{database}.{report}", paths[report])
        table = spark.table(f"{database}.{report}")
        amount = next((F.sum(c) for c in table.columns if c in AMOUNTS), F.lit(None))
        opened.append(table.agg(
            F.lit(report).alias("report_table"),
            F.array(*map(F.lit, table.columns)).alias("column_names"),
            F.count(F.lit(1)).alias("row_count"),
            amount.cast("decimal(38,2)").alias("total_amount"),
        ))
    return reduce(DataFrame.unionByName, opened)


def commerce_ingest(
    spark: SparkSession, data_dir: str, out_root: str | None = None, source_format: str = "parquet"
) -> DataFrame:
    """Copy the five commerce sources, checked against their declared schemas,
    into typed tables and report how many rows each held."""
    out_root = out_root or output_folder(spark, "typed")
    counts = []
    for name in COMMERCE_SOURCES:
        df = load_source(spark, data_dir, name, source_format)
        _, rows = _publish_counted(df, f"{out_root}/{name}", f"ingest_{name}")
        counts.append((name, rows))
    return spark.createDataFrame(counts, "source_table string, row_count bigint")


def item_extract_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Load the CSV extracts of item lines into one typed table, which replaces the last one.

    Lines and whole extracts that cannot be loaded go to tables of their own, as
    they were delivered.
    """
    out_root = out_root or output_folder(spark, "item_extracts")
    delivered = load_source(spark, data_dir, "item_extracts")
    parsed = extracts.parse_item_extracts(delivered).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        loaded = write_table(extracts.item_lines(parsed), f"{out_root}/item_lines")
        write_table(extracts.rejected_lines(parsed), f"{out_root}/rejected_lines")
    finally:
        parsed.unpersist()
    write_table(extracts.rejected_extracts(delivered), f"{out_root}/rejected_extracts")
    return spark.read.parquet(loaded)


def restated_category_sales(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Repair the commerce sources and show how far that moves the monthly revenue of each category.

    Misspelt statuses and categories are put right and repeated rows count once.
    Orders whose rows contradict each other go to tables of their own, with their
    lines. The repaired tables replace those of the last run; the sources stay as they are.
    """
    out_root = out_root or output_folder(spark, "repaired")
    c = load_commerce(spark, data_dir)

    def kept(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_table(df, f"{out_root}/{name}"))

    orders = repairs.repaired_orders(c.orders).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sound = kept(orders.where("NOT conflicting").drop("conflicting"), "shop_orders")
        aside = kept(orders.where("conflicting").drop("conflicting"), "conflicting_orders")
    finally:
        orders.unpersist()
    lines = c.items.distinct()
    of_conflicts = aside.select("order_id").distinct()
    kept(lines.join(of_conflicts, "order_id", "left_semi").select(*c.items.columns), "lines_of_conflicting_orders")
    items = kept(lines.join(of_conflicts, "order_id", "left_anti").select(*c.items.columns), "order_items")
    products = kept(repairs.repaired_products(c.products), "products")
    return repairs.revenue_change(
        reports.monthly_category_sales(c.sales_fact()),
        reports.monthly_category_sales(facts.sales_fact(sound, items, products, c.translation)),
    )


def overwrite_report_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish the all-time category report to ``target``, replacing it whole, and read it back."""
    target = target or output_folder(spark, "reports", "category_overall_performance_table")
    overall = reports.category_overall_performance(load_commerce(spark, data_dir).sales_fact())
    return spark.read.parquet(write_table(overall, target))


RESTATED_CATEGORY_SALES_SQL = """
WITH versions AS (
  SELECT DISTINCT * REPLACE (translate(trim(order_status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS order_status)
  FROM shop_orders
), orders AS (SELECT * FROM versions WHERE order_id IN (SELECT order_id FROM versions GROUP BY 1 HAVING count(*) = 1)),
goods AS (
  SELECT product_id, product_category_name AS old_name,
         replace(translate(trim(product_category_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ', '_') AS new_name
  FROM products
), names AS (SELECT product_category_name AS name, product_category_name_english AS english FROM category_translation),
lines AS (
  SELECT o.order_purchase_timestamp AS t, coalesce(english, old_name) AS category, price + freight_value AS published, 0 AS restated
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  LEFT JOIN goods g ON g.product_id = i.product_id LEFT JOIN names ON name = old_name
  WHERE order_status = 'delivered' AND i.product_id IS NOT NULL AND price IS NOT NULL
  UNION ALL
  SELECT o.order_purchase_timestamp, coalesce(english, new_name), 0, price + freight_value
  FROM (SELECT DISTINCT * FROM order_items) i JOIN orders o ON i.order_id = o.order_id
  LEFT JOIN goods g ON g.product_id = i.product_id LEFT JOIN names ON name = new_name
  WHERE order_status = 'delivered' AND i.product_id IS NOT NULL AND price IS NOT NULL
)
SELECT strftime(t, '%Y-%m') AS year_month, category AS category_final,
       CAST(coalesce(sum(published), 0) AS DECIMAL(38,2)) AS published_revenue,
       CAST(coalesce(sum(restated), 0) AS DECIMAL(38,2)) AS restated_revenue,
       CAST(coalesce(sum(restated), 0) - coalesce(sum(published), 0) AS DECIMAL(38,2)) AS difference
FROM lines GROUP BY 1, 2
"""
