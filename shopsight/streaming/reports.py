"""Monthly commerce reports kept current while orders, lines and payments arrive.

Both jobs join two streams with Spark's stream-stream inner join and no
watermark: a row may arrive long after its partner or its purchase month and
is still matched, because nothing is ever dropped as late (the join state
keeps every row; on a cluster use the RocksDB state store so it lives on disk
and in the checkpoint). Each micro-batch of new joined rows is reduced to
partial aggregates per (year_month, key) and merged into the previous
snapshot of the report, so a batch costs a pass over its own rows plus the
report-sized snapshot, never a pass over history.

Exact distinct counts are not additive, so the sales job also keeps the
distinct (month, category, order) and (month, category, product) pairs seen
so far, in one folder per month; a batch adds only pairs absent from earlier
batches and reads back only the months it touches, so its cost follows the
months it brings, not the whole history.

Progress is kept in the checkpoint folder and every output is written per
batch id (``streaming.state``), so a job stopped at any point resumes where
it was and a replayed batch counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsight.functions.commerce import mean_of_decimal
from shopsight.operators import facts
from shopsight.functions import calendar, commerce
from shopsight.sources.files import remove
from shopsight.sources.schemas import ORDER_ITEMS, PAYMENTS, SHOP_ORDERS
from shopsight.streaming.state import (
    BYTES_PER_TRIGGER,
    latest_batch,
    read_partitioned_batches,
    read_stream,
    write_batch,
)

TOTAL = "decimal(38,2)"

PAYMENT_PARTIALS = (
    "year_month string, payment_type string, transaction_count bigint, sum_value decimal(38,2), "
    "count_value bigint, sum_installments bigint, count_installments bigint"
)
SALES_PARTIALS = (
    "year_month string, category_final string, total_revenue decimal(38,2), total_orders bigint, "
    "sum_price decimal(38,2), count_price bigint, total_freight decimal(38,2), unique_orders bigint, "
    "unique_products bigint"
)
ORDER_PAIRS = "year_month string, category_final string, order_id string"
PRODUCT_PAIRS = "year_month string, category_final string, product_id string"


def _merge(previous: DataFrame | None, parts: list[DataFrame], keys: list[str]) -> DataFrame:
    """Sum partial aggregates per key; NULL keys are ordinary groups."""
    stacked = parts[0] if previous is None else previous
    for p in (parts if previous is not None else parts[1:]):
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    value_cols = [c for c in stacked.columns if c not in keys]
    return stacked.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in value_cols])


def _previous(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame | None:
    path = latest_batch(root, before=batch_id)
    return spark.read.schema(schema).parquet(path) if path else None


# --- payments ----------------------------------------------------------------------

def payment_trends_stream(
    spark: SparkSession,
    orders_path: str,
    payments_path: str,
    root: str,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the payment-trends stream; state and outputs live under ``root``."""
    orders = read_stream(spark, orders_path, SHOP_ORDERS, bytes_per_trigger)
    payments = read_stream(spark, payments_path, PAYMENTS, bytes_per_trigger)
    accepted = facts.payable_orders(orders).select("order_id", "order_purchase_timestamp")
    joined = facts.positive_payments(payments).join(accepted, "order_id", "inner").select(
        calendar.calendar_part(F.col("order_purchase_timestamp"), "year_month").alias("year_month"),
        "payment_type",
        "payment_value",
        "payment_installments",
    )
    snapshots = f"{root}/snapshots"

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy("year_month", "payment_type").agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("payment_value").cast(TOTAL).alias("sum_value"),
            F.count("payment_value").alias("count_value"),
            F.sum("payment_installments").cast("bigint").alias("sum_installments"),
            F.count("payment_installments").alias("count_installments"),
        )
        prev = _previous(spark, snapshots, batch_id, PAYMENT_PARTIALS)
        merged = _merge(prev, [delta], ["year_month", "payment_type"])
        write_batch(merged.select(*[c.split(" ")[0] for c in PAYMENT_PARTIALS.split(", ")]), snapshots, batch_id)

    writer = joined.writeStream.foreachBatch(merge_batch).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_payment_trends(spark: SparkSession, root: str) -> DataFrame:
    """The current monthly payment trends kept by :func:`payment_trends_stream`."""
    path = latest_batch(f"{root}/snapshots")
    snap = spark.read.schema(PAYMENT_PARTIALS).parquet(path) if path else spark.createDataFrame([], PAYMENT_PARTIALS)
    return snap.select(
        "year_month",
        "payment_type",
        "transaction_count",
        F.col("sum_value").cast(TOTAL).alias("total_value"),
        mean_of_decimal(F.col("sum_value"), F.col("count_value")).alias("avg_value"),
        mean_of_decimal(F.col("sum_installments"), F.col("count_installments")).alias("avg_installments"),
    )


# --- category sales ----------------------------------------------------------------

def _batch_months(rows: DataFrame) -> list[str | None]:
    """Purchase months present in a micro-batch: at most one per calendar month."""
    return [r[0] for r in rows.select("year_month").distinct().collect()]


def months_filter(months: list[str | None]) -> Column:
    known = [m for m in months if m is not None]
    cond = F.col("year_month").isin(*known) if known else F.lit(False)
    return cond | F.col("year_month").isNull() if None in months else cond


def _new_pairs(
    spark: SparkSession, rows: DataFrame, col: str, root: str, batch_id: int, schema: str,
    months: list[str | None],
) -> DataFrame:
    """Distinct (month, category, value) pairs of this batch not seen in earlier batches."""
    pairs = rows.select("year_month", "category_final", col).where(F.col(col).isNotNull()).dropDuplicates()
    seen = read_partitioned_batches(spark, root, schema, months_filter(months), before=batch_id).select(
        F.col("year_month").alias("seen_month"),
        F.col("category_final").alias("seen_category"),
        F.col(col).alias("seen_value"),
    )
    cond = (
        F.col("year_month").eqNullSafe(F.col("seen_month"))
        & F.col("category_final").eqNullSafe(F.col("seen_category"))
        & (F.col(col) == F.col("seen_value"))
    )
    return pairs.join(seen, cond, "left_anti")


def category_sales_stream(
    spark: SparkSession,
    orders_path: str,
    items_path: str,
    products: DataFrame,
    translation: DataFrame,
    root: str,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the monthly-category-sales stream; products and translations are static."""
    orders = read_stream(spark, orders_path, SHOP_ORDERS, bytes_per_trigger)
    items = read_stream(spark, items_path, ORDER_ITEMS, bytes_per_trigger)
    lines = facts.complete_items(items).select("order_id", "product_id", "price", "freight_value")
    delivered = facts.delivered_orders(orders).select("order_id", "order_purchase_timestamp")
    joined = (
        lines.join(delivered, "order_id", "inner")
        .join(facts.product_dimension(products, translation), "product_id", "left")
        .select(
            calendar.calendar_part(F.col("order_purchase_timestamp"), "year_month").alias("year_month"),
            commerce.reporting_category().alias("category_final"),
            "order_id",
            "product_id",
            "price",
            "freight_value",
            commerce.line_revenue().alias("total_revenue"),
        )
    )
    snapshots, rows_root = f"{root}/snapshots", f"{root}/joined_rows"
    order_root, product_root = f"{root}/order_pairs", f"{root}/product_pairs"
    keys = ["year_month", "category_final"]

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        # The joined rows are read three times; writing them once per batch
        # keeps the stateful join from running again and cuts the lineage.
        written = write_batch(batch, rows_root, batch_id)
        rows = spark.read.parquet(written)
        delta = rows.groupBy(*keys).agg(
            F.sum("total_revenue").cast(TOTAL).alias("total_revenue"),
            F.count("order_id").alias("total_orders"),
            F.sum("price").cast(TOTAL).alias("sum_price"),
            F.count("price").alias("count_price"),
            F.sum("freight_value").cast(TOTAL).alias("total_freight"),
        )
        months = _batch_months(rows)
        new_orders = _new_pairs(spark, rows, "order_id", order_root, batch_id, ORDER_PAIRS, months)
        new_products = _new_pairs(spark, rows, "product_id", product_root, batch_id, PRODUCT_PAIRS, months)
        # Read the new pairs back from storage so the anti-join runs once.
        order_path = write_batch(new_orders, order_root, batch_id, partition_by=("year_month",))
        product_path = write_batch(new_products, product_root, batch_id, partition_by=("year_month",))
        order_incr = spark.read.schema(ORDER_PAIRS).parquet(order_path).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("unique_orders"))
        product_incr = spark.read.schema(PRODUCT_PAIRS).parquet(product_path).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("unique_products"))
        prev = _previous(spark, snapshots, batch_id, SALES_PARTIALS)
        merged = _merge(prev, [delta, order_incr, product_incr], keys)
        write_batch(merged.select(*[c.split(" ")[0] for c in SALES_PARTIALS.split(", ")]), snapshots, batch_id)
        remove(spark, written)

    writer = joined.writeStream.foreachBatch(merge_batch).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """The current monthly category sales kept by :func:`category_sales_stream`."""
    path = latest_batch(f"{root}/snapshots")
    snap = spark.read.schema(SALES_PARTIALS).parquet(path) if path else spark.createDataFrame([], SALES_PARTIALS)
    return snap.select(
        "year_month",
        "category_final",
        F.col("total_revenue").cast(TOTAL).alias("total_revenue"),
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        mean_of_decimal(F.col("sum_price"), F.col("count_price")).alias("avg_price"),
        F.col("total_freight").cast(TOTAL).alias("total_freight"),
        F.coalesce("unique_orders", F.lit(0)).cast("bigint").alias("unique_orders"),
        F.coalesce("unique_products", F.lit(0)).cast("bigint").alias("unique_products"),
    )

