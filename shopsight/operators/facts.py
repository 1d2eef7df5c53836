"""Filters and joins that build the two commerce fact tables.

Nothing is deduplicated: repeated input rows multiply through the joins
exactly as they occur. Filters are plain Column predicates, so Catalyst pushes
them into the Parquet scan, and each join keeps only the columns it needs.

Join strategy. ``order_items`` and ``shop_orders`` both grow with the data and
meet on ``order_id``; Spark broadcasts the orders side while its measured size
is under ``spark.sql.autoBroadcastJoinThreshold`` and uses a sort-merge join
beyond that (an order has a handful of lines, so the key is not skewed). The
product dimension (products with their translation) is bounded - the
catalogue stops growing - but it is joined on ``product_id``, where one
product can hold a large share of all lines. A shuffle on that key would put
the hot product in one task, so the dimension is broadcast whenever a bounded
row count proves it small (:func:`broadcast_if_small`); only a catalogue
beyond that bound falls back to a sort-merge join, whose skewed partitions
AQE splits (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.functions import calendar, commerce

SALES_STATUS = "delivered"
PAYABLE_STATUSES = ("delivered", "invoiced", "shipped")

ITEM_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "price",
    "freight_value",
)


# --- filters --------------------------------------------------------------

def is_delivered(status: str = SALES_STATUS) -> Column:
    """Status equals ``status`` exactly (case and spaces matter); NULL fails."""
    return F.col("order_status") == status


def is_payable(statuses=PAYABLE_STATUSES) -> Column:
    return F.col("order_status").isin(*statuses)


def is_complete_item() -> Column:
    """The line names an order, a product and a price; freight may be NULL."""
    return F.col("order_id").isNotNull() & F.col("product_id").isNotNull() & F.col("price").isNotNull()


def is_categorized() -> Column:
    return F.col("product_category_name").isNotNull()


def is_positive_payment() -> Column:
    """Value above zero; instalments are not checked."""
    return F.col("payment_value") > 0


def delivered_orders(orders: DataFrame, status: str = SALES_STATUS) -> DataFrame:
    return orders.where(is_delivered(status))


def payable_orders(orders: DataFrame, statuses=PAYABLE_STATUSES) -> DataFrame:
    """Orders accepted for payment analysis."""
    return orders.where(is_payable(statuses))


def complete_items(items: DataFrame) -> DataFrame:
    return items.where(is_complete_item())


def categorized_products(products: DataFrame) -> DataFrame:
    return products.where(is_categorized())


def positive_payments(payments: DataFrame) -> DataFrame:
    return payments.where(is_positive_payment())


# --- joins ----------------------------------------------------------------

# Largest dimension broadcast to every task, bounded both in rows and in the
# bytes of its values; anything larger is joined by shuffle.
BROADCAST_MAX_ROWS = 500_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# Bytes counted for a value of a fixed-width type (numbers, dates, booleans).
FIXED_WIDTH_BYTES = 16


def _value_bytes(df: DataFrame) -> Column:
    """Bytes of one row's values: string and binary lengths, a fixed width otherwise."""
    sizes = [
        F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
        if f.dataType.typeName() in ("string", "binary") else F.lit(FIXED_WIDTH_BYTES)
        for f in df.schema.fields
    ]
    total = sizes[0]
    for size in sizes[1:]:
        total = total + size
    return total.cast("long")


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows
    whose values take at most ``max_bytes``.

    The check adds up row counts and sizes in every task, so one row per task
    is gathered however large the table is. It runs when the query is built. A
    large table is returned unhinted and joined by shuffle.
    """
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(_value_bytes(df)), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def items_with_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Complete lines with their product's category; unknown products keep NULL."""
    cats = categorized_products(products).select("product_id", "product_category_name")
    joined = complete_items(items).join(broadcast_if_small(cats), "product_id", "left")
    return joined.select(*ITEM_COLUMNS, "product_category_name")


def items_with_translation(
    items: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Lines with products plus the English category name where one exists."""
    english = translation.select("product_category_name", "product_category_name_english")
    joined = items_with_products(items, products).join(
        broadcast_if_small(english), "product_category_name", "left"
    )
    return joined.select(*ITEM_COLUMNS, "product_category_name", "product_category_name_english")


def product_dimension(products: DataFrame, translation: DataFrame) -> DataFrame:
    """product_id -> original and English category, for categorized products.

    Broadcast-hinted when a bounded count proves it small.
    """
    english = translation.select(
        "product_category_name", F.col("product_category_name_english").alias("category")
    )
    dim = (
        categorized_products(products)
        .select("product_id", "product_category_name")
        .join(broadcast_if_small(english), "product_category_name", "left")
    )
    return broadcast_if_small(dim)


def items_of_delivered_orders(
    orders: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Translated lines of delivered orders with the order's purchase time.

    The selective inner join with delivered orders runs first and the bounded
    product dimension is attached afterwards; because the product join is a
    left join that never drops or repeats a line, the result equals joining
    products first.
    """
    lines = complete_items(items).select("order_id", "product_id", "price", "freight_value")
    delivered = delivered_orders(orders).select("order_id", "order_purchase_timestamp")
    of_orders = lines.join(delivered, "order_id", "inner")
    with_dim = of_orders.join(product_dimension(products, translation), "product_id", "left")
    return with_dim.select(
        "order_id",
        "product_id",
        "price",
        "freight_value",
        "product_category_name",
        "category",
        "order_purchase_timestamp",
    )


def sales_fact(
    orders: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """One row per line of a delivered order with category, calendar parts and revenue."""
    base = items_of_delivered_orders(orders, items, products, translation)
    return base.select(
        "*",
        *calendar.calendar_columns("order_purchase_timestamp", calendar.SALES_PARTS),
        commerce.line_revenue().alias("total_revenue"),
        commerce.reporting_category().alias("category_final"),
    )


def payments_of_payable_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Positive payments of accepted orders, payment columns then order columns."""
    order_cols = [c for c in orders.columns if c != "order_id"]
    joined = positive_payments(payments).join(payable_orders(orders), "order_id", "inner")
    return joined.select(*payments.columns, *order_cols)


def payment_fact(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per positive payment of an accepted order, with bands and calendar parts."""
    accepted = payable_orders(orders).select(
        "order_id", "order_status", "order_purchase_timestamp"
    )
    joined = positive_payments(payments).join(accepted, "order_id", "inner")
    return joined.select(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
        "order_status",
        "order_purchase_timestamp",
        *calendar.calendar_columns("order_purchase_timestamp", calendar.PAYMENT_PARTS),
        commerce.payment_range().alias("payment_range"),
        commerce.installment_category().alias("installment_category"),
        commerce.installment_amount().alias("monthly_installment_amount"),
    )
