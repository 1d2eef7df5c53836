"""Declared schemas of the raw sources.

Every job reads its inputs with these schemas instead of inferring types, so a
source that drifts fails the load instead of being cast silently. Money is
``decimal(12,2)``; timestamps are ``timestamp_ntz`` so calendar parts never
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SHOP_ORDERS = _schema(
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("order_status", StringType()),
    ("order_purchase_timestamp", TimestampNTZType()),
    ("order_approved_at", TimestampNTZType()),
    ("order_delivered_customer_date", TimestampNTZType()),
    ("order_estimated_delivery_date", TimestampNTZType()),
)

ORDER_ITEMS = _schema(
    ("order_id", StringType()),
    ("order_item_id", IntegerType()),
    ("product_id", StringType()),
    ("seller_id", StringType()),
    ("shipping_limit_date", TimestampNTZType()),
    ("price", MONEY),
    ("freight_value", MONEY),
)

PRODUCTS = _schema(
    ("product_id", StringType()),
    ("product_category_name", StringType()),
    ("product_name_length", IntegerType()),
    ("product_description_length", IntegerType()),
    ("product_photos_qty", IntegerType()),
    ("product_weight_g", IntegerType()),
)

CATEGORY_TRANSLATION = _schema(
    ("product_category_name", StringType()),
    ("product_category_name_english", StringType()),
)

PAYMENTS = _schema(
    ("order_id", StringType()),
    ("payment_sequential", IntegerType()),
    ("payment_type", StringType()),
    ("payment_installments", IntegerType()),
    ("payment_value", MONEY),
)

# The 13 clinical features, in the order every model and report uses them.
FEATURES = (
    "age",
    "sex",
    "cp",
    "trestbps",
    "chol",
    "fbs",
    "restecg",
    "thalach",
    "exang",
    "oldpeak",
    "slope",
    "ca",
    "thal",
)
# The only fractional feature; the other twelve are integers.
FRACTIONAL_FEATURES = ("oldpeak",)
LABEL = "target"


def feature_type(name: str):
    return DoubleType() if name in FRACTIONAL_FEATURES else IntegerType()


HEART_RECORDS = _schema(
    ("patient_id", LongType()),
    *[(name, feature_type(name)) for name in FEATURES],
    (LABEL, IntegerType()),
    ("recorded_at", TimestampNTZType()),
)

SCREENING_FORMS = _schema(
    ("form_id", LongType()),
    ("submitted_at", TimestampNTZType()),
    *[(name, StringType()) for name in FEATURES],
    ("channel", StringType()),
)

SCORING_BATCHES = _schema(
    ("batch_id", LongType()),
    ("received_at", TimestampNTZType()),
    ("source", StringType()),
    ("payload", StringType()),
)

MODEL_REGISTRY = _schema(
    ("version_id", LongType()),
    ("model", StringType()),
    ("accuracy", DoubleType()),
    ("loss", DoubleType()),
    ("precision", DoubleType()),
    ("recall", DoubleType()),
    ("f1_score", DoubleType()),
    ("model_type", StringType()),
    ("n_estimators", IntegerType()),
    ("max_depth", IntegerType()),
    ("published_at", TimestampNTZType()),
    ("model_path", StringType()),
)

#: Whole CSV files of item lines, one in each row.
ITEM_EXTRACTS = _schema(
    ("extract_id", LongType()),
    ("received_at", TimestampNTZType()),
    ("content", StringType()),
)

# The five commerce sources, keyed by table name.
COMMERCE_SOURCES = {
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "products": PRODUCTS,
    "category_translation": CATEGORY_TRANSLATION,
    "payments": PAYMENTS,
}

ALL_SOURCES = {
    **COMMERCE_SOURCES,
    "heart_records": HEART_RECORDS,
    "screening_forms": SCREENING_FORMS,
    "scoring_batches": SCORING_BATCHES,
    "model_registry": MODEL_REGISTRY,
    "item_extracts": ITEM_EXTRACTS,
}
