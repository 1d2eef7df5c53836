"""Streaming jobs as queries of (spark, data_dir).

Each call reads the source tables as streams in file order into the job folder
``root``, runs until everything available is consumed, and returns the result the
job keeps. A call with the folder of an earlier one resumes that job; without
``root`` a fresh folder under the session's checkpoint location is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.models import training as tr
from shopsight.models.features import complete_records
from shopsight.models.registry import load_model, save_model
from shopsight.session import run_folder
from shopsight.sources.files import exists, move
from shopsight.sources.publish import new_version_name
from shopsight.sources.readers import load_source, table_path
from shopsight.streaming import records as srec
from shopsight.streaming import reports as srep


def stream_payment_monthly_trends(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "payment-trends-stream")
    # Check the declared schemas before streaming; a mismatch fails here.
    load_source(spark, data_dir, "shop_orders")
    load_source(spark, data_dir, "payments")
    srep.payment_trends_stream(
        spark, table_path(data_dir, "shop_orders"), table_path(data_dir, "payments"), root
    ).awaitTermination()
    return srep.read_payment_trends(spark, root)


def stream_category_monthly_sales(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "category-sales-stream")
    load_source(spark, data_dir, "shop_orders")
    load_source(spark, data_dir, "order_items")
    srep.category_sales_stream(
        spark,
        table_path(data_dir, "shop_orders"),
        table_path(data_dir, "order_items"),
        load_source(spark, data_dir, "products"),
        load_source(spark, data_dir, "category_translation"),
        root,
    ).awaitTermination()
    return srep.read_category_sales(spark, root)


def stream_screening_triage(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "screening-stream")
    load_source(spark, data_dir, "screening_forms")
    srec.screening_triage_stream(spark, table_path(data_dir, "screening_forms"), root).awaitTermination()
    return srec.read_screening_triage(spark, root)


def stream_batch_risk_scoring(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Score the scoring batches as a stream with one boosted-tree model.

    The model is fitted when the job first starts and kept in its folder.
    """
    root = root or run_folder(spark, "scoring-stream")
    saved = f"{root}/model"
    if not exists(spark, saved):
        model = tr.fit_boosted_trees(complete_records(load_source(spark, data_dir, "heart_records")))
        # Under its final name only when complete, so a stopped start leaves no broken model.
        move(spark, save_model(model, f"{root}/_new/{new_version_name()}"), saved)
    model = load_model(saved)
    load_source(spark, data_dir, "scoring_batches")
    srec.batch_scoring_stream(spark, table_path(data_dir, "scoring_batches"), model, root).awaitTermination()
    return srec.read_batch_scores(spark, root)
