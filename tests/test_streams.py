"""Streaming jobs: files arriving in several deliveries, with restarts in
between, give the same result as the batch report over all rows."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shopsight.models import training as tr
from shopsight.models.features import complete_records
from shopsight.plans import payments, sales, screening
from shopsight.plans.risk_models import score_batches
from shopsight.sources.readers import load_source
from shopsight.streaming import records as srec
from shopsight.streaming import reports as srep
from shopsight.streaming.state import read_partitioned_batches, write_batch
from tests.conftest import rows_of


def _deliver(df, folder: str, part: int, parts: int) -> None:
    """Write one of ``parts`` slices of ``df`` as a new file in ``folder``."""
    df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == part).coalesce(1).write.mode("append").parquet(folder)


def test_payment_trends_resume_after_restarts(spark, odd, scratch):
    orders, pays = load_source(spark, odd, "shop_orders"), load_source(spark, odd, "payments")
    root = f"{scratch}/job"
    for part in range(3):
        # Payments of a slice arrive, and are processed, before the orders they belong to.
        _deliver(pays, f"{scratch}/payments", part, 3)
        srep.payment_trends_stream(spark, f"{scratch}/orders", f"{scratch}/payments", root).awaitTermination()
        _deliver(orders, f"{scratch}/orders", part, 3)
        srep.payment_trends_stream(spark, f"{scratch}/orders", f"{scratch}/payments", root).awaitTermination()
    expected = payments.payment_monthly_trends(spark, odd)
    assert rows_of(srep.read_payment_trends(spark, root).collect()) == rows_of(expected.collect())


def test_category_sales_resume_after_restarts(spark, odd, scratch):
    orders, items = load_source(spark, odd, "shop_orders"), load_source(spark, odd, "order_items")
    products, translation = load_source(spark, odd, "products"), load_source(spark, odd, "category_translation")
    root = f"{scratch}/job"
    for part in range(3):
        _deliver(items, f"{scratch}/items", part, 3)
        _deliver(orders, f"{scratch}/orders", (part + 1) % 3, 3)
        srep.category_sales_stream(spark, f"{scratch}/orders", f"{scratch}/items", products, translation,
                                   root).awaitTermination()
    expected = sales.monthly_category_sales(spark, odd)
    assert rows_of(srep.read_category_sales(spark, root).collect()) == rows_of(expected.collect())


def test_screening_stream_ignores_redelivered_forms(spark, odd, scratch):
    forms = load_source(spark, odd, "screening_forms")
    root = f"{scratch}/job"
    for part in range(2):
        _deliver(forms, f"{scratch}/forms", part, 2)
        srec.screening_triage_stream(spark, f"{scratch}/forms", root).awaitTermination()
    # The whole table delivered again adds no rows.
    forms.coalesce(1).write.mode("append").parquet(f"{scratch}/forms")
    srec.screening_triage_stream(spark, f"{scratch}/forms", root).awaitTermination()
    expected = screening.screening_form_triage(spark, odd)
    assert rows_of(srec.read_screening_triage(spark, root).collect()) == rows_of(expected.collect())


def test_pair_history_reads_only_the_months_of_a_batch(spark, scratch):
    schema = "year_month string, category_final string, order_id string"
    first = spark.createDataFrame([("2021-01", "a", "o1"), (None, "a", "o2")], schema)
    second = spark.createDataFrame([("2021-02", "a", "o3")], schema)
    write_batch(first, f"{scratch}/pairs", 0, partition_by=("year_month",))
    write_batch(second, f"{scratch}/pairs", 1, partition_by=("year_month",))
    wanted = srep.months_filter(["2021-02", None])
    seen = read_partitioned_batches(spark, f"{scratch}/pairs", schema, wanted)
    assert seen.columns == ["year_month", "category_final", "order_id"]
    assert sorted(r.order_id for r in seen.collect()) == ["o2", "o3"]
    plan = seen._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "year_month" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert read_partitioned_batches(spark, f"{scratch}/pairs", schema, wanted, before=0).count() == 0


def test_batch_scoring_stream_matches_batch_scoring(spark, odd, scratch):
    records = complete_records(load_source(spark, odd, "heart_records"))
    model = tr.fit_boosted_trees(records, trees=5, depth=3)
    batches = load_source(spark, odd, "scoring_batches")
    root = f"{scratch}/job"
    for part in range(2):
        _deliver(batches, f"{scratch}/batches", part, 2)
        srec.batch_scoring_stream(spark, f"{scratch}/batches", model, root).awaitTermination()
    # Every batch delivered again adds nothing.
    batches.coalesce(1).write.mode("append").parquet(f"{scratch}/batches")
    srec.batch_scoring_stream(spark, f"{scratch}/batches", model, root).awaitTermination()
    expected = score_batches(model, batches, f"{scratch}/batch-quarantine")
    got = srec.read_batch_scores(spark, root)
    assert got.columns == expected.columns
    assert rows_of(got.collect()) == rows_of(expected.collect())


def test_a_batch_stopped_after_its_output_counts_once(spark, odd, scratch, monkeypatch):
    _deliver(load_source(spark, odd, "shop_orders"), f"{scratch}/orders", 0, 1)
    _deliver(load_source(spark, odd, "order_items"), f"{scratch}/items", 0, 1)
    products, translation = load_source(spark, odd, "products"), load_source(spark, odd, "category_translation")

    def run():
        srep.category_sales_stream(
            spark, f"{scratch}/orders", f"{scratch}/items", products, translation, f"{scratch}/job"
        ).awaitTermination()

    def write_and_stop(df, root, batch_id, **options):
        path = write_batch(df, root, batch_id, **options)
        if root.endswith("snapshots"):
            raise RuntimeError("stopped before the commit")
        return path

    with monkeypatch.context() as patched:
        patched.setattr(srep, "write_batch", write_and_stop)
        with pytest.raises(StreamingQueryException, match="stopped before the commit"):
            run()
    run()
    expected = sales.monthly_category_sales(spark, odd)
    assert rows_of(srep.read_category_sales(spark, f"{scratch}/job").collect()) == rows_of(expected.collect())
