"""Atomic report publishing, validated loading and the batch jobs."""

from __future__ import annotations

import os
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shopsight.operators import reports
from shopsight.plans import jobs, payments, sales
from shopsight.plans.inputs import Commerce
from shopsight.session import output_folder
from shopsight.sources.publish import (
    committed_versions,
    name_table,
    open_table,
    publish_table,
    read_published,
    superseded_versions,
    write_table,
)
from shopsight.sources.readers import SchemaMismatch, load_source, load_table
from shopsight.sources.schemas import PAYMENTS
from tests.conftest import rows_of


def test_replace_whole_and_ignore_uncommitted(spark, scratch):
    target = f"{scratch}/report"
    publish_table(spark.range(10), target)
    publish_table(spark.range(3), target)
    assert sorted(r.id for r in read_published(spark, target).collect()) == [0, 1, 2]
    # A version folder without the commit marker is a failed run and is never read.
    os.makedirs(f"{target}/v=99991231T000000000Z-deadbeef")
    assert len(committed_versions(target)) == 2
    assert read_published(spark, target).count() == 3


def test_a_replaced_table_shows_only_its_new_rows(spark, scratch):
    address = f"{scratch}/report"
    write_table(spark.range(10), address)
    write_table(spark.range(3).withColumn("n", F.lit(1)), address)
    table = open_table(spark, address)
    assert table.columns == ["id", "n"] and sorted(r.id for r in table.collect()) == [0, 1, 2]
    write_table(table.where("id > 0"), address)  # a table may be made from itself
    assert sorted(r.id for r in open_table(spark.newSession(), address).collect()) == [1, 2]
    assert sorted(r.id for r in table.collect()) == [0, 1, 2]  # whoever opened it before reads on
    with pytest.raises(AnalysisException):
        spark.read.parquet(address)  # never a mix of versions


def test_superseded_versions_leave_the_newest(spark, scratch):
    address = f"{scratch}/report"
    written = [write_table(spark.range(n), address) for n in range(4)]
    assert superseded_versions(address) == written[:3]
    assert superseded_versions(address, keep=3) == written[:1]
    assert superseded_versions(address, keep=9) == superseded_versions(f"{scratch}/none") == []


def test_a_failed_write_leaves_the_table(spark, scratch):
    address = f"{scratch}/report"
    write_table(spark.range(3), address)
    with pytest.raises(Exception, match="stopped"):
        write_table(spark.range(5).select(F.raise_error(F.lit("stopped")).cast("long").alias("id")), address)
    assert open_table(spark, address).count() == 3


def test_a_reader_during_replacement_sees_old_or_new_rows(spark, scratch):
    address = f"{scratch}/report"
    sizes = [10, 200, 3000]

    def write(n):
        name_table(spark, "replaced_report", write_table(spark.range(n, numPartitions=4), address))

    write(sizes[0])
    seen, done = [], threading.Event()

    def read():
        while not done.is_set():
            seen.append(open_table(spark, address).count())
            seen.append(spark.table("replaced_report").count())

    with ThreadPoolExecutor(1) as pool:
        reader = pool.submit(read)
        for _ in range(4):
            for n in sizes:
                write(n)
        done.set()
        reader.result()
    assert seen and set(seen) <= set(sizes)


def test_the_nightly_refresh_replaces_all_nine_reports(spark, scratch, odd, sf001):
    queries = {name: getattr(sales if name in jobs.SALES_REPORTS else payments, name) for name in (*jobs.SALES_REPORTS, *jobs.PAYMENT_REPORTS)}
    for data_dir in (sf001, odd, odd):
        found = {r.report_table: r for r in jobs.nightly_report_refresh(spark, data_dir, scratch).collect()}
        assert set(found) == set(queries)
        for name, query in queries.items():
            expected = query(spark, data_dir)
            assert found[name].column_names == expected.columns
            assert found[name].row_count == expected.count() == open_table(spark, f"{scratch}/{name}").count()
    amounts = {name: row.total_amount for name, row in found.items()}
    assert amounts.pop("hourly_payment_patterns") is None
    assert amounts["payment_cash_flow"] == amounts["payment_type_summary"] == amounts["payment_growth_trends"]
    assert amounts["category_monthly_performance"] == amounts["category_overall_performance"]


def test_sessions_share_the_output_folder(spark, monkeypatch, scratch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default=None: scratch)
    assert output_folder(spark, "reports") == f"{scratch}/shopsight/reports"


def test_the_sales_job_reads_csv(spark, scratch, sf001):
    plain = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    for name in jobs.SALES_SOURCES:
        load_source(spark, sf001, name).write.options(**plain).csv(f"{scratch}/{name}.csv")
    got = jobs.category_sales_job(spark, scratch, f"{scratch}/reports", source_format="csv")
    assert rows_of(got.collect()) == rows_of(sales.category_monthly_performance(spark, sf001).collect())


def test_published_stage_counts_equal_the_stage_counts(spark, scratch, odd):
    every = {r.stage: r.row_count for r in jobs.stage_counts(spark, odd).collect()}
    published = {r.stage: r.row_count for r in jobs.category_sales_stage_counts(spark, odd, scratch).collect()}
    assert len(published) == 11
    assert published == {stage: every[stage] for stage in published}


def test_load_fails_on_schema_mismatch(spark, scratch, sf001):
    path = f"{scratch}/payments.parquet"
    spark.read.parquet(f"{sf001}/payments.parquet").withColumn(
        "payment_value", F.col("payment_value").cast("double")
    ).write.parquet(path)
    with pytest.raises(SchemaMismatch):
        load_table(spark, path, PAYMENTS)
    assert load_table(spark, f"{sf001}/payments.parquet", PAYMENTS).count() > 0


def test_category_sales_job_publishes_and_reruns_identically(spark, scratch, sf001):
    first = rows_of(jobs.category_sales_job(spark, sf001, scratch).collect())
    second = rows_of(jobs.category_sales_job(spark, sf001, scratch).collect())
    assert first == second == rows_of(sales.category_monthly_performance(spark, sf001).collect())
    overall = open_table(spark, f"{scratch}/category_overall_performance")
    assert rows_of(overall.collect()) == rows_of(sales.category_overall_performance(spark, sf001).collect())
    counts = {r.stage: r.row_count for r in open_table(spark, f"{scratch}/category_sales_stage_counts").collect()}
    assert counts["category_monthly"] == len(first)
    assert counts["sales_fact"] == sales.sales_fact(spark, sf001).count()


def test_payment_job_and_laws(spark, scratch, sf001):
    growth = jobs.payment_analysis_job(spark, sf001, scratch)
    last = {r.payment_type: r.cumulative_value for r in growth.collect()}
    ordered = growth.orderBy(F.col("year_month").asc_nulls_first()).collect()
    for r in ordered:
        last[r.payment_type] = r.cumulative_value
    summary = {r.payment_type: r.total_value for r in payments.payment_type_summary(spark, sf001).collect()}
    assert last == summary
    for name in jobs.PAYMENT_REPORTS:
        assert open_table(spark, f"{scratch}/{name}").count() > 0


def test_stage_counts(spark, sf001):
    counts = {r.stage: r.row_count for r in jobs.stage_counts(spark, sf001).collect()}
    assert len(counts) == 20
    assert counts["delivered_orders"] == sales.delivered_orders(spark, sf001).count()
    assert counts["payment_fact"] == payments.payment_fact(spark, sf001).count()
    assert counts["hourly_payment"] == payments.hourly_payment_patterns(spark, sf001).count()


def test_stage_counts_of_reports_match_the_reports(spark, odd):
    counts = {r.stage: r.row_count for r in jobs.stage_counts(spark, odd).collect()}
    built = {
        "sales_fact": sales.sales_fact, "category_monthly": sales.category_monthly_performance,
        "category_overall": sales.category_overall_performance, "category_quarterly": sales.category_quarterly_sales,
        "payment_type_summary": payments.payment_type_summary, "payment_monthly": payments.payment_monthly_trends,
        "installment_patterns": payments.installment_patterns, "hourly_payment": payments.hourly_payment_patterns,
        "payment_cash_flow": payments.payment_cash_flow, "payment_fact": payments.payment_fact,
    }
    for stage, query in built.items():
        assert counts[stage] == query(spark, odd).count(), stage


def test_ingest_counts_equal_written_rows(spark, scratch, sf001):
    rows = {r.source_table: r.row_count for r in jobs.commerce_ingest(spark, sf001, scratch).collect()}
    for name, count in rows.items():
        assert open_table(spark, f"{scratch}/{name}").count() == count
        assert spark.read.parquet(f"{sf001}/{name}.parquet").count() == count


def test_overwrite_report_table_leaves_no_trace(spark, scratch, sf001):
    target = f"{scratch}/overall"
    write_table(spark.range(1000).select(F.col("id").cast("string").alias("category_final")), target)
    got = jobs.overwrite_report_table(spark, sf001, target)
    assert rows_of(got.collect()) == rows_of(sales.category_overall_performance(spark, sf001).collect())


def test_revenue_reconciles(spark, odd):
    assert all(r.consistent for r in sales.category_revenue_reconciliation(spark, odd).collect())


def test_approximate_counts_within_budget(spark, sf001):
    exact = {(r.year_month, r.category_final): r for r in sales.monthly_category_sales(spark, sf001).collect()}
    for r in sales.approx_category_unique_orders(spark, sf001).collect():
        e = exact[(r.year_month, r.category_final)]
        assert abs(r.approx_unique_orders - e.unique_orders) <= 0.05 * e.unique_orders
        assert abs(r.approx_unique_products - e.unique_products) <= 0.05 * e.unique_products
    summary = {r.payment_type: r for r in payments.payment_type_summary(spark, sf001).collect()}
    for r in payments.approx_payment_type_summary(spark, sf001).collect():
        e = summary[r.payment_type]
        assert abs(r.approx_unique_orders - e.unique_orders) <= 0.05 * e.unique_orders
        assert r.approx_unique_orders <= r.transaction_count


def test_sketch_error_on_a_group_far_above_exact_mode(spark):
    values = spark.range(500_000).select(F.lit("g").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    copies = values.unionByName(values.limit(100_000))
    estimate = copies.groupBy("k").agg(reports.approx_distinct("v").alias("n")).first().n
    assert abs(estimate - 500_000) <= 0.05 * 500_000


def test_each_job_reads_only_its_own_sources(spark, sf001, scratch):
    def only(*allowed):
        def load(name):
            assert name in allowed, f"{name} was read"
            return load_source(spark, sf001, name)
        return load

    jobs.run_payment_analysis(Commerce(only("shop_orders", "payments")), f"{scratch}/pay")
    jobs.run_category_sales(
        Commerce(only("shop_orders", "order_items", "products", "category_translation")), f"{scratch}/sales"
    )
    stages = {r.stage for r in open_table(spark, f"{scratch}/pay/payment_analysis_stage_counts").collect()}
    assert {"orders_loaded", "payments_loaded", "payable_orders", "positive_payments"} <= stages
    assert not stages & {"items_loaded", "complete_items", "products_loaded"}
