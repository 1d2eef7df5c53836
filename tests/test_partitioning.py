"""Results do not depend on how the input is partitioned or how many shuffle
partitions a session uses: money is summed as decimal, ranks and windows are
ordered by values, and nothing depends on row order."""

from __future__ import annotations

import pytest

from shopsight.operators import facts, reports, trends
from shopsight.plans.inputs import Commerce, load_commerce
from tests.conftest import rows_of


def _reports(c: Commerce) -> dict:
    sales = c.sales_fact()
    pay = c.payment_fact()
    pay_monthly = reports.payment_monthly_trends(pay)
    return {
        "category_monthly_performance": trends.category_monthly_performance(reports.monthly_category_sales(sales)),
        "category_overall_performance": reports.category_overall_performance(sales),
        "category_quarterly_sales": reports.category_quarterly_sales(sales),
        "payment_type_summary": reports.payment_type_summary(pay),
        "installment_patterns": reports.installment_patterns(pay),
        "payment_cash_flow": reports.payment_cash_flow(pay),
        "payment_growth_trends": trends.payment_growth_trends(pay_monthly),
        "payments_of_payable_orders": facts.payments_of_payable_orders(c.orders, c.payments),
    }


def _repartitioned(c: Commerce, n: int) -> Commerce:
    return Commerce.of(*[df.repartition(n) for df in (c.orders, c.items, c.products, c.translation, c.payments)])


@pytest.fixture(scope="module")
def baseline(spark, odd):
    return {name: rows_of(df.collect()) for name, df in _reports(load_commerce(spark, odd)).items()}


@pytest.mark.parametrize("input_partitions,shuffle_partitions", [(1, 1), (13, 3), (5, 64)])
def test_reports_do_not_depend_on_partitioning(spark, odd, baseline, input_partitions, shuffle_partitions):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    try:
        got = _reports(_repartitioned(load_commerce(spark, odd), input_partitions))
        for name, df in got.items():
            assert rows_of(df.collect()) == baseline[name], name
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
