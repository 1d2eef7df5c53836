"""Laws of customer retention and of the source audit."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopsight.operators import customers, facts, source_checks
from shopsight.plans import payments
from shopsight.plans.inputs import load_commerce


def test_everyone_is_in_one_cohort_and_active_in_its_first_month(spark, odd):
    orders = facts.delivered_orders(load_commerce(spark, odd).orders)
    rows = customers.customer_retention(orders).collect()
    first = [r for r in rows if r.months_since == 0]
    assert len(first) == len({r.cohort_month for r in rows})
    assert all(r.retention == 1 for r in first) and all(0 < r.retention <= 1 for r in rows)
    buyers = orders.where(F.col("order_purchase_timestamp").isNotNull()).select("customer_id").distinct().count()
    assert sum(r.cohort_size for r in first) == buyers
    again = customers.customer_retention(orders.unionByName(orders.limit(100))).collect()
    assert sorted(again) == sorted(rows)


def test_clean_and_empty_sources_pass_every_check(spark, odd):
    c = load_commerce(spark, odd)
    order = c.orders.where(F.col("order_status") == "delivered").limit(1).persist()
    key = order.select("order_id")
    product = c.products.limit(1).persist()
    item = c.items.limit(1).drop("order_id", "product_id").crossJoin(key).crossJoin(product.select("product_id"))
    payment = c.payments.limit(1).drop("order_id").crossJoin(key)
    clean = source_checks.source_audit(order, item.select(c.items.columns), product, payment.select(c.payments.columns))
    empty = source_checks.source_audit(*(t.limit(0) for t in (c.orders, c.items, c.products, c.payments)))
    for found in (clean.collect(), empty.collect()):
        assert len({r.check_name for r in found}) == 10 and all(r.row_count == 0 for r in found)


def test_instalments_fall_due_month_by_month(spark, odd):
    expected = defaultdict(lambda: [0, 0.0, 0.0])
    fact = load_commerce(spark, odd).payment_fact()
    for r in fact.where("year_month IS NOT NULL AND payment_installments >= 1").collect():
        first = 12 * int(r.year_month[:4]) + int(r.year_month[5:]) - 1
        for later in range(r.payment_installments):
            year, month = divmod(first + later, 12)
            due = expected[f"{year}-{month + 1:02}", r.payment_type]
            part = float(r.payment_value) / r.payment_installments
            due[0], due[1], due[2] = due[0] + 1, due[1] + part, due[2] + (part if later else 0)
    found = {(r.due_month, r.payment_type): list(r[2:]) for r in payments.installment_receivables(spark, odd).collect()}
    assert found.keys() == expected.keys() and len(found) > 20
    assert all(found[key] == pytest.approx(expected[key]) for key in found)
