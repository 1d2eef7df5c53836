"""A hand-checkable shop: five orders, ten item lines, eight payments.

Expected values were worked out by hand from the report definitions; they
pin down line-versus-order counts, the NULL category, NULL freight, row-based
months, the status difference between the two jobs, value and instalment
bands and one-instalment cash inflow.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from shopsight.operators import facts, ranking, reports, trends
from shopsight.sources import schemas


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def shop(spark):
    orders = spark.createDataFrame(
        [
            ("o1", "c1", "delivered", ts("2018-01-07 10:00:00"), None, None, ts("2018-01-20 00:00:00")),
            ("o2", "c2", "delivered", ts("2018-02-10 23:00:00"), None, None, ts("2018-02-20 00:00:00")),
            ("o3", "c3", "delivered", ts("2018-04-02 00:00:00"), None, None, ts("2018-04-20 00:00:00")),
            ("o4", "c4", "shipped", ts("2018-04-03 10:00:00"), None, None, ts("2018-04-20 00:00:00")),
            ("o5", "c5", "canceled", ts("2018-04-04 10:00:00"), None, None, ts("2018-04-20 00:00:00")),
        ],
        schemas.SHOP_ORDERS,
    )
    lines = [
        ("o1", "p1", "40", "10"), ("o1", "p1", "40", "10"), ("o1", "p2", "90", "10"), ("o1", "p3", "20", "5"),
        ("o2", "p1", "140", "10"), ("o2", "p1", "60", None), ("o3", "p1", "280", "20"), ("o3", "p9", "45", "5"),
        ("o3", "p2", None, "5"), ("o4", "p1", "500", "50"),
    ]
    items = spark.createDataFrame(
        [(o, i + 1, p, "s1", ts("2018-05-01 00:00:00"), D(pr) if pr else None, D(fr) if fr else None)
         for i, (o, p, pr, fr) in enumerate(lines)],
        schemas.ORDER_ITEMS,
    )
    products = spark.createDataFrame(
        [("p1", "livros", 1, 1, 1, 1), ("p2", "jogos", 1, 1, 1, 1), ("p3", None, 1, 1, 1, 1)],
        schemas.PRODUCTS,
    )
    translation = spark.createDataFrame([("livros", "books")], schemas.CATEGORY_TRANSLATION)
    pays = [
        ("o1", "card", 1, "49.99"), ("o1", "card", 2, "50"), ("o2", "card", 4, "100"), ("o2", "voucher", 1, "0"),
        ("o3", "card", 12, "240"), ("o3", "voucher", 0, "200"), ("o4", "card", 20, "500"), ("o5", "card", 1, "70"),
    ]
    payments = spark.createDataFrame(
        [(o, i + 1, t, n, D(v)) for i, (o, t, n, v) in enumerate(pays)], schemas.PAYMENTS
    )
    return orders, items, products, translation, payments


def test_category_monthly_performance(shop):
    orders, items, products, translation, _ = shop
    monthly = reports.monthly_category_sales(facts.sales_fact(orders, items, products, translation))
    got = {
        (r.year_month, r.category_final): r
        for r in trends.category_monthly_performance(monthly).collect()
    }
    assert set(got) == {("2018-01", "books"), ("2018-01", "jogos"), ("2018-01", None),
                        ("2018-02", "books"), ("2018-04", "books"), ("2018-04", None)}
    jan_books = got[("2018-01", "books")]
    assert (jan_books.total_revenue, jan_books.total_orders, jan_books.unique_orders) == (D("100.00"), 2, 1)
    assert (jan_books.avg_price, jan_books.rank_in_month, jan_books.revenue_percentile) == (40.0, 1, 0.0)
    jan_null = got[("2018-01", None)]
    assert (jan_null.rank_in_month, jan_null.revenue_percentile) == (3, 1.0)
    assert got[("2018-01", "jogos")].rank_in_month == 1
    feb = got[("2018-02", "books")]
    # NULL freight adds nothing to revenue but its price counts in the mean and in every count.
    assert (feb.total_revenue, feb.total_orders, feb.avg_price) == (D("150.00"), 2, 100.0)
    assert feb.revenue_3month_avg == 125.0 and feb.growth_rate == 50.0
    apr = got[("2018-04", "books")]
    # April follows February directly: months are rows, and the shipped order is not a sale.
    assert apr.total_revenue == D("300.00") and apr.growth_rate == 100.0
    assert apr.revenue_3month_avg == pytest.approx(550 / 3)
    apr_null = got[("2018-04", None)]
    assert (apr_null.rank_in_month, apr_null.revenue_3month_avg, apr_null.growth_rate) == (2, 37.5, 100.0)


def test_high_growth_excludes_exactly_the_threshold(shop):
    orders, items, products, translation, _ = shop
    monthly = reports.monthly_category_sales(facts.sales_fact(orders, items, products, translation))
    rows = ranking.high_growth_categories(trends.category_monthly_performance(monthly)).collect()
    assert {(r.year_month, r.category_final) for r in rows} == {("2018-04", "books"), ("2018-04", None)}


def test_payment_fact_bands(shop):
    orders, _, _, _, payments = shop
    rows = sorted(facts.payment_fact(orders, payments).collect(), key=lambda r: r.payment_sequential)
    got = [(r.order_id, float(r.payment_value), r.payment_range, r.installment_category,
            r.monthly_installment_amount) for r in rows]
    assert got == [
        ("o1", 49.99, "0-50", "Single Payment", 49.99),
        ("o1", 50.0, "50-100", "2-3 Installments", 25.0),
        ("o2", 100.0, "100-200", "4-6 Installments", 25.0),
        ("o3", 240.0, "200-500", "7-12 Installments", 20.0),
        ("o3", 200.0, "200-500", "12+ Installments", None),
        ("o4", 500.0, "500+", "12+ Installments", 25.0),
    ]


def test_payment_monthly_cumulative_and_cash_flow(shop):
    orders, _, _, _, payments = shop
    fact = facts.payment_fact(orders, payments)
    growth = {(r.year_month, r.payment_type): r for r in trends.payment_growth_trends(reports.payment_monthly_trends(fact)).collect()}
    cash = {(r.year_month, r.payment_type): r for r in reports.payment_cash_flow(fact).collect()}
    assert (growth[("2018-01", "card")].transaction_count, growth[("2018-01", "card")].cumulative_value) == (2, D("99.99"))
    assert growth[("2018-02", "card")].cumulative_value == D("199.99")
    assert growth[("2018-04", "card")].cumulative_value == D("939.99")
    assert growth[("2018-04", "voucher")].cumulative_value == D("200.00")
    assert cash[("2018-01", "card")].estimated_monthly_cash_inflow == pytest.approx(74.99)
    assert cash[("2018-04", "card")].estimated_monthly_cash_inflow == pytest.approx(45.0)
    assert cash[("2018-04", "voucher")].estimated_monthly_cash_inflow is None


def test_bands_sort_as_text(shop):
    orders, _, _, _, payments = shop
    patterns = reports.installment_patterns(facts.payment_fact(orders, payments))
    ordered = [r.payment_range for r in patterns.orderBy("payment_range").collect()]
    assert ordered == sorted(ordered) and ordered.index("100-200") < ordered.index("50-100")


def test_zero_previous_revenue_gives_null_growth(spark):
    monthly = spark.createDataFrame(
        [("2020-01", "a", D("0.00"), 1), ("2020-02", "a", D("10.00"), 1)],
        "year_month string, category_final string, total_revenue decimal(38,2), total_orders bigint",
    )
    rows = {r.year_month: r.growth_rate for r in trends.category_growth(monthly).collect()}
    assert rows == {"2020-01": None, "2020-02": None}
