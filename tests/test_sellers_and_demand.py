"""Laws of the seller scorecard, the demand forecast and the restated sales."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopsight.operators import demand, facts, repairs, reports, sellers
from shopsight.plans.inputs import load_commerce


def test_repeated_rows_change_only_revenue_and_rank(spark, odd):
    c = load_commerce(spark, odd)
    orders, items = facts.delivered_orders(c.orders), facts.complete_items(c.items)
    same = ("seller_id", "delivered_orders", "dated_orders", "late_orders", "late_share")
    once = sellers.seller_scorecard(orders, items)
    twice = sellers.seller_scorecard(orders.unionByName(orders), items.unionByName(items.limit(500)))
    assert sorted(once.select(*same).collect()) == sorted(twice.select(*same).collect())
    assert once.agg(F.sum("total_revenue")).first()[0] < twice.agg(F.sum("total_revenue")).first()[0]


def test_sellers_rank_by_strictly_higher_totals(spark):
    totals = ["1000000.00", "12.50", "12.50", "12.49", "0.01", "0.00", "-3.00", "-900.00", None, None]
    rows = spark.createDataFrame(list(enumerate(totals)), "seller_id int, amount string")
    ranked = sellers.revenue_rank(rows.withColumn("total_revenue", F.col("amount").cast("decimal(38,2)")))
    assert [r.revenue_rank for r in ranked.orderBy("seller_id").collect()] == [1, 2, 2, 4, 5, 6, 7, 8, 9, 9]


def test_a_forecast_knows_only_earlier_months(spark):
    sales = [("a", f"2022-{m:02}-15", m) for m in range(1, 13)] + [(None, "2022-03-01", 4), ("a", None, 5)]
    rows = spark.createDataFrame(sales, "category_final string, day string, n int")
    sold = rows.withColumn("purchased", F.col("day").cast("timestamp_ntz")).withColumn("i", F.explode(F.sequence(F.lit(1), "n")))

    def forecast(df):
        return {(r.category_final, r.year_month): (r.actual_items, r.forecast_items) for r in demand.demand_forecast(df).collect()}

    found = forecast(sold)
    assert len(found) == 2 * 15
    assert found["a", "2022-12"] == (12, (6 + 7 + 8 + 9 + 10 + 11) / 6)
    assert found["a", "2022-01"] == (1, 0)
    assert found["a", "2023-01"] == found["a", "2023-03"] == (None, (7 + 8 + 9 + 10 + 11 + 12) / 6)
    assert found[None, "2022-04"] == (0, 4 / 6)
    more = forecast(sold.unionByName(sold.where("day = '2022-12-15'")))
    assert {k: v[1] for k, v in more.items() if k[1] < "2023"} == {k: v[1] for k, v in found.items() if k[1] < "2023"}
    assert forecast(sold.limit(0)) == {}


def test_clean_sources_need_no_restatement(spark, odd):
    c = load_commerce(spark, odd)
    repaired = repairs.repaired_orders(c.orders).where("NOT conflicting").drop("conflicting")
    products, items = repairs.repaired_products(c.products), c.items.distinct()
    again = repairs.repaired_orders(repaired)
    assert again.where("conflicting").isEmpty() and again.count() == repaired.count()

    def monthly(orders, goods):
        return reports.monthly_category_sales(facts.sales_fact(orders, items, goods, c.translation))

    change = repairs.revenue_change(
        monthly(repaired, products), monthly(again.drop("conflicting"), repairs.repaired_products(products))
    )
    assert change.count() > 100 and change.where("difference != 0").isEmpty()
