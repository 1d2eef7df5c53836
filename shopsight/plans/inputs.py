"""Loading the commerce sources of one data folder.

Each source is read, and its schema checked, the first time a query uses it,
so a job touches only the tables it needs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopsight.operators import facts
from shopsight.sources.readers import load_source

ORDERS, ITEMS, PRODUCTS, TRANSLATION, PAYMENTS = (
    "shop_orders", "order_items", "products", "category_translation", "payments",
)


class Commerce:
    """The five commerce sources, each loaded on first use."""

    def __init__(self, load: Callable[[str], DataFrame]):
        self._load = load
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, orders: DataFrame, items: DataFrame, products: DataFrame,
           translation: DataFrame, payments: DataFrame) -> Commerce:
        """Sources given as DataFrames."""
        given = {ORDERS: orders, ITEMS: items, PRODUCTS: products, TRANSLATION: translation, PAYMENTS: payments}
        return cls(given.__getitem__)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._load(name)
        return self._tables[name]

    @property
    def orders(self) -> DataFrame:
        return self.table(ORDERS)

    @property
    def items(self) -> DataFrame:
        return self.table(ITEMS)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS)

    @property
    def translation(self) -> DataFrame:
        return self.table(TRANSLATION)

    @property
    def payments(self) -> DataFrame:
        return self.table(PAYMENTS)

    def sales_fact(self) -> DataFrame:
        return facts.sales_fact(self.orders, self.items, self.products, self.translation)

    def payment_fact(self) -> DataFrame:
        return facts.payment_fact(self.orders, self.payments)


def load_commerce(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> Commerce:
    """The commerce sources of ``data_dir``, read with their declared schemas on first use."""
    return Commerce(lambda name: load_source(spark, data_dir, name, fmt))
