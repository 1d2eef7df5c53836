"""Column expressions of the commerce reports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM. They are safe with ANSI mode on:
divisions use ``try_divide`` and yield NULL rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-inclusive edges of the payment value bands and their labels.
PAYMENT_RANGE_EDGES = (50, 100, 200, 500)
PAYMENT_RANGE_LABELS = ("0-50", "50-100", "100-200", "200-500", "500+")

# Instalment bands: (lowest, highest, label), both ends inclusive; any other
# count, including 0, negative and NULL, is "12+ Installments".
INSTALLMENT_BANDS = (
    (1, 1, "Single Payment"),
    (2, 3, "2-3 Installments"),
    (4, 6, "4-6 Installments"),
    (7, 12, "7-12 Installments"),
)
INSTALLMENT_OTHER = "12+ Installments"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(price: str | Column = "price", freight: str | Column = "freight_value") -> Column:
    """Price plus freight, exact in cents; NULL when either part is NULL."""
    return _col(price) + _col(freight)


def reporting_category(
    english: str | Column = "category", original: str | Column = "product_category_name"
) -> Column:
    """The English category name when translated, else the original name."""
    return F.coalesce(_col(english), _col(original))


def payment_range(value: str | Column = "payment_value", edges=PAYMENT_RANGE_EDGES,
                  labels=PAYMENT_RANGE_LABELS) -> Column:
    """Lower-inclusive value band. NULL fails every test and lands in the top band."""
    v = _col(value)
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(v < edge, label) if expr is None else expr.when(v < edge, label)
    return expr.otherwise(labels[len(edges)])


def installment_category(installments: str | Column = "payment_installments") -> Column:
    n = _col(installments)
    expr = None
    for low, high, label in INSTALLMENT_BANDS:
        test = n.between(low, high)
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return expr.otherwise(INSTALLMENT_OTHER)


def installment_amount(
    value: str | Column = "payment_value", installments: str | Column = "payment_installments"
) -> Column:
    """One instalment of a payment: value / instalments as a double, NULL on 0 or NULL."""
    return F.try_divide(_col(value).cast("double"), _col(installments).cast("double"))


def mean_of_decimal(total: Column, count: Column) -> Column:
    """Exact decimal sum divided by a count, as a double; NULL when the count is 0.

    Summing money as decimal first keeps the result independent of row order,
    which a running double sum would not.
    """
    return F.try_divide(total.cast("double"), count.cast("double"))


def growth_percent(current: str | Column, previous: str | Column) -> Column:
    """(current - previous) / previous * 100; NULL when either is NULL or previous is 0."""
    cur, prev = _col(current), _col(previous)
    return F.try_divide((cur - prev).cast("double"), prev.cast("double")) * F.lit(100.0)
