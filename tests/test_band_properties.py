"""Value and instalment bands agree with a plain Python statement of their
rules on random values, band edges, zero, negatives and NULL."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from shopsight.functions import commerce


def python_range(value: Decimal | None) -> str:
    if value is not None:
        for edge, label in ((50, "0-50"), (100, "50-100"), (200, "100-200"), (500, "200-500")):
            if value < edge:
                return label
    return "500+"


def python_installments(n: int | None) -> str:
    if n == 1:
        return "Single Payment"
    if n is not None and 2 <= n <= 3:
        return "2-3 Installments"
    if n is not None and 4 <= n <= 6:
        return "4-6 Installments"
    if n is not None and 7 <= n <= 12:
        return "7-12 Installments"
    return "12+ Installments"


EDGES = [Decimal(v) for v in ("0", "49.99", "50", "50.00", "99.99", "100", "199.99", "200", "499.99", "500", "-0.01")]
values = st.one_of(
    st.none(),
    st.sampled_from(EDGES),
    st.decimals(min_value=Decimal("-1000"), max_value=Decimal("100000"), places=2, allow_nan=False),
)
counts = st.one_of(st.none(), st.integers(min_value=-3, max_value=30))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(values, counts), min_size=1, max_size=300))
def test_bands_match_the_rules(spark, rows):
    df = spark.createDataFrame([(i, v, n) for i, (v, n) in enumerate(rows)],
                               "i int, payment_value decimal(12,2), payment_installments int")
    got = df.select("i", commerce.payment_range().alias("r"), commerce.installment_category().alias("c")).collect()
    for row in got:
        value, n = rows[row.i]
        assert row.r == python_range(value), value
        assert row.c == python_installments(n), n
