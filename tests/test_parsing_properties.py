"""Typed-in numbers parse exactly as the rule says, checked against a plain
Python statement of the rule on random text: strip spaces and tabs only, then
an optional sign and ASCII digits (integers within 32 bits), or for decimals at
most one '.', at least one digit, and a finite value."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopsight.functions import records as rx

# Characters that make plain numbers, near misses and junk: line breaks,
# full-width and Arabic-Indic digits, separators and letters.
ALPHABET = "0123456789+-. \t\n\r_,eE" + "１٣" + "aN"


def python_integer(text: str | None) -> int | None:
    if text is None:
        return None
    core = text.strip(" \t")
    if re.fullmatch(r"[+-]?[0-9]+", core) is None:
        return None
    value = int(core)
    return value if -(2**31) <= value < 2**31 else None


def python_decimal(text: str | None) -> float | None:
    if text is None:
        return None
    core = text.strip(" \t")
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", core) is None:
        return None
    value = float(core)
    return value if math.isfinite(value) else None


texts = st.one_of(
    st.none(),
    st.text(alphabet=ALPHABET, max_size=12),
    st.from_regex(r"[ \t]{0,2}[+-]?[0-9]{1,12}(\.[0-9]{0,3})?[ \t\n\r]{0,2}", fullmatch=True),
)


@settings(max_examples=6, deadline=None)
@given(st.lists(texts, min_size=1, max_size=300))
def test_parsing_matches_the_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    text = rx.strip_blanks(F.col("t"))
    rows = df.select("i", rx.parse_integer_text(text).alias("n"), rx.parse_decimal_text(text).alias("x")).collect()
    for row in rows:
        assert row.n == python_integer(values[row.i]), repr(values[row.i])
        assert row.x == python_decimal(values[row.i]), repr(values[row.i])


def test_line_breaks_are_not_blanks(spark):
    values = ["12\n", "12\r", "12\r\n", "\n12", " 12\t", "1.5\n", "\t.5 "]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    text = rx.strip_blanks(F.col("t"))
    got = [(r.n, r.x) for r in df.select(rx.parse_integer_text(text).alias("n"),
                                         rx.parse_decimal_text(text).alias("x")).collect()]
    assert got == [(None, None), (None, None), (None, None), (None, None), (12, 12.0), (None, None), (None, 0.5)]
