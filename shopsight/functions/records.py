"""Column expressions for heart-risk records: strict parsing of typed-in
values, documented range checks, the rule-based verdict and probability
verdicts. All are built-in expressions, evaluated inside the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopsight.sources.schemas import FEATURES, FRACTIONAL_FEATURES

# Patterns end in \z, the very end of the text: Java's $ would also accept a
# trailing line break, which the cast would then trim away.
# A plain integer: optional sign, then ASCII digits only.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
# A plain decimal: optional sign, ASCII digits with at most one '.', at least one digit.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

# Documented inclusive domain of every feature.
FEATURE_RANGES = {
    "age": (20, 100),
    "sex": (0, 1),
    "cp": (0, 3),
    "trestbps": (80, 200),
    "chol": (100, 600),
    "fbs": (0, 1),
    "restecg": (0, 2),
    "thalach": (60, 220),
    "exang": (0, 1),
    "oldpeak": (0.0, 10.0),
    "slope": (0, 2),
    "ca": (0, 3),
    "thal": (0, 3),
}

LIKELY_MESSAGE = "It is likely that you may have heart disease."
UNLIKELY_MESSAGE = "It is unlikely that you have heart disease."


def strip_blanks(text: Column) -> Column:
    """Remove surrounding spaces and tabs."""
    return F.regexp_replace(text, r"^[ \t]+|[ \t]+\z", "")


def parse_integer_text(text: Column) -> Column:
    """A 32-bit integer when ``text`` is a plain integer in range, else NULL."""
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast("int"))


def parse_decimal_text(text: Column) -> Column:
    """A finite double when ``text`` is a plain decimal number, else NULL."""
    value = F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_feature_text(name: str, text: Column) -> Column:
    if name in FRACTIONAL_FEATURES:
        return parse_decimal_text(text)
    return parse_integer_text(text)


def named_list(flags: Iterable[tuple[str, Column]]) -> Column:
    """The names whose flag is true, in the given order; empty when none."""
    return F.array_compact(F.array(*[F.when(flag, F.lit(name)) for name, flag in flags])).cast(
        "array<string>"
    )


def range_violations(features: Iterable[str] = FEATURES, ranges=FEATURE_RANGES) -> Column:
    """Names of features outside their documented domain; NULL is not a violation."""
    return named_list(
        (name, ~F.col(name).between(ranges[name][0], ranges[name][1])) for name in features
    )


def rule_risk() -> Column:
    """(age > 60 and chol > 240) or (cp = 3 and thalach < 120); unknown counts as false."""
    expr = ((F.col("age") > 60) & (F.col("chol") > 240)) | (
        (F.col("cp") == 3) & (F.col("thalach") < 120)
    )
    return F.coalesce(expr, F.lit(False))


def verdict_text(flag: Column) -> Column:
    """'True' or 'False', NULL for NULL."""
    return F.when(flag, F.lit("True")).when(~flag, F.lit("False"))


def probability_verdict(probability: Column, threshold: float = 0.5) -> Column:
    """True when the probability is strictly above ``threshold``; NaN is false, NULL stays NULL.

    Spark orders NaN above every number, so NaN is excluded explicitly.
    """
    return F.when(probability.isNull(), F.lit(None).cast("boolean")).otherwise(
        ~F.isnan(probability) & (probability > threshold)
    )


def verdict_message(flag: Column) -> Column:
    return F.when(flag, F.lit(LIKELY_MESSAGE)).when(~flag, F.lit(UNLIKELY_MESSAGE))
