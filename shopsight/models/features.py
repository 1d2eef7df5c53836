"""Feature preparation for the risk classifiers: complete rows, reproducible
splits and standardization fitted on training rows only.

Splits hash each record's key with the seed, so membership is a fixed
function of ``(seed, key)``: the same on every run, for every model, at any
partitioning or row order, and computed row by row without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.sources.schemas import FEATURES, LABEL

SEED = 42
# Hash buckets 0-99: [0, 20) is the holdout, [20, 36) validation, the rest training.
TEST_BUCKETS = 20
VALIDATION_BUCKETS = 16


def complete_records(df: DataFrame, features: Sequence[str] = FEATURES, label: str | None = LABEL) -> DataFrame:
    """Rows whose features (and label, when given) are all non-null; nothing is imputed."""
    cols = list(features) + ([label] if label else [])
    cond = None
    for c in cols:
        test = F.col(c).isNotNull()
        cond = test if cond is None else cond & test
    return df.where(cond)


def assemble_features(df: DataFrame, key: str = "patient_id", features: Sequence[str] = FEATURES,
                      label: str = LABEL) -> DataFrame:
    """Features of each complete record as an array of doubles, bound by name, and its label."""
    rows = complete_records(df, features, label)
    return rows.select(
        key,
        F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
        F.col(label).cast("double").alias("label"),
    )


def split_bucket(key: str | Column, seed: int = SEED) -> Column:
    """Bucket 0-99 from the first 32 bits of md5('<seed>:<key>')."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100


def holdout_split(key: str = "patient_id", seed: int = SEED) -> Column:
    """'test' for about a fifth of the keys, else 'train'. Not stratified."""
    return F.when(split_bucket(key, seed) < TEST_BUCKETS, "test").otherwise("train")


def validation_split(key: str = "patient_id", seed: int = SEED) -> Column:
    """'test' as in :func:`holdout_split`; a fifth of its 'train' rows become 'validation'."""
    b = split_bucket(key, seed)
    return (
        F.when(b < TEST_BUCKETS, "test")
        .when(b < TEST_BUCKETS + VALIDATION_BUCKETS, "validation")
        .otherwise("train")
    )


def feature_statistics(train: DataFrame, features: Sequence[str] = FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of every feature over ``train``.

    One aggregation pass; only 2 numbers per feature reach the driver.
    """
    row = train.agg(
        *[F.avg(c).alias(f"m_{c}") for c in features],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in features],
    ).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in features}


def _double_literal(value: float) -> str:
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def standardized(stats: dict[str, tuple[float, float]], suffix: str = "") -> list[Column]:
    """(x - mean) / sd for every feature; a zero sd divides by 1."""
    out = []
    for c, (mean, sd) in stats.items():
        scale = sd if sd not in (None, 0.0) else 1.0
        out.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(scale)).alias(f"{c}{suffix}"))
    return out


def standardizer(stats: dict[str, tuple[float, float]], suffix: str = "_z") -> SQLTransformer:
    """A pipeline stage adding standardized copies of the features.

    The statistics are baked into the stage, so a saved model carries its
    scaling and is always served the inputs it was trained on.
    """
    exprs = []
    for c, (mean, sd) in stats.items():
        scale = sd if sd not in (None, 0.0) else 1.0
        exprs.append(
            f"(CAST({c} AS DOUBLE) - {_double_literal(mean)}) / {_double_literal(scale)} AS {c}{suffix}"
        )
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")
