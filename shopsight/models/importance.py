"""How much a fitted model relies on each feature: permutation importance.

A feature's values are exchanged among the rows at random, all else unchanged; the
more the model's loss grows, the more it relies on that feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.models.metrics import cross_entropy
from shopsight.models.training import score
from shopsight.session import checkpoint_root
from shopsight.sources.schemas import FEATURES, LABEL

#: Rows, about, among which values are exchanged; more rows make more groups, drawn at random.
GROUP_ROWS = 100_000


def permutation_importance(
    model: PipelineModel,
    rows: DataFrame,
    features: Sequence[str] = FEATURES,
    key: str = "patient_id",
    seed: int = 42,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """``loss_increase`` and ``importance_rank`` of every feature over the labelled ``rows``.

    Rows stand in a random order, drawn from a hash of their key, and take the value of the row some
    places further on, at another distance for each feature. So one sort serves
    all features, every value is used once and a rerun draws the same order.
    Without rows every increase is null.
    """
    groups = rows.count() // group_rows + 1
    drawn = F.xxhash64(F.lit(seed), key)
    order = Window.partitionBy("group").orderBy(drawn, key)
    before = score(model, rows, keep=(key, LABEL, *features)).withColumn("loss_before", cross_entropy())
    checkpoint_root(rows.sparkSession)
    placed = (
        before.withColumn("group", F.pmod(F.xxhash64(F.lit(seed + 1), key), F.lit(groups)))
        .withColumn("place", F.row_number().over(order) - 1)
        .withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("group")))
        .drop("probability", "prediction")
        .checkpoint()
    )
    names = F.array(*map(F.lit, features))
    donors = placed.select("group", F.col("place").alias("donor"), F.struct(*features).alias("other"))
    exchanged = (
        placed.select("*", F.posexplode(names).alias("number", "feature"))
        .withColumn("donor", ((F.col("place") + F.col("number") + 1) % F.col("size")).cast("int"))
        .join(donors, ["group", "donor"])
        .select(
            "feature", LABEL, "loss_before",
            *(F.when(F.col("feature") == f, F.col(f"other.{f}")).otherwise(F.col(f)).alias(f) for f in features),
        )
    )
    growth = score(model, exchanged, keep=("feature", LABEL, "loss_before")).groupBy("feature").agg(
        F.avg(cross_entropy() - F.col("loss_before")).alias("loss_increase")
    )
    every = rows.sparkSession.range(1).select(F.explode(names).alias("feature"))
    return every.join(growth, "feature", "left").select(
        "feature",
        "loss_increase",
        F.rank().over(Window.orderBy(F.col("loss_increase").desc_nulls_last())).alias("importance_rank"),
    )
