"""Permutation importance of model features."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopsight.models.importance import permutation_importance
from shopsight.models.training import fit_boosted_trees
from shopsight.sources.readers import load_source
from shopsight.sources.schemas import FEATURES


def test_a_model_relies_on_what_decides_the_label(spark, sf001):
    records = load_source(spark, sf001, "heart_records").dropna().withColumn("chol", F.lit(200).cast("int"))
    rows = records.withColumn("target", (F.col("age") > 55).cast("int"))
    model = fit_boosted_trees(rows, trees=3, depth=2)
    found = {r.feature: r for r in permutation_importance(model, rows, group_rows=500).collect()}
    assert set(found) == set(FEATURES)
    assert found["age"].importance_rank == 1 and found["age"].loss_increase > 0.05
    assert found["chol"].loss_increase == 0
    again = permutation_importance(model, rows.repartition(5), group_rows=500).collect()
    assert {r.feature: r.loss_increase for r in again} == pytest.approx({f: r.loss_increase for f, r in found.items()})
    assert {r.loss_increase for r in permutation_importance(model, rows.limit(0)).collect()} == {None}
