"""Metric, selection and promotion rules on small scored tables built here."""

from __future__ import annotations

import math

import pytest

from shopsight.models import metrics as mx

SCORED = "model string, target int, probability double, prediction int"


def scored(spark, pairs, model="XGB", probability=0.9):
    return spark.createDataFrame([(model, t, probability, p) for p, t in pairs], SCORED)


def test_confusion_metrics(spark):
    pairs = [(1, 1)] * 2 + [(1, 0)] + [(0, 1)] * 2 + [(0, 0)] * 5
    df = scored(spark, pairs)
    acc = mx.accuracy(df).first()
    prf = mx.precision_recall_f1(df).first()
    assert (acc.n, acc.accuracy) == (10, pytest.approx(0.7))
    assert (prf.tp, prf.fp, prf.fn, prf.tn) == (2, 1, 2, 5)
    assert prf.precision == pytest.approx(2 / 3) and prf.recall == 0.5 and prf.f1_score == pytest.approx(4 / 7)


def test_no_positive_prediction_gives_zeros(spark):
    prf = mx.precision_recall_f1(scored(spark, [(0, 1), (0, 0)])).first()
    assert (prf.precision, prf.recall, prf.f1_score) == (0.0, 0.0, 0.0)


def test_log_loss_of_a_coin_is_ln2(spark):
    df = scored(spark, [(1, 1), (0, 0), (1, 0)], probability=0.5)
    assert mx.log_loss(df).first().loss == pytest.approx(math.log(2))


def test_log_loss_clips_certain_mistakes(spark):
    df = scored(spark, [(1, 0)], probability=1.0)
    assert mx.log_loss(df).first().loss == pytest.approx(-math.log(1e-7))


def _accuracies(spark, rows):
    return spark.createDataFrame(rows, "model string, accuracy double")


@pytest.mark.parametrize(
    "rows,winner,acc",
    [([("MLP", 0.8), ("XGB", 0.8)], "XGB", 0.8), ([("MLP", 0.81), ("XGB", 0.8)], "MLP", 0.81),
     ([("MLP", 0.7)], "MLP", 0.7), ([("XGB", 0.7)], "XGB", 0.7)],
)
def test_select_model(spark, rows, winner, acc):
    row = mx.select_model(_accuracies(spark, rows)).first()
    assert (row.winner, row.winner_accuracy) == (winner, acc)


REGISTRY = "version_id bigint, accuracy double"


@pytest.mark.parametrize(
    "registry,decision",
    [([], "XGB"), ([(1, 0.9), (2, 0.79)], "XGB"), ([(1, 0.7), (2, 0.8)], "KEEP_CURRENT"),
     ([(1, 0.99), (2, None)], "XGB"), ([(3, 0.95), (2, 0.5)], "KEEP_CURRENT")],
)
def test_promotion_gate(spark, registry, decision):
    selection = mx.select_model(_accuracies(spark, [("MLP", 0.8), ("XGB", 0.8)]))
    row = mx.promotion_gate(selection, spark.createDataFrame(registry, REGISTRY)).first()
    assert row.decision == decision
    if registry:
        assert row.production_version_id == max(v for v, _ in registry)
    else:
        assert row.production_version_id is None and row.production_accuracy is None


def test_verdicts_message(spark):
    df = spark.createDataFrame([(1, 0.9), (2, 0.1), (3, None)], "patient_id long, probability double")
    got = {r.patient_id: r for r in mx.verdicts(df, keep=("patient_id",)).collect()}
    assert got[1].message.startswith("It is likely") and got[2].message.startswith("It is unlikely")
    assert (got[3].prediction, got[3].result, got[3].message) == (None, None, None)
