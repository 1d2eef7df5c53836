"""Classifier metrics, model selection and the promotion gate as DataFrame
operations over scored rows.

Scored rows carry ``model``, ``target`` (0/1), ``probability`` and
``prediction`` (0/1). Every metric is one grouped aggregation per model, so
scoring output of any size reduces to a row per model on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.functions.records import probability_verdict, verdict_message, verdict_text

# Probabilities are clipped to [EPSILON, 1 - EPSILON] before taking logs.
EPSILON = 1e-7
KEEP_CURRENT = "KEEP_CURRENT"
# On equal accuracy the boosted trees win.
TIE_WINNER = "XGB"
CHALLENGER = "MLP"


def _hit(target: str = "target", prediction: str = "prediction") -> Column:
    return (F.col(prediction) == F.col(target)).cast("double")


def cross_entropy(target: str = "target", probability: str = "probability") -> Column:
    """One row's binary cross-entropy."""
    p = F.least(F.greatest(F.col(probability), F.lit(EPSILON)), F.lit(1.0 - EPSILON))
    y = F.col(target).cast("double")
    return -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def accuracy(scored: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(_hit()).alias("accuracy")
    )


def log_loss(scored: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    return scored.groupBy(*by).agg(F.avg(cross_entropy()).alias("loss"))


def _confusion_counts() -> list[Column]:
    pred, tgt = F.col("prediction"), F.col("target")
    return [
        F.count_if((pred == 1) & (tgt == 1)).alias("tp"),
        F.count_if((pred == 1) & (tgt == 0)).alias("fp"),
        F.count_if((pred == 0) & (tgt == 1)).alias("fn"),
        F.count_if((pred == 0) & (tgt == 0)).alias("tn"),
    ]


def _prf(tp: Column, fp: Column, fn: Column) -> list[Column]:
    return [
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
    ]


def precision_recall_f1(scored: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Confusion counts and class-1 precision, recall and F1 (0 on an empty denominator)."""
    counts = scored.groupBy(*by).agg(*_confusion_counts())
    return counts.select(*by, "tp", "fp", "fn", "tn", *_prf(F.col("tp"), F.col("fp"), F.col("fn")))


def metrics_report(scored: DataFrame, specs) -> DataFrame:
    """One row per model with the fixed metrics schema.

    ``specs`` maps a model name to its ``ModelSpec`` (type and tree settings).
    """
    agg = scored.groupBy("model").agg(
        F.avg(_hit()).alias("accuracy"), F.avg(cross_entropy()).alias("loss"), *_confusion_counts()
    )
    model = F.col("model")

    def lookup(attr: str, dtype: str) -> Column:
        expr = F.lit(None).cast(dtype)
        for name, spec in specs.items():
            expr = F.when(model == name, F.lit(getattr(spec, attr)).cast(dtype)).otherwise(expr)
        return expr

    return agg.select(
        "model",
        "accuracy",
        "loss",
        *_prf(F.col("tp"), F.col("fp"), F.col("fn")),
        lookup("model_type", "string").alias("model_type"),
        lookup("n_estimators", "int").alias("n_estimators"),
        lookup("max_depth", "int").alias("max_depth"),
    )


def select_model(accuracies: DataFrame) -> DataFrame:
    """Pick the more accurate of 'MLP' and 'XGB'; a tie goes to 'XGB', a missing model counts 0."""
    one = accuracies.agg(
        F.coalesce(F.max(F.when(F.col("model") == CHALLENGER, F.col("accuracy"))), F.lit(0.0)).alias("mlp_accuracy"),
        F.coalesce(F.max(F.when(F.col("model") == TIE_WINNER, F.col("accuracy"))), F.lit(0.0)).alias("xgb_accuracy"),
    )
    mlp_wins = F.col("mlp_accuracy") > F.col("xgb_accuracy")
    return one.select(
        "mlp_accuracy",
        "xgb_accuracy",
        F.when(mlp_wins, F.lit(CHALLENGER)).otherwise(F.lit(TIE_WINNER)).alias("winner"),
        F.when(mlp_wins, F.col("mlp_accuracy")).otherwise(F.col("xgb_accuracy")).alias("winner_accuracy"),
    )


def promotion_gate(selection: DataFrame, registry: DataFrame) -> DataFrame:
    """Promote the winner only if it strictly beats the production accuracy.

    Production is the registry row with the highest ``version_id``. An empty
    registry or a missing production accuracy promotes; an equal accuracy
    keeps the current model. The two inputs are stacked and reduced in one
    aggregation, so the registry is never joined or collected.
    """
    stacked = selection.select(
        "winner", "winner_accuracy",
        F.lit(None).cast("bigint").alias("version_id"), F.lit(None).cast("double").alias("accuracy"),
    ).unionByName(
        registry.select(
            F.lit(None).cast("string").alias("winner"), F.lit(None).cast("double").alias("winner_accuracy"),
            F.col("version_id").cast("bigint").alias("version_id"), F.col("accuracy").cast("double").alias("accuracy"),
        )
    )
    one = stacked.agg(
        F.max("winner").alias("winner"),
        F.max("winner_accuracy").alias("winner_accuracy"),
        F.max("version_id").alias("production_version_id"),
        F.max_by("accuracy", "version_id").alias("production_accuracy"),
    )
    promote = (
        F.col("production_version_id").isNull()
        | F.col("production_accuracy").isNull()
        | (F.col("winner_accuracy") > F.col("production_accuracy"))
    )
    return one.select(
        "winner", "winner_accuracy", "production_version_id", "production_accuracy",
        F.when(promote, F.col("winner")).otherwise(F.lit(KEEP_CURRENT)).alias("decision"),
    )


def verdicts(scored: DataFrame, keep: Sequence[str], probability: str = "probability",
             threshold: float = 0.5) -> DataFrame:
    """Yes/no verdict of a probability with its 'True'/'False' text and message."""
    flag = probability_verdict(F.col(probability), threshold)
    return scored.select(
        *keep, probability,
        flag.alias("prediction"),
        verdict_text(flag).alias("result"),
        verdict_message(flag).alias("message"),
    )
