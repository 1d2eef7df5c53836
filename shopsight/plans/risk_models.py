"""Risk-model queries of (spark, data_dir): splits, scaling, training, scoring,
evaluation, promotion and publishing.

Only model weights, split statistics and one-row decisions reach the driver;
every per-record computation (splitting, scaling, scoring, metrics) runs as
Spark jobs over the records.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions import records as rx
from shopsight.models import features as fe
from shopsight.models import metrics as mx
from shopsight.models import registry as reg
from shopsight.models import training as tr
from shopsight.models.importance import permutation_importance
from shopsight.operators import records as rops
from shopsight.plans.screening import EXPAND_SCORING_BATCHES_SQL
from shopsight.session import run_folder
from shopsight.sources.files import exists, move
from shopsight.sources.publish import new_version_name, publish_table
from shopsight.sources.readers import load_source
from shopsight.sources.schemas import FEATURES, LABEL


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.complete_records(load_source(spark, data_dir, "heart_records"))


def _with_split(spark: SparkSession, data_dir: str, three_way: bool = False) -> DataFrame:
    rows = _records(spark, data_dir)
    split = fe.validation_split() if three_way else fe.holdout_split()
    return rows.withColumn("split", split)


def _labelled_scores(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    return tr.score(model, rows, keep=("patient_id", LABEL)).withColumn("model", F.lit(name))


# --- features and splits ---------------------------------------------------------

def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.assemble_features(load_source(spark, data_dir, "heart_records"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_split(spark, data_dir).select("patient_id", "split")


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_split(spark, data_dir, three_way=True).select("patient_id", "split")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _with_split(spark, data_dir)
    stats = fe.feature_statistics(rows.where(F.col("split") == "train"))
    return rows.select("patient_id", "split", *fe.standardized(stats))


# --- training on the holdout split ---------------------------------------------------

def _fit_split_models(rows: DataFrame) -> dict[str, PipelineModel]:
    """Both models on one shared split: trees on all non-test rows, the network
    on the training rows with the validation rows for choosing its passes."""
    return {
        "MLP": tr.fit_mlp(rows.where(F.col("split") == "train"),
                          validation=rows.where(F.col("split") == "validation")),
        "XGB": tr.fit_boosted_trees(rows.where(F.col("split") != "test"), scale=True),
    }


def train_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _with_split(spark, data_dir, three_way=True)
    model = tr.fit_mlp(rows.where(F.col("split") == "train"),
                       validation=rows.where(F.col("split") == "validation"))
    return tr.score(model, rows.where(F.col("split") == "test"))


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _with_split(spark, data_dir, three_way=True)
    model = tr.fit_boosted_trees(rows.where(F.col("split") != "test"), scale=True)
    return tr.score(model, rows.where(F.col("split") == "test"))


def risk_factor_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the boosted trees rely on each feature, measured on the test rows."""
    rows = _with_split(spark, data_dir, three_way=True)
    model = tr.fit_boosted_trees(rows.where(F.col("split") != "test"), scale=True)
    return permutation_importance(model, rows.where(F.col("split") == "test"))


def _holdout_scores(rows: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    test = rows.where(F.col("split") == "test")
    parts = [_labelled_scores(m, test, name) for name, m in models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SPECS = {"MLP": tr.NEURAL_NETWORK, "XGB": tr.BOOSTED_TREES}


def holdout_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models' metrics on the test rows, one row for each model."""
    rows = _with_split(spark, data_dir, three_way=True).cache()
    try:
        report = mx.metrics_report(_holdout_scores(rows, _fit_split_models(rows)), SPECS)
        return spark.createDataFrame(report.collect(), report.schema)
    finally:
        rows.unpersist()


# --- training on all rows -----------------------------------------------------------

def _report_and_save(spark: SparkSession, model: PipelineModel, rows: DataFrame, spec, job: str) -> DataFrame:
    path = reg.save_model(model, f"{run_folder(spark, job)}/model")
    saved = reg.load_model(path)
    return mx.metrics_report(_labelled_scores(saved, rows, spec.model), {spec.model: spec})


def train_and_report_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on all complete records (unscaled), save the model and
    report its metrics on the same rows, computed from the saved model."""
    rows = _records(spark, data_dir)
    return _report_and_save(spark, tr.fit_boosted_trees(rows), rows, tr.BOOSTED_TREES, "boosted-trees")


def train_and_report_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _records(spark, data_dir)
    return _report_and_save(spark, tr.fit_mlp(rows), rows, tr.NEURAL_NETWORK, "mlp")


def score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _records(spark, data_dir)
    return tr.score(tr.fit_boosted_trees(rows), rows)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete record with a fitted model and with its saved-and-reloaded copy."""
    rows = _records(spark, data_dir)
    model = tr.fit_boosted_trees(rows, scale=True)
    path = reg.save_model(model, f"{run_folder(spark, 'roundtrip')}/model")
    before = tr.score(model, rows, keep=["patient_id", *FEATURES]).drop("prediction")
    before = before.withColumnRenamed("probability", "probability_before")
    after = tr.score(reg.load_model(path), before, keep=["patient_id", "probability_before"])
    return after.drop("prediction").withColumnRenamed("probability", "probability_after")


# --- promotion -----------------------------------------------------------------------

def promote(spark: SparkSession, records: DataFrame, registry_path: str, model_root: str):
    """Split once, fit both models, compare on the holdout and publish an improvement.

    Returns ``(holdout accuracies, publication)``.
    """
    rows = fe.complete_records(records).withColumn("split", fe.validation_split()).cache()
    try:
        models = _fit_split_models(rows)
        scores = _holdout_scores(rows, models).cache()
        accuracies = mx.accuracy(scores)
        gate = mx.promotion_gate(mx.select_model(accuracies), reg.read_registry(spark, registry_path))
        decision = gate.first()["decision"]
        report = mx.metrics_report(scores, SPECS)
        publication = reg.publish_model(spark, decision, models, report, registry_path, model_root)
        acc = accuracies.select("model", F.col("accuracy").alias("holdout_accuracy")).collect()
        scores.unpersist()
        return acc, publication
    finally:
        rows.unpersist()


def _registry(
    spark: SparkSession, data_dir: str, registry_path: str | None, model_root: str | None
) -> tuple[str, str]:
    """The registry's path and the folder of its models; a new registry starts from the ``model_registry`` table."""
    registry_path = (registry_path or f"{run_folder(spark, 'promotion')}/model_registry").rstrip("/")
    if not exists(spark, registry_path):
        reg.seed_registry(load_source(spark, data_dir, "model_registry"), registry_path)
    return registry_path, model_root or f"{registry_path}-models"


def _promotion_run(
    spark: SparkSession, data_dir: str, registry_path: str | None = None, model_root: str | None = None
):
    """One train-and-promote run on the registry at ``registry_path``, which starts
    from the ``model_registry`` table where it does not exist yet. Without a path the
    run works on a copy of that table.

    Returns ``(holdout accuracies, publication, registry path)``.
    """
    registry_path, model_root = _registry(spark, data_dir, registry_path, model_root)
    records = load_source(spark, data_dir, "heart_records")
    acc, pub = promote(spark, records, registry_path, model_root)
    return acc, pub, registry_path


def train_and_promote(
    spark: SparkSession, data_dir: str, registry_path: str | None = None, model_root: str | None = None
) -> DataFrame:
    acc, pub, _ = _promotion_run(spark, data_dir, registry_path, model_root)
    return spark.createDataFrame(
        [(r["model"], r["holdout_accuracy"], pub.decision) for r in acc],
        "model string, holdout_accuracy double, decision string",
    )


def publish_model(
    spark: SparkSession, data_dir: str, registry_path: str | None = None, model_root: str | None = None
) -> DataFrame:
    _, pub, _ = _promotion_run(spark, data_dir, registry_path, model_root)
    return spark.createDataFrame(
        [(pub.decision, pub.published, pub.version_id)],
        "decision string, published boolean, version_id bigint",
    )


def model_registry_after_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry history after one train-and-promote run: the earlier rows
    unchanged, plus a new newest (production) row when the winner beat
    production."""
    _, _, registry_path = _promotion_run(spark, data_dir)
    return reg.read_registry(spark, registry_path)


# --- batch scoring ---------------------------------------------------------------------

def score_batches(model: PipelineModel, batches: DataFrame, quarantine_root: str) -> DataFrame:
    """Score every scorable record of the batches; publish what cannot be scored.

    Unparsable payloads and records with a missing or malformed feature go to
    two quarantine tables under ``quarantine_root`` with a reason. The payloads
    are parsed once, into a table beside those.
    """
    parsed = batches.sparkSession.read.parquet(
        publish_table(rops.parse_batches(batches), f"{quarantine_root}/parsed_records")
    )
    records = rops.expand_batches(parsed)
    publish_table(rops.unparsable_batches(parsed), f"{quarantine_root}/unparsable_batches")
    publish_table(rops.unscorable_records(records), f"{quarantine_root}/unscorable_records")
    scored = tr.score(model, rops.scorable_records(records), keep=("batch_id", "record_index"))
    return scored.select("batch_id", "record_index", "probability",
                         (F.col("probability") > 0.5).alias("prediction"))


def _production_model(
    spark: SparkSession, data_dir: str, registry_path: str | None, model_root: str | None = None
) -> tuple[int, PipelineModel]:
    """The production version's id and its stored model.

    A registry may name a model that was never stored. That one is fitted on all
    complete records and stored under its name first, once.
    """
    registry_path, model_root = _registry(spark, data_dir, registry_path, model_root)
    production = reg.production_version(spark, registry_path, model_root)
    if not exists(spark, production.location):
        fit = tr.fit_mlp if production.model == tr.NEURAL_NETWORK.model else tr.fit_boosted_trees
        written = reg.save_model(fit(_records(spark, data_dir)), f"{model_root}/_new/{new_version_name()}")
        move(spark, written, production.location)
    return production.version_id, reg.load_model(production.location)


def batch_risk_scoring(spark: SparkSession, data_dir: str, registry_path: str | None = None) -> DataFrame:
    """Score the received JSON batches; publish the scored rows and return them as written.

    The model is the production model of the registry at ``registry_path``, or
    without one boosted trees fitted on the labelled records.
    """
    if registry_path:
        _, model = _production_model(spark, data_dir, registry_path)
    else:
        model = tr.fit_boosted_trees(_records(spark, data_dir))
    batches = load_source(spark, data_dir, "scoring_batches")
    folder = run_folder(spark, "batch-scoring")
    scored = score_batches(model, batches, f"{folder}/quarantine")
    return spark.read.parquet(publish_table(scored, f"{folder}/scored"))


def production_form_scoring(
    spark: SparkSession, data_dir: str, registry_path: str | None = None, model_root: str | None = None
) -> DataFrame:
    """Score every valid screening form with the stored production model and word the verdict.

    The model is found through the registry at ``registry_path``, or without one
    through a copy of the ``model_registry`` table, and is never refitted once it
    is stored. Invalid forms go to a quarantine table with the fields named.
    """
    version, model = _production_model(spark, data_dir, registry_path, model_root)
    folder = run_folder(spark, "form-scoring")
    forms = rops.parse_forms(load_source(spark, data_dir, "screening_forms"), keep=("submitted_at",))
    parsed = spark.read.parquet(publish_table(forms, f"{folder}/parsed_forms"))
    publish_table(rops.invalid_forms(parsed), f"{folder}/quarantine")
    verdict = rx.probability_verdict(F.col("probability"))
    scored = tr.score(model, parsed.where("is_valid"), keep=("form_id",)).select(
        "form_id",
        F.lit(version).cast("long").alias("version_id"),
        "probability",
        verdict.alias("prediction"),
        rx.verdict_text(verdict).alias("result"),
        rx.verdict_message(verdict).alias("message"),
    )
    return spark.read.parquet(publish_table(scored, f"{folder}/scored"))


def _moments(records: DataFrame, side: str) -> DataFrame:
    """Values, nulls, mean and deviation of every feature in one pass, one row for each feature."""
    measures = {"count": F.count, "missing": lambda c: F.count_if(F.col(c).isNull()), "mean": F.avg, "sd": F.stddev_pop}
    summary = records.agg(*(of(c).alias(f"{c}_{name}") for c in FEATURES for name, of in measures.items()))
    rows = ", ".join(f"'{c}', " + ", ".join(f"{c}_{name}" for name in measures) for c in FEATURES)
    names = ", ".join(f"{side}_{name}" for name in measures)
    return summary.selectExpr(f"stack({len(FEATURES)}, {rows}) AS (feature, {names})")


def scoring_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of the records being scored has moved from the labelled records, in their deviations."""
    batches = rops.parse_batches(load_source(spark, data_dir, "scoring_batches"))
    scoring = _moments(rops.expand_batches(batches), "scoring")
    shift = (F.col("scoring_mean") - F.col("training_mean")) / F.nullif("training_sd", F.lit(0.0))
    return _moments(_records(spark, data_dir), "training").join(scoring, "feature").select(
        "feature", "training_count", "scoring_count", "scoring_missing",
        "training_mean", "scoring_mean", "training_sd", "scoring_sd", shift.alias("mean_shift"),
    )


# --- the same results in SQL ---------------------------------------------------------

_BUCKET = "(CAST(('0x' || substr(md5('42:' || CAST(patient_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100)"
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in (*FEATURES, LABEL))

HOLDOUT_SPLIT_SQL = f"""
SELECT patient_id, CASE WHEN {_BUCKET} < 20 THEN 'test' ELSE 'train' END AS split
FROM heart_records WHERE {_COMPLETE}
"""

VALIDATION_SPLIT_SQL = f"""
SELECT patient_id, CASE WHEN {_BUCKET} < 20 THEN 'test' WHEN {_BUCKET} < 36 THEN 'validation'
                        ELSE 'train' END AS split
FROM heart_records WHERE {_COMPLETE}
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT patient_id, [{', '.join(f'CAST({c} AS DOUBLE)' for c in FEATURES)}] AS features,
       CAST(target AS DOUBLE) AS label
FROM heart_records WHERE {_COMPLETE}
"""

_STATS = ", ".join(
    f"avg({c}) AS m_{c}, coalesce(nullif(stddev_pop({c}), 0), 1) AS s_{c}" for c in FEATURES
)

STANDARDIZE_FEATURES_SQL = f"""
WITH r AS ({HOLDOUT_SPLIT_SQL.replace('SELECT patient_id,', 'SELECT *,', 1)}),
     s AS (SELECT {_STATS} FROM r WHERE split = 'train')
SELECT patient_id, split, {', '.join(f'(CAST({c} AS DOUBLE) - m_{c}) / s_{c} AS {c}' for c in FEATURES)}
FROM r, s
"""

SCORING_DRIFT_REPORT_SQL = "\nUNION ALL\n".join(
    f"""
SELECT '{c}' AS feature, t.n AS training_count, s.n AS scoring_count, s.missing AS scoring_missing,
       t.mean AS training_mean, s.mean AS scoring_mean, t.sd AS training_sd, s.sd AS scoring_sd,
       (s.mean - t.mean) / nullif(t.sd, 0) AS mean_shift
FROM (SELECT count({c}) AS n, avg({c}) AS mean, stddev_pop({c}) AS sd FROM heart_records WHERE {_COMPLETE}) t,
     (SELECT count({c}) AS n, count(*) - count({c}) AS missing, avg({c}) AS mean, stddev_pop({c}) AS sd
      FROM ({EXPAND_SCORING_BATCHES_SQL}) r) s
"""
    for c in FEATURES
)
