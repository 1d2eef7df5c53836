"""Splits, scaling, training quality, model round trips and promotion."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from shopsight.models import features as fe
from shopsight.models import registry as reg
from shopsight.models import training as tr
from shopsight.plans import risk_models
from shopsight.sources.readers import load_source
from shopsight.sources.schemas import FEATURES


def test_split_is_fixed_by_key_and_sized(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    a = risk_models.validation_split(spark, data_dir)
    b = risk_models.validation_split(spark, data_dir).repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())
    shares = {r.split: r["count"] / a.count() for r in a.groupBy("split").count().collect()}
    assert shares["test"] == pytest.approx(0.20, abs=0.01)
    assert shares["validation"] == pytest.approx(0.16, abs=0.01)
    holdout = {r.patient_id: r.split for r in risk_models.holdout_split(spark, data_dir).collect()}
    assert all((holdout[r.patient_id] == "test") == (r.split == "test") for r in a.collect())


def test_standardization_uses_population_sd_and_constant_columns(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, c double")
    stats = fe.feature_statistics(df, ["x", "c"])
    rows = df.select(*fe.standardized(stats)).collect()
    assert [round(r.x, 4) for r in rows] == [-1.2247, 0.0, 1.2247]
    assert [r.c for r in rows] == [0.0, 0.0, 0.0]


def test_test_rows_never_move_the_scaler(spark, sf001):
    rows = fe.complete_records(load_source(spark, sf001, "heart_records")).withColumn(
        "split", fe.holdout_split()
    )
    train = rows.where(F.col("split") == "train")
    shifted = rows.withColumn("age", F.when(F.col("split") == "test", F.col("age") + 1000).otherwise(F.col("age")))
    assert fe.feature_statistics(train) == fe.feature_statistics(shifted.where(F.col("split") == "train"))


@pytest.fixture(scope="module")
def holdout(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    return risk_models.holdout_metrics_report(spark, data_dir).collect(), spark.read.parquet(
        f"{data_dir}/heart_records.parquet")


def test_both_models_beat_the_majority_class(holdout):
    report, records = holdout
    majority = max(records.groupBy("target").count().collect(), key=lambda r: r["count"])["count"] / records.count()
    got = {r.model: r for r in report}
    assert got["MLP"].accuracy >= 0.78 and got["XGB"].accuracy >= 0.80
    assert all(r.accuracy >= majority + 0.1 for r in report)
    assert got["XGB"].n_estimators == 100 and got["MLP"].max_depth is None


@pytest.mark.parametrize("train, least", [(risk_models.train_mlp, 0.78), (risk_models.train_boosted_trees, 0.80)])
def test_trained_models_score_the_test_rows_well(spark, sf001, train, least):
    scored = {r.patient_id: r for r in train(spark, sf001).collect()}
    rows = fe.complete_records(load_source(spark, sf001, "heart_records")).withColumn("split", fe.holdout_split())
    test = {r.patient_id: r.target for r in rows.where(F.col("split") == "test").collect()}
    assert scored.keys() == test.keys()
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5) for r in scored.values())
    accuracy = sum(scored[k].prediction == target for k, target in test.items()) / len(test)
    positive = sum(test.values()) / len(test)
    assert accuracy >= least and accuracy >= max(positive, 1 - positive) + 0.1


def test_network_is_scaled_by_all_training_rows(spark, sf001):
    rows = fe.complete_records(load_source(spark, sf001, "heart_records")).withColumn("split", fe.validation_split())
    train, validation = (rows.where(F.col("split") == name) for name in ("train", "validation"))
    scaler = tr.fit_mlp(train, validation=validation, max_passes=1).stages[0]
    scaled = scaler.transform(train.unionByName(validation))
    for mean, deviation in fe.feature_statistics(scaled, [f"{c}_z" for c in FEATURES]).values():
        assert mean == pytest.approx(0, abs=1e-9) and deviation == pytest.approx(1)


def test_saved_model_scores_every_record_as_before(spark, sf001):
    rows = risk_models.model_roundtrip(spark, sf001).collect()
    assert len(rows) == fe.complete_records(load_source(spark, sf001, "heart_records")).count()
    assert all(r.probability_before == pytest.approx(r.probability_after, rel=1e-12) for r in rows)


def test_roundtrip_scores_identically(spark, sf001, scratch):
    rows = fe.complete_records(load_source(spark, sf001, "heart_records"))
    model = tr.fit_boosted_trees(rows, scale=True, trees=10)
    reg.save_model(model, f"{scratch}/model")
    before = {r.patient_id: r.probability for r in tr.score(model, rows).collect()}
    after = {r.patient_id: r.probability for r in tr.score(reg.load_model(f"{scratch}/model"), rows).collect()}
    assert before == after and all(0.0 <= p <= 1.0 for p in after.values())


def test_keep_current_writes_nothing(spark, sf001, scratch):
    registry_path = f"{scratch}/registry"
    history = spark.createDataFrame(
        [(1, "XGB", 1.0, 0.1, 1.0, 1.0, 1.0, "XGBoost", 100, 5, None, "models/v1")],
        reg.MODEL_REGISTRY,
    )
    reg.seed_registry(history, registry_path)
    acc, pub = risk_models.promote(spark, load_source(spark, sf001, "heart_records"), registry_path,
                                   f"{scratch}/models")
    assert pub.decision == "KEEP_CURRENT" and not pub.published and pub.version_id == 1
    assert reg.read_registry(spark, registry_path).count() == 1
    assert {r.model for r in acc} == {"MLP", "XGB"}


def test_publish_appends_after_saving(spark, sf001, scratch):
    registry_path = f"{scratch}/registry"
    reg.seed_registry(load_source(spark, sf001, "model_registry").limit(0), registry_path)
    metrics = spark.createDataFrame(
        [("XGB", 0.9, 0.3, 0.9, 0.9, 0.9, "XGBoost", 100, 5)],
        "model string, accuracy double, loss double, precision double, recall double, f1_score double, "
        "model_type string, n_estimators int, max_depth int",
    )
    rows = fe.complete_records(load_source(spark, sf001, "heart_records"))
    model = tr.fit_boosted_trees(rows, trees=5)
    pub = reg.publish_model(spark, "XGB", {"XGB": model}, metrics, registry_path, f"{scratch}/models")
    assert pub.published and pub.version_id == 1
    newest = reg.read_registry(spark, registry_path).first()
    assert newest.model_path == pub.model_path

    later = tr.fit_boosted_trees(rows, trees=2)
    assert reg.publish_model(spark, "XGB", {"XGB": later}, metrics, registry_path, f"{scratch}/models").version_id == 2
    production = reg.production_version(spark, registry_path, "elsewhere")
    assert production.version_id == 2
    assert reg.load_model(production.location).stages[-1].getNumTrees == 2


def test_forms_are_scored_with_the_stored_production_model(spark, sf001, scratch):
    records = fe.complete_records(load_source(spark, sf001, "heart_records"))
    # Labelled records presented as typed forms, a repeated one and an invalid one among them.
    forms = records.select(
        F.col("patient_id").alias("form_id"), F.localtimestamp().alias("submitted_at"),
        *(F.concat(F.lit(" "), F.col(c).cast("string")).alias(c) for c in FEATURES), F.lit("web").alias("channel"),
    )
    invalid = forms.limit(1).withColumns({"form_id": F.lit(-1).cast("long"), "age": F.lit("abc")})
    forms.unionByName(forms.limit(1)).unionByName(invalid).write.parquet(f"{scratch}/screening_forms.parquet")
    for name in ("heart_records", "model_registry"):
        load_source(spark, sf001, name).write.parquet(f"{scratch}/{name}.parquet")
    places = {"registry_path": f"{scratch}/registry", "model_root": f"{scratch}/models"}

    first = {r.form_id: r for r in risk_models.production_form_scoring(spark, scratch, **places).collect()}
    target = {r.patient_id: r.target for r in records.collect()}
    assert first.keys() == target.keys()
    for r in first.values():
        assert r.version_id == 7 and r.prediction == (r.probability > 0.5) and r.result == str(r.prediction)
        assert r.message.startswith("It is likely" if r.prediction else "It is unlikely")
    assert sum(r.prediction == target[k] for k, r in first.items()) / len(target) >= 0.78

    with no_fitting():
        again = {r.form_id: r for r in risk_models.production_form_scoring(spark, scratch, **places).collect()}
    assert again == first

    path = reg.save_model(tr.fit_boosted_trees(records, trees=2), f"{scratch}/promoted")
    promoted = reg.read_registry(spark, places["registry_path"]).where("version_id = 7").withColumns(
        {"version_id": F.lit(8).cast("long"), "model_path": F.lit(path)}
    )
    spark.createDataFrame(promoted.collect(), reg.MODEL_REGISTRY).write.mode("append").parquet(places["registry_path"])
    after = {r.form_id: r for r in risk_models.production_form_scoring(spark, scratch, **places).collect()}
    expected = {r.patient_id: r.probability for r in tr.score(reg.load_model(path), records).collect()}
    assert {k: r.probability for k, r in after.items()} == expected and {r.version_id for r in after.values()} == {8}


@contextmanager
def no_fitting():
    """Fails if a model is fitted meanwhile."""
    with pytest.MonkeyPatch.context() as patch:
        for name in ("fit_mlp", "fit_boosted_trees"):
            patch.setattr(tr, name, lambda *args, **kwargs: pytest.fail("a stored model was fitted again"))
        yield


def test_registry_after_promotion_keeps_history(spark, sf001):
    history = load_source(spark, sf001, "model_registry").collect()
    after = risk_models.model_registry_after_promotion(spark, sf001).collect()
    old_ids = {r.version_id for r in history}
    assert sorted(tuple(r) for r in history) == sorted(tuple(r) for r in after if r.version_id in old_ids)
    added = [r for r in after if r.version_id not in old_ids]
    decision = risk_models.train_and_promote(spark, sf001).first().decision
    if decision == "KEEP_CURRENT":
        assert added == []
    else:
        assert len(added) == 1 and added[0].version_id == max(old_ids) + 1 and added[0].model == decision
        assert reg.load_model(added[0].model_path) is not None


def test_the_network_is_scaled_by_all_training_rows(spark, sf001):
    records = fe.complete_records(load_source(spark, sf001, "heart_records")).where("patient_id % 6 = 0")
    train, validation = records.where("patient_id % 4 > 0"), records.where("patient_id % 4 = 0")
    inputs = []
    for model in (tr.fit_mlp(train, validation, max_passes=2), tr.fit_mlp(records, max_passes=2)):
        row = model.transform(records.orderBy("patient_id").limit(1)).first()
        inputs.append(list(row[tr.VECTOR].toArray()))
    assert inputs[0] == pytest.approx(inputs[1])
