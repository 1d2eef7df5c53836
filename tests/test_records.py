"""Boundary cases of form parsing, range flags, the rule verdict, probability
verdicts and JSON batch expansion. All inputs are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from shopsight.functions import records as rx
from shopsight.operators import records as ops
from shopsight.sources import schemas
from shopsight.sources.schemas import FEATURES

VALID = {"age": "63", "sex": "1", "cp": "0", "trestbps": "145", "chol": "233", "fbs": "1", "restecg": "2",
         "thalach": "150", "exang": "0", "oldpeak": "2.3", "slope": "2", "ca": "0", "thal": "2"}
WHEN = dt.datetime(2021, 1, 1, 12, 0, 0)


def form(form_id: int, **changes):
    values = {**VALID, **changes}
    return (form_id, WHEN, *[values[n] for n in FEATURES], "web")


def parse(spark, rows):
    df = spark.createDataFrame(rows, schemas.SCREENING_FORMS)
    return {r.form_id: r for r in ops.parse_forms(df).collect()}


def test_valid_form_and_padding(spark):
    got = parse(spark, [form(1), form(2, age=" 63 ", thal="2\t"), form(3, age="+5")])
    assert got[1].is_valid and got[1].invalid_fields == [] and got[1].oldpeak == 2.3
    assert got[2].is_valid and got[2].age == 63 and got[2].thal == 2
    assert got[3].is_valid and got[3].age == 5


@pytest.mark.parametrize(
    "field,value",
    [("age", "63.0"), ("age", ""), ("age", None), ("age", "1e2"), ("age", "12_0"), ("age", "6 3"),
     ("age", "６３"), ("age", "٦٣"), ("age", "99999999999"), ("oldpeak", "2,3"), ("oldpeak", "NaN"),
     ("oldpeak", "inf"), ("oldpeak", "1e2"), ("oldpeak", "."), ("chol", "abc")],
)
def test_malformed_field_is_named(spark, field, value):
    got = parse(spark, [form(1, **{field: value})])[1]
    assert not got.is_valid and got.invalid_fields == [field] and getattr(got, field) is None


def test_invalid_fields_in_feature_order(spark):
    got = parse(spark, [form(1, thal="x", age=None, oldpeak="")])[1]
    assert got.invalid_fields == ["age", "oldpeak", "thal"]


def test_long_digit_string_is_out_of_range(spark):
    got = parse(spark, [form(1, oldpeak="1" * 400, chol="2" * 3000)])[1]
    assert got.invalid_fields == ["chol", "oldpeak"]


def test_repeated_forms_count_once(spark):
    got = ops.triage_forms(spark.createDataFrame([form(7), form(7), form(8, cp="3", thalach="119")],
                                                 schemas.SCREENING_FORMS)).collect()
    assert sorted(r.form_id for r in got) == [7, 8]
    assert {r.form_id: r.result for r in got} == {7: "False", 8: "True"}


def test_triage_of_invalid_form_has_no_verdict(spark):
    (row,) = ops.triage_forms(spark.createDataFrame([form(1, age="abc", chol="900")],
                                                    schemas.SCREENING_FORMS)).collect()
    assert (row.is_valid, row.risk, row.result, row.range_violations) == (False, None, None, [])


def test_range_violations_flag_without_rejecting(spark):
    (row,) = ops.triage_forms(spark.createDataFrame([form(1, chol="900", thal="0", age="101")],
                                                    schemas.SCREENING_FORMS)).collect()
    assert row.is_valid and row.range_violations == ["age", "chol"]


@pytest.mark.parametrize(
    "values,expected",
    [((61, 241, 0, 150), True), ((60, 241, 0, 150), False), ((61, 240, 0, 150), False),
     ((40, 200, 3, 119), True), ((40, 200, 3, 120), False), ((40, 200, 2, 119), False),
     ((None, 300, 3, 100), True), ((None, 300, 0, 100), False)],
)
def test_rule_risk_boundaries(spark, values, expected):
    df = spark.createDataFrame([values], "age int, chol int, cp int, thalach int")
    assert df.select(rx.rule_risk().alias("r")).first().r is expected


@pytest.mark.parametrize("p,expected", [(0.5, False), (0.5001, True), (float("nan"), False), (None, None)])
def test_probability_verdict(spark, p, expected):
    df = spark.createDataFrame([(p,)], "p double")
    row = df.select(rx.probability_verdict(df.p).alias("v"), rx.verdict_text(rx.probability_verdict(df.p)).alias("t")).first()
    assert row.v is expected
    assert row.t == (None if expected is None else str(expected))


def _batch(batch_id, payload):
    return (batch_id, WHEN, "clinic", payload)


def test_batches_bind_by_name_and_quarantine(spark):
    record = {n: int(v) if n != "oldpeak" else float(v) for n, v in VALID.items()}
    shuffled = dict(reversed(list(record.items())))
    odd = {**record, "age": "70", "ca": "2.0", "thal": None, "note": "follow-up", "chol": 233.5}
    odd.pop("sex")
    rows = [
        _batch(1, json.dumps([record, shuffled])),
        _batch(1, json.dumps([record, shuffled])),
        _batch(2, json.dumps([odd])),
        _batch(3, "[]"),
        _batch(4, json.dumps([record])[:-5]),
        _batch(5, json.dumps(record)),
    ]
    parsed = ops.parse_batches(spark.createDataFrame(rows, schemas.SCORING_BATCHES))
    got = {(r.batch_id, r.record_index): r for r in ops.expand_batches(parsed).collect()}
    assert sorted(got) == [(1, 0), (1, 1), (2, 0)]
    assert got[(1, 0)].asDict() == got[(1, 1)].asDict() | {"record_index": 0}
    assert got[(1, 1)].age == 63 and got[(1, 1)].oldpeak == 2.3
    odd_row = got[(2, 0)]
    assert (odd_row.age, odd_row.sex, odd_row.ca, odd_row.thal, odd_row.chol) == (70, None, None, None, None)
    assert sorted(r.batch_id for r in ops.unparsable_batches(parsed).collect()) == [4, 5]


def test_scoring_quarantine_names_batches_and_fields(spark):
    record = {n: int(v) if n != "oldpeak" else float(v) for n, v in VALID.items()}
    partial = {**record, "ca": "2.0", "thal": None}
    partial.pop("sex")
    rows = [
        _batch(1, json.dumps([record, partial])),
        _batch(1, json.dumps([record, partial])),
        _batch(2, json.dumps([record])[:-5]),
        _batch(3, "null"),
        _batch(4, "[]"),
    ]
    parsed = ops.parse_batches(spark.createDataFrame(rows, schemas.SCORING_BATCHES))
    got = sorted(ops.scoring_quarantine(parsed).collect(), key=lambda r: (r.batch_id, r.record_index or 0))
    assert [(r.batch_id, r.record_index) for r in got] == [(1, 1), (2, None), (3, None)]
    assert got[0].missing_fields == ["sex", "ca", "thal"]
    assert got[1].missing_fields is None and got[1].reason == got[2].reason


def test_batches_with_more_than_one_array_or_a_repeated_key(spark):
    record = {n: 1 for n in FEATURES}
    text = json.dumps(record)
    rows = [
        _batch(1, f"[{text}][{text}]"),
        _batch(2, f"[{text}],[{text}]"),
        _batch(3, f"[{text}] and more"),
        _batch(4, f'[{text}, {text[:-1]}, "age": 2}}]'),
        _batch(5, f"[{text.replace('"age": 1', '"age": 6e1')}]"),
        _batch(6, f"[{text.replace('"age": 1', '"age": 6.5')}]"),
    ]
    parsed = ops.parse_batches(spark.createDataFrame(rows, schemas.SCORING_BATCHES))
    assert sorted(r.batch_id for r in ops.unparsable_batches(parsed).collect()) == [1, 2, 3]
    ages = {(r.batch_id, r.record_index): r.age for r in ops.expand_batches(parsed).collect()}
    assert ages == {(4, 0): 1, (4, 1): None, (5, 0): 60, (6, 0): None}


def test_batches_are_grouped_by_hash_and_numbers_count_by_their_value(spark):
    payload = '[{"age": 63, "oldpeak": 1.0}, {"age": 63.0}, {"age": "63"}, {"age": "63.0"}, {"age": 6.3e1}]'
    batches = spark.createDataFrame([(1, None, "s", payload)] * 2, "batch_id long, received_at timestamp_ntz, source string, payload string")
    parsed = ops.parse_batches(batches)
    assert [r.age for r in parsed.orderBy("record_index").collect()] == [63, 63, 63, None, 63]
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
