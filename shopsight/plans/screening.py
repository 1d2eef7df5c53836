"""Record checks as queries of (spark, data_dir): screening forms, labelled
records and JSON scoring batches. SQL constants at the end state the same
results over views named like the sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions import records as rx
from shopsight.operators import records as ops
from shopsight.session import run_folder
from shopsight.sources.publish import publish_table
from shopsight.sources.readers import load_source
from shopsight.sources.schemas import FEATURES


def parse_screening_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_forms(load_source(spark, data_dir, "screening_forms"))


def screening_form_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage every distinct form and publish the result; the invalid forms are
    published again, as a quarantine table, from the written result, so the
    forms are parsed once."""
    folder = run_folder(spark, "screening")
    triaged = ops.triage_forms(load_source(spark, data_dir, "screening_forms"))
    result = spark.read.parquet(publish_table(triaged, f"{folder}/triaged"))
    publish_table(ops.invalid_forms(result), f"{folder}/quarantine")
    return result


def screening_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invalid forms the triage sets aside, with the fields that failed."""
    return ops.invalid_forms(ops.triage_forms(load_source(spark, data_dir, "screening_forms")))


def check_feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    records = load_source(spark, data_dir, "heart_records")
    return records.select("patient_id", rx.range_violations().alias("range_violations"))


def rule_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    records = load_source(spark, data_dir, "heart_records")
    risk = rx.rule_risk()
    return records.select("patient_id", risk.alias("risk"), rx.verdict_text(risk).alias("result"))


def _parsed_batches(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """The parsed scoring batches as written to ``folder``, so each payload is parsed once."""
    parsed = ops.parse_batches(load_source(spark, data_dir, "scoring_batches"))
    return spark.read.parquet(publish_table(parsed, f"{folder}/parsed_records"))


def expand_scoring_batches(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Typed records of every valid batch; unparsable batches go to ``quarantine`` in ``out_root``."""
    folder = out_root or run_folder(spark, "batches")
    parsed = _parsed_batches(spark, data_dir, folder)
    publish_table(ops.unparsable_batches(parsed), f"{folder}/quarantine")
    return ops.expand_batches(parsed)


def scoring_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batches and records that batch scoring cannot score, with the reason:
    payloads that are not a JSON array, and records missing a usable feature."""
    return ops.scoring_quarantine(_parsed_batches(spark, data_dir, run_folder(spark, "batches")))


# --- the same results in SQL ---------------------------------------------------------

_BLANKS = "' ' || chr(9)"


def _parse_form_field(name: str) -> str:
    text = f"trim({name}, {_BLANKS})"
    if name == "oldpeak":
        return (
            f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
            f"AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"
        )
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"


def _named_list(conditions: list[tuple[str, str]]) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in conditions)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


_PARSED_FORMS = f"""
SELECT form_id, submitted_at, {', '.join(f'{_parse_form_field(n)} AS {n}' for n in FEATURES)}
FROM (SELECT DISTINCT * FROM screening_forms) f
"""

_INVALID = _named_list([(n, f"{n} IS NULL") for n in FEATURES])

PARSE_SCREENING_FORMS_SQL = f"""
SELECT form_id, len({_INVALID}) = 0 AS is_valid, {_INVALID} AS invalid_fields,
       {', '.join(FEATURES)}
FROM ({_PARSED_FORMS}) p
"""

_RANGES = _named_list(
    [(n, f"NOT ({n} BETWEEN {lo} AND {hi})") for n, (lo, hi) in rx.FEATURE_RANGES.items()]
)
_RISK = "coalesce((age > 60 AND chol > 240) OR (cp = 3 AND thalach < 120), false)"

CHECK_FEATURE_RANGES_SQL = f"SELECT patient_id, {_RANGES} AS range_violations FROM heart_records"

RULE_RISK_FLAGS_SQL = f"""
SELECT patient_id, {_RISK} AS risk, CASE WHEN {_RISK} THEN 'True' ELSE 'False' END AS result
FROM heart_records
"""

SCREENING_FORM_TRIAGE_SQL = f"""
SELECT form_id, submitted_at, is_valid, invalid_fields,
       CASE WHEN is_valid THEN {_RANGES} ELSE []::VARCHAR[] END AS range_violations,
       CASE WHEN is_valid THEN {_RISK} END AS risk,
       CASE WHEN is_valid THEN CASE WHEN {_RISK} THEN 'True' ELSE 'False' END END AS result
FROM (SELECT p.*, len({_INVALID}) = 0 AS is_valid, {_INVALID} AS invalid_fields
      FROM ({_PARSED_FORMS}) p) v
"""


def _json_feature(name: str) -> str:
    kind = f"json_type(e, '$.{name}')"
    text = f"json_extract_string(e, '$.{name}')"
    if name == "oldpeak":
        return (
            f"CASE WHEN {kind} IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST({text} AS DOUBLE) "
            f"WHEN {kind} = 'VARCHAR' AND regexp_full_match({text}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
            f"AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"
        )
    return (
        f"CASE WHEN {kind} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({text} AS INTEGER) "
        f"WHEN {kind} = 'DOUBLE' AND TRY_CAST({text} AS DOUBLE) = floor(TRY_CAST({text} AS DOUBLE)) "
        f"THEN TRY_CAST(TRY_CAST({text} AS DOUBLE) AS INTEGER) "
        f"WHEN {kind} = 'VARCHAR' AND regexp_full_match({text}, '[+-]?[0-9]+') "
        f"THEN TRY_CAST({text} AS INTEGER) END"
    )


EXPAND_SCORING_BATCHES_SQL = f"""
WITH b AS (
  SELECT DISTINCT batch_id, payload FROM scoring_batches
  WHERE json_valid(payload) AND json_type(payload) = 'ARRAY'
), el AS (
  SELECT batch_id, i, json_extract(payload, '$[' || i || ']') AS e
  FROM (SELECT batch_id, payload, unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS i FROM b) x
)
SELECT batch_id, CAST(i AS INTEGER) AS record_index,
       {', '.join(f'{_json_feature(n)} AS {n}' for n in FEATURES)}
FROM el WHERE json_type(e) = 'OBJECT'
"""

SCREENING_QUARANTINE_SQL = f"""
SELECT form_id, submitted_at, invalid_fields FROM ({SCREENING_FORM_TRIAGE_SQL}) t WHERE NOT is_valid
"""

_MISSING = _named_list([(n, f"{n} IS NULL") for n in FEATURES])

SCORING_QUARANTINE_SQL = f"""
SELECT batch_id, CAST(NULL AS INTEGER) AS record_index, 'payload is not a valid JSON array' AS reason,
       CAST(NULL AS VARCHAR[]) AS missing_fields
FROM (SELECT DISTINCT batch_id, payload FROM scoring_batches) b
WHERE NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' END, false)
UNION ALL
SELECT batch_id, record_index, 'missing or malformed features', {_MISSING}
FROM ({EXPAND_SCORING_BATCHES_SQL}) r
WHERE len({_MISSING}) > 0
"""
