"""Record-level checks: parsing typed-in screening forms, triaging them, and
expanding JSON scoring batches into typed rows.

Re-delivered forms and batches are identical rows sharing their id, so they
are collapsed with ``dropDuplicates`` on the id: Spark keeps one row per id in
each map task before the shuffle, so even an id delivered very many times
moves one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.functions import records as rx
from shopsight.sources.schemas import FEATURES, FRACTIONAL_FEATURES

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


# --- screening forms ------------------------------------------------------------

def parse_forms(forms: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct form: parsed features, ``is_valid`` and ``invalid_fields``.

    A field is stripped of surrounding spaces and tabs, then must be a plain
    number (integers within 32 bits; ``oldpeak`` a finite plain decimal).
    NULL, empty and malformed fields are invalid and parse to NULL.
    """
    typed = forms.select(
        "form_id",
        *keep,
        *[rx.parse_feature_text(name, rx.strip_blanks(F.col(name))).alias(name) for name in FEATURES],
    )
    # Copies go once the values are numbers, which Spark groups by hash; texts it would sort.
    parsed = typed.dropDuplicates(["form_id"])
    invalid = rx.named_list((name, F.col(name).isNull()) for name in FEATURES)
    return parsed.select(
        "form_id",
        *keep,
        (F.size(invalid) == 0).alias("is_valid"),
        invalid.alias("invalid_fields"),
        *FEATURES,
    )


def triage_forms(forms: DataFrame) -> DataFrame:
    """Validate forms, flag out-of-range values of valid ones and give the rule verdict.

    Invalid forms keep their named fields and get no verdict; range
    violations never change validity or risk.
    """
    parsed = parse_forms(forms, keep=("submitted_at",))
    valid = F.col("is_valid")
    risk = F.when(valid, rx.rule_risk())
    return parsed.select(
        "form_id",
        "submitted_at",
        "is_valid",
        "invalid_fields",
        F.when(valid, rx.range_violations()).otherwise(F.array().cast("array<string>")).alias(
            "range_violations"
        ),
        risk.alias("risk"),
        rx.verdict_text(risk).alias("result"),
    )


def invalid_forms(triaged: DataFrame) -> DataFrame:
    """The quarantine view of triaged forms: invalid ones with the fields named."""
    return triaged.where(~F.col("is_valid")).select("form_id", "submitted_at", "invalid_fields")


# --- JSON scoring batches -----------------------------------------------------------

def _variant_field(element: Column, name: str) -> Column:
    return F.try_variant_get(element, f"$.{name}", "variant")


def _feature_from_variant(name: str, value: Column) -> Column:
    """Bind one JSON value to a feature.

    JSON numbers give their value, however they are written: ``63.0`` is 63, but
    an integer feature with a fraction is NULL. A JSON string counts when it is a
    plain number of the feature's kind. Anything else is NULL.
    """
    kind = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    numeric = kind.isin(*INTEGER_KINDS) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    number = F.try_variant_get(value, "$", "double")
    if name in FRACTIONAL_FEATURES:
        return (
            F.when(numeric & (F.abs(number) < F.lit(float("inf"))), number)
            .when(kind == "STRING", rx.parse_decimal_text(text))
        )
    return (
        F.when(kind.isin(*INTEGER_KINDS), F.try_variant_get(value, "$", "int"))
        .when(numeric & (number == F.floor(number)), number.try_cast("int"))
        .when(kind == "STRING", rx.parse_integer_text(text))
    )


def parse_batches(batches: DataFrame) -> DataFrame:
    """The rows of ``parse_payloads`` for every distinct batch."""
    # Copies go once the payload is numbers, which Spark groups by hash; payloads it would sort.
    return parse_payloads(batches).dropDuplicates(["batch_id", "source", "record_index"])


def parse_payloads(batches: DataFrame) -> DataFrame:
    """One typed row per JSON object of every batch, and one row with
    ``parsable`` false for a batch whose payload is not a valid JSON array.

    The payload is read inside an outer array that must end up with one
    element, so anything before or after it makes it invalid. It is split into JSON
    texts that are parsed one by one; their number and size are not limited.
    ``record_index`` is the 0-based position in the array. Missing keys and
    JSON null give NULL; extra keys are ignored; an empty array gives no rows.
    An object that repeats a key has no defined values: all its fields are NULL.
    """
    outer = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), "array<array<string>>")
    batch = ["batch_id", "received_at", "source"]
    split = batches.select(*batch, F.when(F.size(outer) == 1, F.get(outer, F.lit(0))).alias("elements"))
    elements = split.select(
        *batch,
        F.col("elements").isNotNull().alias("parsable"),
        F.posexplode_outer("elements").alias("record_index", "element"),
    )
    kept = elements.where(~F.col("parsable") | F.col("element").startswith("{"))
    return kept.withColumn("element", F.try_parse_json("element")).select(
        *batch,
        "parsable",
        F.col("record_index").cast("int").alias("record_index"),
        *[_feature_from_variant(name, _variant_field(F.col("element"), name)).alias(name)
          for name in FEATURES],
    )


def unparsable_batches(parsed: DataFrame) -> DataFrame:
    """Quarantine: batches whose payload is not a valid JSON array."""
    return parsed.where(~F.col("parsable")).select(
        "batch_id", "received_at", "source", F.lit("payload is not a valid JSON array").alias("reason")
    )


def expand_batches(parsed: DataFrame) -> DataFrame:
    """The records of the valid batches."""
    return parsed.where("parsable").select("batch_id", "record_index", *FEATURES)


def unscorable_records(records: DataFrame) -> DataFrame:
    """Quarantine: records missing a usable value, with the fields named."""
    missing = rx.named_list((name, F.col(name).isNull()) for name in FEATURES)
    return records.select(
        "batch_id", "record_index", missing.alias("missing_fields")
    ).where(F.size("missing_fields") > 0).withColumn(
        "reason", F.lit("missing or malformed features")
    )


def scoring_quarantine(parsed: DataFrame) -> DataFrame:
    """Everything batch scoring sets aside, one row per unparsable batch or
    unscorable record: ``record_index`` and ``missing_fields`` are NULL for a
    whole batch."""
    batches = unparsable_batches(parsed).select(
        "batch_id",
        F.lit(None).cast("int").alias("record_index"),
        "reason",
        F.lit(None).cast("array<string>").alias("missing_fields"),
    )
    records = unscorable_records(expand_batches(parsed)).select(
        "batch_id", "record_index", "reason", "missing_fields"
    )
    return batches.unionByName(records)


def scorable_records(records: DataFrame) -> DataFrame:
    complete = None
    for name in FEATURES:
        cond = F.col(name).isNotNull()
        complete = cond if complete is None else complete & cond
    return records.where(complete)
