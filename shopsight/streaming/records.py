"""Screening forms and scoring batches handled continuously as they arrive.

A re-delivered form or batch is an identical row with the same id; the
streams drop it with a streaming ``dropDuplicates`` on the id and no
watermark, so an id is remembered for the life of the job (in the state
store and checkpoint) and a copy arriving at any later time adds nothing.
Nothing is dropped as late. Every micro-batch writes its outputs per batch id
(``streaming.state``), so a restart resumes from the checkpoint and a
replayed batch never adds rows twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsight.models import training as tr
from shopsight.operators import records as rops
from shopsight.sources.schemas import SCORING_BATCHES, SCREENING_FORMS
from shopsight.streaming.state import (
    BYTES_PER_TRIGGER,
    read_batches,
    read_stream,
    write_batch,
)

TRIAGE_SCHEMA = (
    "form_id bigint, submitted_at timestamp_ntz, is_valid boolean, invalid_fields array<string>, "
    "range_violations array<string>, risk boolean, result string"
)
SCORED_SCHEMA = "batch_id bigint, record_index int, probability double, prediction boolean"


def _start(df: DataFrame, handler, root: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def screening_triage_stream(
    spark: SparkSession, forms_path: str, root: str, bytes_per_trigger: int = BYTES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Triage forms as they arrive; results and quarantined forms live under ``root``."""
    forms = read_stream(spark, forms_path, SCREENING_FORMS, bytes_per_trigger)
    triaged = rops.triage_forms(forms)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(rows, f"{root}/triaged", batch_id)
            write_batch(rops.invalid_forms(rows), f"{root}/quarantine", batch_id)
        finally:
            rows.unpersist()

    return _start(triaged, handle, root, available_now)


def read_screening_triage(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/triaged", TRIAGE_SCHEMA)


def batch_scoring_stream(
    spark: SparkSession, batches_path: str, model: PipelineModel, root: str,
    bytes_per_trigger: int = BYTES_PER_TRIGGER, available_now: bool = True,
) -> StreamingQuery:
    """Score JSON batches as they arrive with one fixed model for the whole run.

    Unparsable payloads and unscorable records are quarantined per batch.
    """
    batches = read_stream(spark, batches_path, SCORING_BATCHES, bytes_per_trigger)
    parsed = rops.parse_payloads(batches.dropDuplicates(["batch_id"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            records = rops.expand_batches(rows)
            write_batch(rops.unparsable_batches(rows), f"{root}/unparsable_batches", batch_id)
            write_batch(rops.unscorable_records(records), f"{root}/unscorable_records", batch_id)
            scored = tr.score(model, rops.scorable_records(records), keep=("batch_id", "record_index"))
            write_batch(
                scored.select("batch_id", "record_index", "probability",
                              (F.col("probability") > 0.5).alias("prediction")),
                f"{root}/scored", batch_id,
            )
        finally:
            rows.unpersist()

    return _start(parsed, handle, root, available_now)


def read_batch_scores(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/scored", SCORED_SCHEMA)
