"""Training shards that all hold the corpus's mixture of sources.

Proportional stratified interleaving: the rows of each source are shuffled by a
seeded hash and ranked, and all rows are then ordered by their rank as a
fraction of their source's size. Any stretch of that order holds every source in
proportion, so it is cut into shards of equal row counts.

Ranks over a whole source and over all rows are made of a count of the rows in
lower buckets and a rank inside the bucket. Buckets hold about
``BUCKET_ROWS`` rows at every size of the input, so no source is sorted in one
task. Only ids, sizes and checksums are shuffled, never the texts.

A null text has size 1 and checksum 0; a null source is a source of its own.
Documents with equal texts are placed independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.llm.stored import stored

SHARDS = 8
SEED = 20240229
BUCKET_ROWS = 20_000


def _ranked(rows: DataFrame, group: list[str], bucket: Column, order: list[str], name: str) -> DataFrame:
    """``name``: each row's rank from 0 within ``group``, ordered by ``bucket`` and then by ``order``."""
    rows = rows.withColumn("_bucket", bucket)
    counts = rows.groupBy(*group, "_bucket").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(counts.select(*group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    inside = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order)) - 1
    return (
        rows.withColumn("_inside", inside)
        .join(starts, [*group, "_bucket"])
        .withColumn(name, F.col("_start") + F.col("_inside"))
        .drop("_bucket", "_start", "_inside")
    )


def mixed_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``shard`` and ``slot`` (place in the shard, from 0) of every row, with its size and text checksum.

    Shards differ by at most one row.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    rows = stored(rows.withColumn("shuffled", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_crc32"), 33)))
    sizes = stored(rows.groupBy("source").agg(F.count("*").alias("source_rows")))
    total = sizes.agg(F.sum("source_rows")).first()[0] or 0
    buckets = 1 + total // BUCKET_ROWS

    by_hash = F.shiftright(F.col("shuffled") * buckets, 31)
    ranked = _ranked(rows, ["source"], by_hash, ["shuffled", "doc_id", "text_crc32"], "rank")
    spread = stored(ranked.join(sizes, "source").withColumn("fraction", (F.col("rank") + 0.5) / F.col("source_rows")))
    by_fraction = F.floor(F.col("fraction") * buckets)
    ordered = _ranked(spread.withColumn("all", F.lit(0)), ["all"], by_fraction, ["fraction", "source"], "place")

    shard = F.expr(f"place * {shards}L div {max(total, 1)}L")
    first = F.expr(f"(shard * {max(total, 1)}L + {shards - 1}L) div {shards}L")
    return (
        ordered.withColumn("shard", shard)
        .withColumn("slot", F.col("place") - first)
        .select("doc_id", "size", "text_crc32", F.col("shard").cast("int"), "slot")
    )


def document_shards(spark, data_dir: str) -> DataFrame:
    """The shard of every row of ``documents``; ``law`` says what the shards have in common."""
    return mixed_shards(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
