"""Words of training documents that repeat passages of benchmark items.

A passage is any ten consecutive words of an item (or a shorter item whole), and
a document repeats it where the same words stand in the same order. Finding
them is a prefix-filtered set join. A passage is a set of five-word shingles and
all of them must occur in a document that repeats it, so one necessary shingle
is enough to find it: the one that is rarest among the documents. The steps:

1. count every shingle of the benchmark over all documents;
2. keep for each passage its rarest shingle, or drop the passage if one is
   missing everywhere;
3. find these shingles in the documents, with the words around them;
4. join them with the passages and compare the words: the shingle's place in
   the passage fixes where the passage would begin, and the text must be long
   enough around it.

Only places that hold a necessary shingle are shuffled, never the texts, and a
passage that many documents share costs its own occurrences. Words are compared
by 64-bit hashes.

Nulls: a null text or item has no words. Rows with equal ids are judged each by
its own text; items with equal text count separately.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.hash_filter import HashFilter
from shopsight.llm.selection import identified, without
from shopsight.llm.stored import stored
from shopsight.llm.texts import FOLDED_ALPHANUMERIC_WORDS, Words, sequence_hashes, text_blocks, words_of

WINDOW_WORDS = 10
SHINGLE_WORDS = 5


def _shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    return sequence_hashes(hashes, length) + np.uint64(length)


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {"item_id": [], "words": [], "shingles": []}
        ids = batch["item_id"].to_pylist()
        for block in text_blocks(batch["text"]):
            words = words_of(block, FOLDED_ALPHANUMERIC_WORDS)
            for row in range(block.rows):
                item = words.hashes[words.row_words[row] : words.row_words[row + 1]]
                length = min(len(item), WINDOW_WORDS)
                if not length:
                    continue
                size = min(length, SHINGLE_WORDS)
                shingles = _shingles(item, size).view(np.int64)
                for start in range(len(item) - length + 1):
                    out["item_id"].append(ids[block.first + row])
                    out["words"].append(item[start : start + length].view(np.int64))
                    out["shingles"].append(shingles[start : start + length - size + 1])
        kinds = [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(out.values(), kinds, strict=True)], list(out))


def _found_shingles(words: Words, sizes: list[int], wanted: HashFilter) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, first words and rows of the shingles that may be wanted."""
    hashes, firsts, rows = [], [], []
    for size in sizes:
        found = _shingles(words.hashes, size)
        at = np.flatnonzero(wanted.may_contain(found))
        row = np.searchsorted(words.row_words, at, side="right") - 1
        inside = at + size <= words.row_words[row + 1]
        hashes.append(found[at[inside]])
        firsts.append(at[inside])
        rows.append(row[inside])
    return np.concatenate(hashes), np.concatenate(firsts), np.concatenate(rows)


def _shingle_counts(docs: DataFrame, sizes: list[int], wanted: HashFilter) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                _found_shingles(words_of(block, FOLDED_ALPHANUMERIC_WORDS), sizes, wanted)[0]
                for block in text_blocks(batch["text"])
            ]
            if found:
                shingles, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(counts)], ["shingle", "n"])

    return docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def _places(docs: DataFrame, sizes: list[int], wanted: HashFilter) -> DataFrame:
    """Each document's number of words and its wanted shingles with the words around them."""
    around = WINDOW_WORDS - 1
    place = pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("around", pa.list_(pa.int64()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places = [], [None] * len(batch)
            for block in text_blocks(batch["text"]):
                words = words_of(block, FOLDED_ALPHANUMERIC_WORDS)
                counts.append(words.counts)
                for shingle, first, row in zip(*_found_shingles(words, sizes, wanted), strict=True):
                    begin, end = words.row_words[row], words.row_words[row + 1]
                    # Word ``at - around`` of the row comes first; places outside the row hold 0.
                    near = np.zeros(2 * around + 1, np.uint64)
                    low, high = max(begin, first - around), min(end, first + around + 1)
                    near[low - first + around : high - first + around] = words.hashes[low:high]
                    found = places[block.first + row] = places[block.first + row] or []
                    found.append({"shingle": shingle.view(np.int64), "at": first - begin, "around": near.view(np.int64)})
            if counts:
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["text_key"], pa.array(np.concatenate(counts)), pa.array(places, pa.list_(place))],
                    ["doc_id", "text_key", "n_words", "places"],
                )

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        find,
        "doc_id long, text_key long, n_words long, places array<struct<shingle: long, at: long, around: array<long>>>",
    )


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of every document repeats the benchmark, and which items.

    Returns for each row of ``docs``: ``doc_id``, ``text_key`` (hash of the
    text), ``n_words``, ``n_hit`` (words inside a repeated passage) and
    ``item_ids`` (the items, sorted as strings, none twice).
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    windows = stored(
        benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).mapInArrow(
            _item_windows, "item_id string, words array<long>, shingles array<long>"
        )
    )
    shingles = windows.select(F.explode("shingles").alias("shingle"))
    sizes = [
        r.size
        for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("size")).distinct().collect()
    ] or [SHINGLE_WORDS]

    counts = _shingle_counts(docs, sizes, HashFilter(shingles, "shingle"))
    rarest = stored(
        windows.groupBy("words")
        .agg(F.first("shingles").alias("shingles"))
        .select("words", F.size("shingles").alias("needed"), F.posexplode("shingles").alias("place", "shingle"))
        .join(counts, "shingle")
        .groupBy("words", "needed")
        .agg(F.min(F.struct("n", "shingle", "place")).alias("rarest"), F.count("*").alias("present"))
        .where(F.col("present") == F.col("needed"))
        .select("words", "rarest.shingle", "rarest.place")
    )

    # Nulls match nothing in a join. Rows with equal texts have equal results, so any one id serves those without.
    found = stored(_places(docs, sizes, HashFilter(rarest, "shingle"))).withColumn("row", F.coalesce("doc_id", F.lit(0)))
    around = WINDOW_WORDS - 1
    start = F.col("at") - F.col("place")
    hits = (
        found.where(F.col("places").isNotNull())
        .select("row", "text_key", "n_words", F.explode("places").alias("found"))
        .select("row", "text_key", "n_words", "found.*")
        .join(rarest, "shingle")
        .where((start >= 0) & (start + F.size("words") <= F.col("n_words")))
        .where(F.slice("around", F.lit(around + 1) - F.col("place"), F.size("words")) == F.col("words"))
        .select("row", "text_key", "words", start.alias("start"), F.size("words").alias("length"))
    )
    hits = stored(hits.distinct())
    covered = (
        hits.select("row", "text_key", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("word"))
        .distinct()
        .groupBy("row", "text_key")
        .agg(F.count("*").alias("n_hit"))
    )
    items = (
        hits.select("row", "text_key", "words")
        .distinct()
        .join(windows.select("words", "item_id").distinct(), "words")
        .groupBy("row", "text_key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return (
        found.select("doc_id", "row", "text_key", "n_words")
        .join(covered.join(items, ["row", "text_key"]), ["row", "text_key"], "left")
        .select(
            "doc_id",
            "text_key",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no passage of the benchmark occurs, unchanged."""
    return without(docs, benchmark_overlap(identified(docs), benchmark).where(F.col("n_hit") > 0))


def benchmark_leaks(spark, data_dir: str) -> DataFrame:
    """Repeated benchmark passages in every row of ``documents``, items given as one digest."""
    overlap = benchmark_overlap(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
