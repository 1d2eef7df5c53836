"""License notices in texts, found by MinHash and confirmed by their shingles.

A notice is a template such as "Released under the MIT License." A text has it
where a window holds at least ``LEAST_CONTAINED`` of the template's three-word
shingles. The steps are all DataFrame expressions:

1. Every text becomes an array of shingle hashes. Only shingles that some
   template has are kept, with their positions; no other one can count.
2. Overlapping windows, twice as long as the longest template and one such
   length apart, hold every possible notice whole.
3. Each window and template gets one MinHash for each of ``BANDS`` bands. A
   notice makes up at least the share s = ``LEAST_CONTAINED`` / templates in a
   window of the window's kept shingles, so it misses all bands with
   probability (1 - s) ** BANDS: 4e-27 where it stands alone, 5e-4 beside three
   others of its length.
4. Windows that meet a template in a band are compared with it exactly.

The templates are a short list of constants, which bounds what is broadcast. A
null or empty text has no license. Rows with equal ids are judged each by its
own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.stored import stored

LEAST_CONTAINED = 0.85
BANDS = 32
SHINGLE_WORDS = 3

#: Usual short notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}


def _with_shingles(rows: DataFrame, text: Column) -> DataFrame:
    """``shingles``: hashes of the three-word shingles of a text, in order.

    Words are ASCII letters and digits in lower case. The words are a column of
    their own, so that a text is split once and not again for each shingle.
    """
    words = F.col("words")
    every = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    count = F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(0))
    return (
        rows.withColumn("words", F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != ""))
        .withColumn("shingles", F.slice(every, F.lit(1), count))
        .drop("words")
    )


def _templates(spark: SparkSession, notices: dict[str, str]) -> DataFrame:
    rows = spark.createDataFrame(list(notices.items()), "license string, notice string")
    return _with_shingles(rows, F.col("notice")).select("license", F.array_distinct("shingles").alias("shingles"))


def _smallest(shingle: str) -> list[Column]:
    return [F.min(F.xxhash64(F.lit(band), shingle)).alias(f"band_{band}") for band in range(BANDS)]


def _by_band(rows: DataFrame, keys: list[str]) -> DataFrame:
    bands = F.array(*(F.struct(F.lit(b).alias("band"), F.col(f"band_{b}").alias("value")) for b in range(BANDS)))
    return rows.select(*keys, F.explode(bands).alias("found")).select(*keys, "found.band", "found.value")


def license_notices(docs: DataFrame, notices: dict[str, str] = NOTICES) -> DataFrame:
    """``doc_id``, ``text_key`` and ``licenses`` (sorted identifiers, none twice) of every row."""
    templates = _templates(docs.sparkSession, notices).collect()
    longest = max(len(t.shingles) for t in templates)
    known = sorted({s for t in templates for s in t.shingles})
    template_rows = docs.sparkSession.createDataFrame(
        [(t.license, s, len(t.shingles)) for t in templates for s in t.shingles], "license string, shingle long, template_size int"
    )

    text = F.col("text").cast("string")
    placed = F.transform(F.col("shingles"), lambda s, i: F.struct(s.alias("shingle"), i.alias("at")))
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    kept = stored(
        _with_shingles(texts, F.col("text")).select(
            "doc_id", "text_key", F.filter(placed, lambda p: p["shingle"].isin(known)).alias("found")
        )
    )
    # Nulls match nothing in a join. Rows with equal texts have equal results, so any one id serves those without.
    kept = kept.withColumn("row", F.coalesce("doc_id", F.lit(0)))
    window = ["row", "text_key", "window"]
    number = F.floor(F.col("at") / longest)
    windows = stored(
        kept.select("row", "text_key", F.explode("found").alias("found"))
        .select("row", "text_key", "found.*")
        .withColumn("window", F.explode(F.array(number - 1, number)))
        .select(*window, "shingle")
        .distinct()
    )
    drawn = _by_band(windows.groupBy(*window).agg(*_smallest("shingle")), window)
    templates_drawn = _by_band(template_rows.groupBy("license").agg(*_smallest("shingle")), ["license"])
    met = drawn.join(F.broadcast(templates_drawn), ["band", "value"]).select(*window, "license").distinct()
    confirmed = (
        met.join(windows, window)
        .join(F.broadcast(template_rows), ["license", "shingle"])
        .groupBy(*window, "license", "template_size")
        .agg(F.count("*").alias("contained"))
        .where(F.col("contained") >= LEAST_CONTAINED * F.col("template_size"))
        .groupBy("row", "text_key")
        .agg(F.sort_array(F.collect_set("license")).alias("licenses"))
    )
    return (
        kept.select("doc_id", "row", "text_key")
        .join(confirmed, ["row", "text_key"], "left")
        .select("doc_id", "text_key", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"))
    )


def document_licenses(spark, data_dir: str) -> DataFrame:
    """The license notices in every row of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return license_notices(docs).select("doc_id", F.size("licenses").alias("n_licenses"), "licenses")
