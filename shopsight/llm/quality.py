"""Document quality: counted rules, then robust outliers among similar documents.

``text_statistics`` counts words, symbols, repeated lines and repeated passages
of every whole text. ``quality_rules`` rejects a text by two fixed rules (too
few words, too much of it repeated) and then by its statistics: for every
language and source a minimum covariance determinant (MCD) estimate gives the
centre and spread of the ordinary documents, and a document whose Mahalanobis
distance from its group's centre is too large is rejected.

The MCD is found by concentration steps over all documents: estimate centre and
covariance from the closest share of each group, measure every document again,
repeat. Each step is a grouped sum over the narrow statistics, so a source that
holds a third of all rows is added up by many tasks; only one row per group is
handled as a matrix. A group too small for an estimate of its own is judged
by that of its whole language, and a language too small by that of all documents.

Nulls: a null text has no words and fails; a null language or source is a value
of its own. Equal rows get equal verdicts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.llm.selection import identified, without
from shopsight.llm.stored import stored
from shopsight.llm.texts import (
    LINES,
    SPACED_WORDS,
    Words,
    row_sums,
    sequence_hashes,
    text_blocks,
    windows_inside_rows,
    words_of,
)
from shopsight.operators.facts import broadcast_if_small

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"

#: Share of a group that counts as ordinary, concentration steps, and documents that an estimate needs.
ORDINARY_SHARE = 0.75
STEPS = 4
MIN_GROUP = 200
#: A document is an outlier beyond this quantile of the distances of ordinary documents.
OUTLIER_QUANTILE = 0.999999

#: What the outlier test looks at, with the least standard deviation that it assumes.
FEATURES = {
    "word_length": 0.08,
    "symbol_share": 0.012,
    "repeated_line_share": 0.1,
    "repeated_word_share": 0.08,
    "stutter_share": 0.05,
    "capital_share": 0.03,
    "mark_share": 0.015,
}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stutters", "n_capitals", "n_marks"]
STATISTICS_SCHEMA = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_IS_CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
_IS_MARK = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])
_IS_CONTINUATION = np.arange(256) & 0xC0 == 0x80


def _repeated(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal another one of their row, and which of these come after the first."""
    order = np.lexsort((keys, rows))
    same = (keys[order[1:]] == keys[order[:-1]]) & (rows[order[1:]] == rows[order[:-1]])
    repeated, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    later[order[1:][same]] = True
    return repeated, later


def _equals_previous(words: Words) -> np.ndarray:
    """Which words equal the word before them in the same row."""
    same = np.zeros(len(words.hashes), bool)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    same[words.row_words[:-1][words.counts > 0]] = False
    return same


def _count_block(block) -> list[np.ndarray]:
    data, offsets = block.data, block.offsets
    words = words_of(block, SPACED_WORDS)
    lines = words_of(block, LINES)

    word_bytes = SPACED_WORDS.is_word[data]
    first_words = np.searchsorted(words.starts, lines.starts)
    has_word = np.searchsorted(words.starts, lines.ends) > first_words
    line_rows = np.repeat(np.arange(block.rows), lines.counts)[has_word]
    _, later_lines = _repeated(lines.hashes[has_word], line_rows)

    firsts, rows = windows_inside_rows(words.row_words, WINDOW_WORDS)
    repeated, _ = _repeated(sequence_hashes(words.hashes, WINDOW_WORDS)[firsts], rows)
    covered = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(covered, firsts[repeated], 1)
    np.add.at(covered, firsts[repeated] + WINDOW_WORDS, -1)

    return [
        words.counts,
        row_sums(word_bytes & ~_IS_CONTINUATION[data], offsets),
        row_sums(_IS_SYMBOL[data], offsets),
        np.bincount(line_rows[later_lines], minlength=block.rows),
        row_sums(np.cumsum(covered)[:-1] > 0, words.row_words),
        np.bincount(line_rows, minlength=block.rows),
        row_sums(_equals_previous(words), words.row_words),
        row_sums(_IS_CAPITAL[data], offsets),
        row_sums(_IS_MARK[data], offsets),
    ]


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = [_count_block(b) for b in text_blocks(batch["text"])]
        if blocks:
            counts = [np.concatenate(c).astype(np.int64) for c in zip(*blocks, strict=True)]
            kept = [batch[c] for c in ("doc_id", "lang", "source")]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, counts)], ["doc_id", "lang", "source", *COUNTS])


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over each whole text, one row per document.

    Words are runs of anything but ASCII white space. ``word_chars`` are their
    code points, ``n_dup_lines`` the lines with a word that equal an earlier
    line of the text, ``n_repeat_words`` the words that lie in an eight-word
    window found twice or more in the text.
    """
    return docs.select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), F.col("text").cast("string")
    ).mapInArrow(_count_batches, STATISTICS_SCHEMA)


def _features() -> dict[str, Column]:
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    # Shares of short texts scatter widely, so they are drawn towards what is usual.
    steady = words / (words + F.lit(20))
    return {
        "word_length": F.log(chars / words) * steady + F.log(F.lit(5.0)) * (1 - steady),
        "symbol_share": F.least(F.col("n_symbols") / chars, F.lit(1.0)) * steady,
        "repeated_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(10)),
        "repeated_word_share": F.col("n_repeat_words") / words,
        "stutter_share": F.col("n_stutters") / words * steady,
        "capital_share": F.col("n_capitals") / chars * steady,
        "mark_share": F.least(F.col("n_marks") / chars, F.lit(1.0)) * steady,
    }


def _chi_square_quantile(freedom: int, share: float) -> float:
    """By Wilson and Hilferty's cube-root approximation."""
    spread = 2 / (9 * freedom)
    return freedom * (1 - spread + NormalDist().inv_cdf(share) * math.sqrt(spread)) ** 3


def _chi_square_share(freedom: int, value: float) -> float:
    """The inverse of ``_chi_square_quantile``."""
    spread = 2 / (9 * freedom)
    return NormalDist().cdf(((value / freedom) ** (1 / 3) - 1 + spread) / math.sqrt(spread))


def _estimates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance of each group from its sums."""
    size = len(FEATURES)
    floor = np.diag(np.square(list(FEATURES.values())))
    cut = _chi_square_quantile(size, ORDINARY_SHARE)
    # Cutting off the far share makes the spread too small; this makes up for it.
    widen = ORDINARY_SHARE / _chi_square_share(size + 2, cut)
    for batch in batches:
        out = []
        for group, n, sums, products in zip(batch["peers"], batch["n"], batch["sums"], batch["products"], strict=True):
            centre = np.asarray(sums) / n
            full = np.zeros((size, size))
            full[np.triu_indices(size)] = np.asarray(products) / n
            full = full + np.triu(full, 1).T
            inverse = np.linalg.inv((full - np.outer(centre, centre)) * widen + floor)
            out.append((group, centre.tolist(), inverse.ravel().tolist()))
        yield pd.DataFrame(out, columns=["peers", "centre", "inverse"])


def _distance() -> Column:
    """Squared Mahalanobis distance of a row's features from ``centre``."""
    names, size = list(FEATURES), len(FEATURES)
    apart = [F.col(c) - F.col("centre")[i] for i, c in enumerate(names)]
    terms = [
        apart[i] * apart[j] * F.col("inverse")[i * size + j] * (1 if i == j else 2)
        for i in range(size)
        for j in range(i, size)
    ]
    return reduce(Column.__add__, terms)


def _fitted(rows: DataFrame) -> DataFrame:
    """One row per group with the estimate from the given rows."""
    names = list(FEATURES)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    return (
        rows.groupBy("peers")
        .agg(
            F.count("*").alias("n"),
            *(F.sum(c).alias(f"sum_{c}") for c in names),
            *(F.sum(F.col(a) * F.col(b)).alias(f"sum_{a}_{b}") for a, b in pairs),
        )
        .select(
            "peers",
            "n",
            F.array(*(f"sum_{c}" for c in names)).alias("sums"),
            F.array(*(f"sum_{a}_{b}" for a, b in pairs)).alias("products"),
        )
        .mapInPandas(_estimates, "peers string, centre array<double>, inverse array<double>")
    )


def _with_peers(counted: DataFrame) -> DataFrame:
    """``peers`` names the group that a document is compared with, ``groups`` those whose estimates it counts for.

    A language's estimate counts all its documents, those of large sources too,
    and so does the one of the whole table. Both are only made where a source
    or a language is too small for its own.
    """
    lang = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-"))
    both = F.concat_ws("\n", lang, F.coalesce(F.concat(F.lit("="), "source"), F.lit("-")))
    counted = counted.withColumns({"_lang": lang, "_both": both})
    sizes = stored(counted.groupBy("_lang", "_both").agg(F.count_if(~F.col("base_failed")).alias("_own")))
    langs = stored(sizes.groupBy("_lang").agg(F.sum("_own").alias("_shared"), F.min("_own").alias("_least")))
    any_small = not langs.where(F.col("_shared") < MIN_GROUP).isEmpty()

    own, shared = F.col("_own") >= MIN_GROUP, F.col("_shared") >= MIN_GROUP
    groups = sizes.join(langs, "_lang").select(
        "_both",
        F.when(own, F.col("_both")).when(shared, F.col("_lang")).otherwise("").alias("peers"),
        F.array_compact(
            F.array(
                F.when(own, F.col("_both")),
                F.when(shared & (F.col("_least") < MIN_GROUP), F.col("_lang")),
                F.when(F.lit(any_small), ""),
            )
        ).alias("groups"),
    )
    return counted.join(_few(groups), "_both").drop("_both", "_lang")


def _few(groups: DataFrame) -> DataFrame:
    """One row for each group: broadcast while they are few, so that the rows of a large group stay where they are."""
    return broadcast_if_small(stored(groups), max_rows=50_000)


def quality_rules(docs: DataFrame) -> DataFrame:
    """Counts, the fixed rules' result and the final verdict for every document.

    Returns ``doc_id``, the counts of ``text_statistics``, ``base_failed``
    (under 20 words, or over 30% of the words repeated), ``distance`` (squared
    Mahalanobis distance within its group) and ``kept``. One row comes back for
    each row given, repeated ids included.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = stored(
        _with_peers(stored(text_statistics(docs).withColumn("base_failed", base_failed))).withColumns(_features())
    )
    usable = measured.where(~F.col("base_failed")).select(F.explode("groups").alias("peers"), *FEATURES)

    # Start from medians and single spreads, which outliers hardly move.
    names = list(FEATURES)
    quartiles = usable.groupBy("peers").agg(
        *(F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(c) for c in names)
    )
    spread = [F.greatest((F.col(c)[2] - F.col(c)[0]) / 1.349, F.lit(least)) for c, least in FEATURES.items()]
    estimate = quartiles.select(
        "peers",
        F.array(*(F.col(c)[1] for c in names)).alias("centre"),
        F.array(
            *(1 / (spread[i] * spread[i]) if i == j else F.lit(0.0) for i in range(len(names)) for j in range(len(names)))
        ).alias("inverse"),
    )
    for _ in range(STEPS):
        ranged = usable.join(_few(estimate), "peers").withColumn("distance", _distance())
        edges = ranged.groupBy("peers").agg(F.percentile_approx("distance", ORDINARY_SHARE, 1000).alias("edge"))
        estimate = _fitted(ranged.join(_few(edges), "peers").where(F.col("distance") <= F.col("edge")))

    limit = _chi_square_quantile(len(names), OUTLIER_QUANTILE)
    return (
        measured.join(_few(estimate), "peers", "left")
        .withColumn("distance", _distance())
        .select(
            "doc_id",
            *COUNTS,
            "base_failed",
            "distance",
            (~F.col("base_failed") & F.coalesce(F.col("distance") <= limit, F.lit(True))).alias("kept"),
        )
    )


def kept_documents(docs: DataFrame) -> DataFrame:
    """The documents that ``quality_rules`` keeps, unchanged."""
    return without(docs, quality_rules(identified(docs)).where(~F.col("kept")))


def document_quality(spark, data_dir: str) -> DataFrame:
    """Counts and verdict for every row of ``documents``."""
    return quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
