"""Language of a text by multinomial naive Bayes over character n-grams.

A text is lower-cased and everything but letters becomes a space; its runs of
one to three characters are hashed to ``BUCKETS`` buckets. Training adds up the
buckets of every labelled document by language, in tasks and then by a grouped
sum, and leaves one log-probability matrix (languages x buckets) on the driver,
a size that does not depend on the number of documents. Prediction adds up the
log-probabilities of the n-grams that a text has, for a batch of texts at a time.

A text that is null or has no letter is ``und`` with score 0. Training rows
with a null language or text are left out. The score is the posterior
probability of the predicted language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.llm.texts import Block, text_blocks

BUCKETS = 1 << 15
LONGEST_GRAM = 3
#: Added to every count, so that an unseen n-gram does not rule a language out.
SMOOTHING = 0.5
UNKNOWN = "und"

_SPACE = 32
_FOLDED = np.array([b + 32 if 65 <= b < 91 else b if b >= 128 or 97 <= b < 123 else _SPACE for b in range(256)], np.uint32)


def _characters(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """A number for each code point, letters in lower case, and where each row begins among them."""
    data = block.data
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    codes = _FOLDED[data[leads]]
    longer = np.flatnonzero(codes >= 0xC0)
    for step in range(1, 4):
        at = leads[longer] + step
        inside = at < len(data)
        longer, at = longer[inside], at[inside]
        more = (data[at] & 0xC0) == 0x80
        longer, at = longer[more], at[more]
        codes[longer] = (codes[longer] << 8) | data[at]
    # Capitals of Latin-1 and of the Greek and Cyrillic blocks' common part have their small letter 32 on.
    codes[(codes >= 0xC380) & (codes <= 0xC39E) & (codes != 0xC397)] += 32
    return codes, np.searchsorted(leads, block.offsets)


def grams(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and bucket of every n-gram, repeated ones as often as they occur, one length at a time."""
    codes, offsets = _characters(block)
    rows = np.repeat(np.arange(block.rows, dtype=np.int64), np.diff(offsets))
    hashes = np.zeros(len(codes), np.uint32)
    for length in range(1, LONGEST_GRAM + 1):
        hashes = hashes[: len(codes) - length + 1] * np.uint32(0x9E3779B1) + codes[length - 1 :] + np.uint32(length)
        if not len(hashes):
            break
        buckets = (hashes * np.uint32(0x85EBCA6B)) >> np.uint32(32 - 15)
        whole = rows[: len(hashes)] == rows[length - 1 :]
        yield rows[: len(hashes)][whole], buckets[whole]


def gram_counts(block: Block) -> np.ndarray:
    """Rows x buckets: how often each text has the n-grams of each bucket."""
    counts = np.zeros(block.rows * BUCKETS, np.int64)
    for rows, buckets in grams(block):
        counts += np.bincount(rows * BUCKETS + buckets, minlength=len(counts))
    return counts.reshape(block.rows, BUCKETS)


def _blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    return text_blocks(batch["text"], block_rows=128)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of the buckets for each language."""

    languages: list[str]
    log_prior: np.ndarray
    log_gram: np.ndarray

    def scores(self, block: Block) -> np.ndarray:
        """Posterior probability of every language for every text of the block."""
        joint = np.tile(self.log_prior, (block.rows, 1))
        for rows, buckets in grams(block):
            for lang, log_gram in enumerate(self.log_gram):
                joint[:, lang] += np.bincount(rows, log_gram[buckets], minlength=block.rows)
        joint = np.exp(joint - joint.max(axis=1, keepdims=True))
        return joint / joint.sum(axis=1, keepdims=True)


def _language_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), dtype=object)
        for block in _blocks(batch):
            counts = gram_counts(block)
            own = langs[block.first : block.first + block.rows]
            for lang in set(own):
                rows = own == lang
                totals[lang] = totals.get(lang, 0) + counts[rows].sum(axis=0)
                texts[lang] = texts.get(lang, 0) + int(rows.sum())
    for lang, total in totals.items():
        used = np.flatnonzero(total)
        buckets, sums = np.append(used, -1), np.append(total[used], texts[lang])
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(buckets)), pa.array(buckets), pa.array(sums)], ["lang", "bucket", "n"]
        )


def train(labelled: DataFrame) -> LanguageModel:
    """The model of all rows of ``labelled`` that have a ``text`` and a ``lang``."""
    sums = (
        labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
        .select(F.col("text").cast("string"), F.col("lang").cast("string"))
        .mapInArrow(_language_sums, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(sums["lang"].unique())
    texts, counts = np.zeros(len(languages)), np.full((len(languages), BUCKETS), SMOOTHING)
    for i, lang in enumerate(languages):
        own = sums[sums["lang"] == lang]
        texts[i] = own.loc[own["bucket"] == -1, "n"].sum()
        own = own[own["bucket"] >= 0]
        counts[i, own["bucket"]] += own["n"]
    return LanguageModel(
        languages, np.log(texts / max(texts.sum(), 1)), np.log(counts / counts.sum(axis=1, keepdims=True))
    )


def predict(docs: DataFrame, model: LanguageModel, keep: dict[str, Column]) -> DataFrame:
    """``lang_pred`` and ``score`` of every row, beside the columns that ``keep`` names."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = list(keep)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lettered = np.array([any(map(str.isalpha, t.as_py() or "")) for t in batch["text"]], bool)
            best, scores = np.full(len(batch), -1), np.zeros(len(batch))
            if known.languages:
                for block in _blocks(batch):
                    posterior = known.scores(block)
                    rows = slice(block.first, block.first + block.rows)
                    best[rows], scores[rows] = posterior.argmax(axis=1), posterior.max(axis=1)
            best[~lettered] = -1
            scores[best < 0] = 0.0
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), pa.array([*known.languages, UNKNOWN]).take(pa.array(best % (len(known.languages) + 1))), pa.array(scores)],
                [*names, "lang_pred", "score"],
            )

    given = docs.select(*(c.alias(n) for n, c in keep.items()), F.col("text").cast("string").alias("text"))
    kinds = ", ".join(f"`{n}` {t}" for n, t in given.dtypes[:-1])
    return given.mapInArrow(score, f"{kinds}, lang_pred string, score double")


def document_languages(spark, data_dir: str) -> DataFrame:
    """The predicted language of every row of ``documents``.

    The model learns from two thirds of the documents, chosen by a checksum of
    their id; ``held_out`` marks the rest, on which its accuracy can be measured.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(docs.where(F.coalesce(~held_out, F.lit(False))))
    return predict(docs, model, {"doc_id": F.col("doc_id"), "held_out": F.coalesce(held_out, F.lit(True))})
