"""Held-out accuracy of the language model, and texts without a language."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopsight.llm.language_id import BUCKETS, SMOOTHING, document_languages, predict, train


def test_held_out_accuracy(spark, sf001):
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    judged = document_languages(spark, sf001).join(known, "doc_id").where("held_out and lang is not null and lang_pred != 'und'")
    right, total = judged.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 200
    assert right / total > 0.98


def test_texts_without_letters_and_labels(documents):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "whatever", None), (4, None, "en")]
    model = train(documents([(*r, None) for r in rows]))
    assert model.languages == ["de", "en"]
    texts = [(1, "THE DOG"), (2, "die Katze"), (3, None), (4, "12 !? ½²Ⅷ"), (5, "")]
    found = predict(documents(texts), model, {"doc_id": F.col("doc_id")}).collect()
    assert [r.lang_pred for r in sorted(found)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found)


def test_scores_equal_plain_naive_bayes(documents):
    rows = [(1, "abba ab", "xx"), (2, "abba ab", "xx"), (3, "baab bb", "yy"), (4, "aaa", "yy")]
    model = train(documents([(*r, None) for r in rows]))

    def counted(text):
        return Counter(text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1))

    grams = {lang: sum((counted(t) for _, t, own in rows if own == lang), Counter()) for lang in ("xx", "yy")}

    def expected(text):
        joint = {}
        for lang, known in grams.items():
            total = sum(known.values()) + SMOOTHING * BUCKETS
            joint[lang] = math.log(0.5) + sum(n * math.log((known[g] + SMOOTHING) / total) for g, n in counted(text).items())
        best = max(joint, key=joint.get)
        return best, 1 / sum(math.exp(value - joint[best]) for value in joint.values())

    texts = ["ab", "ab", "bbb", "abab baab", "aab " * 30_000]
    found = sorted(predict(documents(list(enumerate(texts))), model, {"doc_id": F.col("doc_id")}).collect())
    for row, text in zip(found, texts, strict=True):
        lang, score = expected(text)
        assert row.lang_pred == lang and row.score == pytest.approx(score, rel=1e-6)


def test_without_labels_everything_is_unknown(documents):
    model = train(documents([]))
    (row,) = predict(documents([(1, "text")]), model, {"doc_id": F.col("doc_id")}).collect()
    assert (row.lang_pred, row.score) == ("und", 0.0)
