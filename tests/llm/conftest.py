"""Small made-up tables for the corpus operators."""

from __future__ import annotations

import pytest

#: Columns whose names the operators use themselves, as a table may have them.
CLASHING = {"n_words": "a", "set_id": "b", "label": "c", "spans": "d", "kept": "e", "size": "f", "rank": "g"}


@pytest.fixture
def documents(spark):
    """Makes ``documents`` of (doc_id, text, lang, source) rows, with further columns of clashing names."""

    def make(rows):
        schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)
        full = [(*row, *(None, None)[len(row) - 2 :], len(row[1] or ""), *CLASHING.values()) for row in rows]
        return spark.createDataFrame(full, schema)

    return make


@pytest.fixture(scope="session")
def prose():
    """Distinct sentences of made-up words: ``prose(seed, words)``."""
    import random

    def make(seed: int, words: int) -> str:
        random_words = random.Random(seed)
        syllables = ["ka", "lo", "mi", "ter", "sun", "ve", "ra", "dor", "in", "est"]
        return " ".join("".join(random_words.choices(syllables, k=random_words.randint(1, 4))) for _ in range(words))

    return make
