"""Repeated benchmark passages against a search of every window."""

from __future__ import annotations

import re

from shopsight.llm.decontamination import benchmark_overlap, without_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return WORD.findall((text or "").translate(FOLD))


def expected_overlap(texts, items):
    out = []
    for doc_id, text in texts:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            item_words = words(item)
            length = min(10, len(item_words))
            for start in range(len(item_words) - length + 1 if length else 0):
                for at in range(len(own) - length + 1):
                    if own[at : at + length] == item_words[start : start + length]:
                        hit.update(range(at, at + length))
                        found.add(str(item_id))
        out.append((doc_id, len(own), len(hit), sorted(found)))
    return sorted(out, key=str)


def test_hits_equal_those_of_a_full_search(spark, documents, prose):
    items = [(1, prose(1, 30)), (12, prose(1, 30)), (2, prose(2, 10)), (3, "Short one!"), (4, "Why?"), (5, None), (6, "..."), (7, prose(3, 7))]
    texts = [
        (1, f"{prose(50, 20)} {prose(1, 30).upper()} {prose(51, 20)}"),
        (2, " ".join(prose(1, 30).split()[5:15])),
        (3, " ".join(prose(1, 30).split()[5:14])),
        (4, f"{prose(2, 10)}; short ONE, and short one"),
        (5, "why? short two. one short. why"),
        (6, None),
        (7, ""),
        (8, prose(60, 4000) + " " + prose(2, 10)),
        (9, prose(3, 7)),
        (9, prose(61, 9)),
        (None, prose(3, 7)),
        (None, prose(62, 9)),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_overlap(documents(texts), benchmark).select("doc_id", "n_words", "n_hit", "item_ids").collect()
    assert sorted(map(tuple, found), key=str) == expected_overlap(texts, items)
    kept = without_benchmark(documents(texts), benchmark)
    # Two texts have the id 9; only the one that repeats an item goes.
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [3, 6, 7, 9, None]


def test_without_items_nothing_is_repeated(spark, documents):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    (row,) = benchmark_overlap(documents([(1, "some words")]), benchmark).collect()
    assert (row.n_words, row.n_hit, row.item_ids) == (2, 0, [])
    assert benchmark_overlap(documents([]), benchmark).collect() == []
