"""Text statistics against plain counting, and the outlier test on made-up sources."""

from __future__ import annotations

import re
from collections import Counter

from shopsight.llm.quality import kept_documents, quality_rules, text_statistics


def expected_counts(text):
    text = text or ""
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words = word.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if word.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_counting(documents, prose):
    texts = [None, "", " \n\t", "a", "é日本 😀#", "x\nx\n x\n\nx\n", prose(1, 30) + "\n" + prose(1, 30), "la " * 50, prose(2, 5000), "\x1fa\x85b\xa0c <b>|</b>"]
    rows = [(i, text) for i, text in enumerate(texts)]
    found = text_statistics(documents(rows)).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found}
    assert got == {i: expected_counts(text) for i, text in rows}


def test_outliers_and_failed_texts_are_rejected(documents, prose):
    rows = [(i, prose(i, 60 + i % 50), "xx" if i % 2 else None, f"s{i % 3}") for i in range(400)]
    rows += [(1000 + i, " ".join(f"{w}***" for w in prose(i, 80).split()), "xx", "s1") for i in range(5)]
    rows += [(2000, None), (2001, "too short"), (2002, "again and again we say the same thing now " * 9)]
    docs = documents(rows)
    verdicts = {r.doc_id: r for r in quality_rules(docs).collect()}
    assert len(verdicts) == len(rows)
    assert all(verdicts[i].kept for i in range(400))
    assert not any(verdicts[i].kept for i in verdicts if i >= 1000)
    assert [i for i, r in verdicts.items() if r.base_failed] == [i for i in verdicts if i >= 2000]
    kept = kept_documents(docs)
    assert kept.columns == docs.columns
    assert kept.count() == 400


def test_small_sources_and_languages_are_judged_by_all_documents(documents, prose):
    rows = [(i, prose(i, 60 + i % 50), "xx", "large") for i in range(300)]
    rows += [(500 + i, prose(500 + i, 80), "xx", "small") for i in range(3)]
    rows += [(600 + i, prose(600 + i, 80), "yy", "large") for i in range(3)]
    # Made-up junk, alone in its source or language or among its like.
    junk = [("xx", "junk")] * 12 + [("xx", "one")] + [("zz", "junk")] * 12 + [(None, None)]
    rows += [(1000 + i, " ".join(f"{w}***" for w in prose(i, 80).split()), *group) for i, group in enumerate(junk)]
    kept = {r.doc_id for r in quality_rules(documents(rows)).where("kept").collect()}
    assert kept == {row[0] for row in rows if row[0] < 1000}


def test_an_empty_table_has_no_verdicts(documents):
    assert quality_rules(documents([])).collect() == []
