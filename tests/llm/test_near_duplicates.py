"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from corpus_pipeline import keep_one_of_each
from shopsight.llm.components import components
from shopsight.llm.near_duplicates import index_entries, near_duplicates, one_of_each

FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected_groups(rows, n=4, percent=85):
    """(doc_id, set size, smallest id reachable) by comparing every pair."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        smallest[find(i)] = min(doc_id, smallest.get(find(i), doc_id))
    return sorted((doc_id, len(sets[i]), smallest[find(i)]) for i, (doc_id, _) in enumerate(rows))


def edited(text, edits, seed):
    words, chance = text.split(), random.Random(seed)
    for _ in range(edits):
        words[chance.randrange(len(words))] = f"new{chance.random()}"
    return " ".join(words)


def test_groups_equal_those_of_all_pairs(documents, prose):
    shared = prose(1, 60)
    texts = [None, "", " \n", "one", "ONE", "one two three", "one two three", "one  two\tthree four", shared, shared.upper()]
    # A large group of slightly different copies, some of them too far from the first one.
    texts += [edited(prose(2, 150), seed % 5, seed) for seed in range(60)]
    texts += [edited(prose(3, 40), seed % 3, seed) for seed in range(30)]
    # Different documents around one common passage.
    texts += [f"{shared} {prose(100 + seed, 5 + seed)}" for seed in range(25)]
    texts += [prose(200, 3000), edited(prose(200, 3000), 40, 1), edited(prose(200, 3000), 200, 2)]
    rows = [(1000 - i, text) for i, text in enumerate(texts)]
    for wanted in ((4, 85), (5, 80)):
        found = near_duplicates(documents(rows), *wanted).select("doc_id", "n_shingles", "component_id").collect()
        assert sorted(map(tuple, found)) == expected_groups(rows, *wanted)


def test_the_corpus_keeps_no_copy_with_a_new_passage_of_a_fifth(spark, documents, prose):
    docs = documents([(1, prose(7, 200)), (2, f"{prose(7, 200)} {prose(8, 40)}"), (3, prose(9, 200))])
    assert sorted(r.doc_id for r in keep_one_of_each(spark, docs, "").collect()) == [1, 3]
    assert one_of_each(docs).count() == 3


def test_one_document_of_each_group_stays(documents, prose):
    text = prose(5, 50)
    docs = documents([(3, text), (1, text), (1, text), (2, prose(6, 50)), (7, None), (8, None)])
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 7, 8]


def test_an_empty_table_has_no_groups(documents):
    assert near_duplicates(documents([])).collect() == []


@settings(max_examples=400, deadline=None)
@given(st.sampled_from([85, 80]), st.integers(4, 300), st.integers(0, 2**32), st.integers(0, 30), st.floats(0, 1), st.floats(0, 1))
def test_linked_sets_share_an_index_entry(percent, size, seed, changes, frequent, very_frequent):
    chance = np.random.default_rng(seed)
    universe = np.unique(chance.integers(0, 2**63, size + 2 * changes, dtype=np.uint64))
    level = (chance.random(len(universe)) < frequent).astype(np.int8) * (1 + (chance.random(len(universe)) < very_frequent))
    order = chance.permutation(len(universe))
    one, other = np.sort(order[changes:]), np.sort(order[: len(order) - changes])
    common = len(np.intersect1d(one, other))
    if 100 * common >= percent * (len(one) + len(other) - common):
        entries = [index_entries(universe[s], level[s], percent) for s in (one, other)]
        assert np.array_equal(one, other) or len(np.intersect1d(*entries))


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 200 + i) for i in range(30)] + [(301, 302), (302, 303), (303, 301), (5, 5)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    roots = {r.node: r.root for r in found}
    assert len(found) == len(roots) == 21 + 31 + 3
    assert {roots[i] for i in range(21)} == {0}
    assert {roots[200 + i] for i in range(30)} == {100}
    assert roots[303] == 301
