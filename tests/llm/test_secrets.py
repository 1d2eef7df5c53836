"""Secret spans. All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from shopsight.llm.secrets import (
    ROUNDS,
    labelled_findings,
    pattern_spans,
    redact,
    secret_spans,
    train,
    window,
    window_starts,
)

PATTERNS = [
    (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    (re.compile(r"[0-9a-f]+"), 0, 24),
]


def hexadecimal(seed, size):
    return "".join(random.Random(seed).choices("0123456789abcdef", k=size))


def test_pattern_spans_equal_their_definition():
    pieces = ["token", " = ", ":", '"', "Api_Key", "AKIA", "ABCDEFGH12345678", "abcdef012345", " ", "\n", "x", "ſecret", "passwd='a.b-c/d'"]
    for seed in range(500):
        text = "".join(random.Random(seed).choices(pieces, k=12))
        expected = sorted(
            (m.start(), kind, m.end())
            for kind, (pattern, group, least) in enumerate(PATTERNS)
            for m in pattern.finditer(text)
            if len(m[group]) >= least
        )
        assert pattern_spans(text) == expected


def findings(documents, prose):
    rows = [(i, f'{prose(i, 8)} token = "{hexadecimal(i, 40)}" {prose(i + 1, 5)}') for i in range(150)]
    rows += [(1000 + i, f"{prose(i, 8)} {10**15 + i * 7919} {prose(i + 2, 5)}") for i in range(150)]
    return documents(rows)


def test_the_network_tells_held_out_findings_apart(documents, prose):
    network = train(labelled_findings(findings(documents, prose)))
    secret = [f'{prose(i, 6)} token = "{hexadecimal(i, 40)}" end' for i in range(500, 600)]
    number = [f"{prose(i, 6)} {10**15 + i * 104729} end" for i in range(500, 600)]
    scores = network.score([window(t, re.search(r"[0-9a-f]{16,}", t).start()) for t in secret + number])
    assert (scores[:100] >= network.threshold).mean() >= 0.97
    assert (scores[100:] >= network.threshold).mean() <= 0.03


def test_the_network_learns_from_every_finding(spark):
    # Keys and numbers made up for the test. The keys of capital letters come last.
    def told(before, value):
        return window(f"{before}{value} and more", len(before))

    def capitals(seed):
        return "".join(random.Random(seed).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=40))

    rows = [(told("the key is ", hexadecimal(i, 40)), 1) for i in range(2000)]
    rows += [(told("the key is ", capitals(i)), 1) for i in range(900)]
    rows += [(told("the number is ", 10**15 + i * 7919), 0) for i in range(2500)]
    network = train(spark.createDataFrame(rows, "window string, label int").coalesce(1))
    keys = network.score([told("the key is ", capitals(i)) for i in range(10_000, 10_200)])
    numbers = network.score([told("the number is ", 2 * 10**15 + i * 7919) for i in range(200)])
    assert (keys >= network.threshold).mean() >= 0.95
    assert (numbers >= network.threshold).mean() <= 0.05


def test_training_tasks_go_by_the_findings_not_by_shuffle_partitions(spark):
    # Keys and numbers made up for the test.
    rows = [(window(f"the key is {hexadecimal(i, 40)}", 11), 1) for i in range(1200)]
    rows += [(window(f"the number is {10**15 + i * 7919}", 14), 0) for i in range(1200)]
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    context, group = spark.sparkContext, "training of the secret network"
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        context.setJobGroup(group, group)
        assert train(spark.createDataFrame(rows, "window string, label int")) is not None
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for key, value in before.items():
            spark.conf.set(key, value)
    told = context.statusTracker()
    stages = [told.getStageInfo(stage) for job in told.getJobIdsForGroup(group) for stage in told.getJobInfo(job).stageIds]
    [(tasks, times)] = Counter(stage.numTasks for stage in stages if stage).most_common(1)
    assert tasks == 3 and times >= ROUNDS


def test_the_network_reads_long_candidates_to_their_end(documents, prose):
    # Paths and keys made up for the test. Keys of 23 digits are too short for the patterns.
    folders = "/".join(["srv", "data", "archive", "reports", "quarterly", "summaries"] * 5)
    rows = [(i, f"{prose(i, 8)} {folders}/{hexadecimal(i, 40)} {prose(i, 5)}") for i in range(150)]
    rows += [(1000 + i, f"{prose(i, 8)} {folders}/page{i} {prose(i, 5)}") for i in range(150)]
    network = train(labelled_findings(documents(rows)))
    texts = [f"see {folders}/page1 now", f"see {folders}/{hexadecimal(500, 23)} now"]
    found = secret_spans(documents(list(enumerate(texts))), network).collect()
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in found} == {0: [], 1: [(4, len(texts[1]) - 4, "model")]}
    for size in (16, 32, 33, 40, 57, 1000):
        starts = list(window_starts(5, 5 + size))
        assert starts[0] == 5 and starts[-1] + 40 >= 5 + size + 8 and len(starts) <= size // 24 + 1


def test_secrets_are_replaced_and_nothing_else(documents):
    key = hexadecimal(1, 30)
    docs = documents([(1, f"é token={key} b"), (2, None), (3, ""), (4, "no secrets"), (5, f"{key} {key}")])
    clean = redact(docs, None)
    assert clean.columns == docs.columns
    assert {r.doc_id: r.text for r in clean.collect()} == {1: "é [SECRET] b", 2: None, 3: "", 4: "no secrets", 5: "[SECRET] [SECRET]"}
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_spans(docs, None).collect()}
    assert spans[1] == [(2, 38, "assign"), (8, 38, "hex")]
    assert spans[2] == []


def test_without_findings_there_is_no_network(documents):
    assert train(labelled_findings(documents([]))) is None
