"""License notices, mixed shards and tool calls."""

from __future__ import annotations

import json
from collections import Counter

from shopsight.llm.licenses import NOTICES, license_notices
from shopsight.llm.sharding import mixed_shards
from shopsight.llm.tool_calls import linked_calls


def test_every_notice_is_found_among_words(documents, prose):
    rows = [(i, f"{prose(i, 10 * i)}\n{notice.upper()}\n{prose(i, 5)}") for i, notice in enumerate(NOTICES.values())]
    rows += [(100, None), (101, ""), (102, "Released"), (103, "Licensed under no terms, version 3."), (104, " ".join(NOTICES.values()))]
    found = {r.doc_id: r.licenses for r in license_notices(documents(rows)).collect()}
    assert found == {i: [name] for i, name in enumerate(NOTICES)} | {100: [], 101: [], 102: [], 103: [], 104: sorted(NOTICES)}


def test_shards_are_even_gapless_and_mixed(documents):
    sources = ["big"] * 400 + ["small"] * 80 + [None] * 41
    docs = documents([(i, "é" * (i % 7) or None, None, source) for i, source in enumerate(sources)])
    found = mixed_shards(docs, shards=8).collect()
    assert sorted(r.doc_id for r in found) == list(range(521))
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(8)}
    assert all(own == list(range(len(own))) and len(own) in (65, 66) for own in slots.values())
    mixture = Counter((r.shard, sources[r.doc_id]) for r in found)
    assert all(abs(mixture[s, "big"] - 50) <= 1 and abs(mixture[s, "small"] - 10) <= 1 for s in range(8))
    assert {(r.size, r.text_crc32) for r in found if r.doc_id % 7 == 0} == {(1, 0)}
    assert mixed_shards(documents([])).collect() == []


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up chat turns.
    def call(name, call_id, arguments):
        return {"name": name, "id": call_id, "arguments": arguments}

    calls = [
        call("add", "c", {"y": "$b", "x": 1.5}),
        call("add", "b", {"y": "$a", "x": 2}),
        call("add", "a", {"x": 1, "y": "two", "z": {"b": 1, "a": [True, None]}}),
        call("add", "p", {"x": "$q", "y": 1}),
        call("add", "q", {"x": "$p", "y": 1}),
        call("gone", "n", {}),
        call("add", "m", None),
        call("add", "a", {"x": 9}),
    ]
    messages = spark.createDataFrame(
        [
            ("k", 1, json.dumps(calls), None, "text"),
            ("k", 3, None, "a", "late"),
            ("k", 2, None, "a", "three"),
            ("k", 2, None, "nobody", "lost"),
            ("j", 1, "[broken", None, None),
            ("j", 2, None, "a", "other conversation"),
            (None, 1, json.dumps(calls), None, None),
        ],
        "conv_id string, turn long, tool_calls string, tool_call_id string, text string",
    )
    tools = spark.createDataFrame(
        [("add", "x", "number", True), ("add", "y", "number", True)], "name string, parameter string, type string, required boolean"
    )
    rows = linked_calls(messages, tools).collect()
    assert sorted(r.place for r in rows) == list(range(len(calls)))
    assert [(r.result, r.problems) for r in rows if r.place == 7] == [("three", ["missing:y"])]
    found = {r.call_id: r for r in rows if r.place < 7}
    assert {i: r.step for i, r in found.items()} == {"a": 0, "b": 1, "c": 2, "p": None, "q": None, "n": 0, "m": 0}
    assert (found["a"].result, found["a"].repeated, found["b"].result) == ("three", 0, None)
    assert found["a"].problems == ["type:y", "unknown:z"]
    assert found["c"].problems == []
    assert found["n"].problems == ["unknown tool"]
    assert found["m"].problems == ["malformed", "missing:x", "missing:y"]
    assert found["a"].call_json == json.dumps(calls[2], sort_keys=True, separators=(",", ":"))
    assert linked_calls(messages.limit(0), tools).collect() == []


def test_calls_without_identifiers_or_with_used_ones_are_all_kept(spark):
    # Made-up chat turns.
    def calls(*given):
        return json.dumps([{"name": "add", "arguments": {"x": x}} | ({"id": i} if i else {}) for i, x in given])

    messages = [
        ("k", 1, calls(("call_0", 1), (None, 2), (None, 3)), None, None),
        ("k", 2, None, "call_0", "one"),
        ("k", 3, calls(("call_0", "$call_0")), None, None),
        ("k", 5, calls(("call_0", 5), ("call_1", "$call_0")), None, None),
        ("k", 5, calls(("call_0", 5), ("call_1", "$call_0")), None, None),
        ("k", 5, calls(("call_0", 6)), None, None),
        ("k", 6, None, "call_0", "five"),
        ("k", None, calls((None, 7)), None, None),
    ]
    table = spark.createDataFrame(messages, "conv_id string, turn long, tool_calls string, tool_call_id string, text string")
    tools = spark.createDataFrame([("add", "x", "number", True)], "name string, parameter string, type string, required boolean")
    found = [
        (r.turn, r.place, json.loads(r.call_json)["arguments"]["x"], r.result, r.step, r.repeated, r.problems)
        for r in linked_calls(table, tools).collect()
    ]
    assert sorted(found, key=lambda r: (r[0] or 0, r[1], str(r[2]))) == [
        (None, 0, 7, None, 0, 0, []),
        (1, 0, 1, "one", 0, 0, []),
        (1, 1, 2, None, 0, 0, []),
        (1, 2, 3, None, 0, 0, []),
        (3, 0, "$call_0", None, 1, 0, []),
        (5, 0, 5, "five", 0, 1, []),
        (5, 0, 6, "five", 0, 0, []),
        (5, 1, "$call_0", None, 1, 1, []),
    ]
