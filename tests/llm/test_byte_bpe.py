"""Token ids against the tiktoken library, and exact round trips."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shopsight.llm.byte_bpe import SPLIT_PATTERN, ByteBPE, decode_documents, encode_documents, read_ranks

RANKS_PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(RANKS_PATH), reason="TOKENIZER_DIR names no rank files")


@pytest.fixture(scope="module")
def coders():
    ranks = read_ranks(RANKS_PATH)
    return ByteBPE(ranks), tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=80) | st.text("abcde 'st\n\t09éß", max_size=200))
def test_ids_equal_tiktoken(coders, text):
    own, library = coders
    ids = own.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
    assert own.decode(ids) == text.encode()


def test_a_very_long_piece(coders):
    own, library = coders
    text = "abracadabra" * 20_000
    assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_many_new_pieces_take_little_memory(coders):
    own, letters = ByteBPE(coders[0].ranks), random.Random(1)
    texts = [" ".join("".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(100)) for _ in range(2000)]
    tracemalloc.start()
    try:
        for text, ids in zip(texts, own.encode_all(texts), strict=True):
            assert own.decode(ids) == text.encode()
        assert tracemalloc.get_traced_memory()[1] < 130_000_000
    finally:
        tracemalloc.stop()


def test_tables_round_trip(documents, prose):
    texts = {1: None, 2: "", 3: "<|endoftext|> naïve 日本", 4: prose(1, 500)}
    encoded = encode_documents(documents(list(texts.items())), RANKS_PATH)
    decoded = {r.doc_id: bytes(r.bytes).decode() for r in decode_documents(encoded, RANKS_PATH).collect()}
    assert decoded == {i: text or "" for i, text in texts.items()}
    assert encode_documents(documents([]), RANKS_PATH).collect() == []
