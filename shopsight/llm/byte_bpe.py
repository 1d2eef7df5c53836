"""Byte-level BPE: texts to token ids by a table of merge ranks, and back.

A text is cut into pieces by the split pattern, and each piece is merged on its
own: always the pair of neighbours whose merged token has the lowest rank, the
leftmost first. The pairs wait in a queue with one bucket of positions per rank.
A two-level bitmap tells which buckets hold something, so the next rank is
found by two find-first-set steps. The parts of the piece form a linked list;
a merge changes two pairs and leaves their old queue entries behind, which are
skipped when they come up. A piece of n bytes so costs about n log n whatever
its shape, also where a text without spaces is one piece of a million bytes.

Pieces repeat, so every Python worker remembers the tokens of those it has met.
The short pieces that are new in a batch of texts share one queue: their lists lie
in one array, and a bucket is emptied with array operations, one merge in each
piece at a time. Pieces don't touch, so each is merged in its own order all the same.

A null text counts as empty. Any ids that the table holds decode; undecodable
bytes are kept as they are.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush, heappushpop
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Contractions, then letters, digits or other marks with one space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A worker forgets its pieces once they have this many characters.
REMEMBERED_CHARS = 4_000_000
#: Bytes, about, of the new pieces that are merged together. The shared queue takes some 50 bytes of memory for each.
MERGED_AT_ONCE = 1_000_000
#: Bytes of a piece that shares a queue with others.
SHORT_PIECE = 64
#: A word of the queue's bitmap has a bit for each of 256 ranks.
WORD_BITS = 8
WORD_MASK = (1 << WORD_BITS) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """The merge ranks of a ``.tiktoken`` file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBPE:
    """Encoder and decoder of one table of merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        size = max(ranks.values(), default=0) + 1
        self.tokens: list[bytes] = [b""] * size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._words = [0] * ((size >> WORD_BITS) + 1)
        self._pairs, self._merged = self._pair_table()
        self._numbers, self._encoded = _Numbers(), []

    def _pair_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of tokens that make up a third, as one sorted number each, and the rank of that token."""
        size, rank_of = len(self.tokens), self.ranks.get
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = rank_of(token[:cut]), rank_of(token[cut:])
                if left is not None and right is not None:
                    pairs[left * size + right] = rank
        keys = np.array(sorted(pairs), np.int64)
        # A pair that isn't in the table is looked up as the one after the last.
        return np.append(keys, -1), np.array([*map(pairs.get, keys.tolist()), -1], np.int32)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each pair makes up, or -1."""
        key = left.astype(np.int64) * len(self.tokens) + right
        place = np.searchsorted(self._pairs[:-1], key)
        return np.where((self._pairs[place] == key) & (left >= 0) & (right >= 0), self._merged[place], np.int32(-1))

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        ranks = self.ranks
        whole = ranks.get(piece)
        if whole is not None:
            return [whole]
        size = len(piece)
        rank_of = ranks.get
        # Past either end of the piece these give empty slices, which have no rank.
        after, before = [*range(1, size + 1), 0], list(range(-1, size))
        pair = [rank_of(piece[i : i + 2], -1) for i in range(size - 1)]
        pair.append(-1)

        # The queue: each rank's first position, a heap of its others, a bit for
        # each rank that has any, and a bit for each word that has bits.
        first: dict[int, int] = {}
        others: dict[int, list[int]] = {}
        words, filled = self._words, 0  # all zero again once the queue is empty
        added = enumerate(pair)
        while True:
            for position, rank in added:
                if rank < 0:
                    continue
                if rank in first:
                    heappush(others.setdefault(rank, []), position)
                else:
                    first[rank] = position
                    words[rank >> WORD_BITS] |= 1 << (rank & WORD_MASK)
                    filled |= 1 << (rank >> WORD_BITS)
            if not filled:
                break
            word = (filled & -filled).bit_length() - 1
            bits = words[word]
            rank = word << WORD_BITS | (bits & -bits).bit_length() - 1
            left = first.pop(rank)
            if rank in others:
                waiting = others[rank]
                left = heappushpop(waiting, left)
                first[rank] = heappop(waiting)
                if not waiting:
                    del others[rank]
            else:
                words[word] = bits = bits & (bits - 1)
                if not bits:
                    filled &= filled - 1
            if pair[left] != rank:
                added = ()
                continue
            right = after[left]
            end = after[left] = after[right]
            before[end] = left
            previous = before[left]
            pair[right] = -1
            pair[left] = rank = rank_of(piece[left : after[end]], -1)
            pair[previous] = earlier = rank_of(piece[previous:end], -1)
            added = ((left, rank), (previous, earlier))
        ids, start = [], 0
        while start < size:
            ids.append(ranks[piece[start : after[start]]])
            start = after[start]
        return ids

    def merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of many short pieces, each as little-endian unsigned 32-bit integers."""
        if not pieces:
            return []
        # One list for all pieces, with an end mark (-1) after each of them.
        codes = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        owner = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths + 1)
        token = np.array([self.ranks.get(bytes([b]), -1) for b in range(256)], np.int32)[codes]
        token[np.cumsum(lengths + 1) - 1] = -1
        after, before = np.arange(1, len(token) + 1, dtype=np.int32), np.arange(-1, len(token) - 1, dtype=np.int32)
        pair = np.append(self._pair_ranks(token[:-1], token[1:]), np.int32(-1))

        buckets: dict[int, list[np.ndarray]] = {}
        words, filled = self._words, 0

        def add(places: np.ndarray, found: np.ndarray) -> Iterator[int]:
            """Put the places of each rank into its bucket; names the ranks."""
            order = np.argsort(found, kind="stable")
            order = order[np.searchsorted(found[order], 0) :]
            places, found = places[order], found[order]
            starts = np.flatnonzero(np.append(True, found[1:] != found[:-1])[: len(found)])
            ends = np.append(starts[1:], len(found))[: len(starts)]
            for rank, begin, end in zip(found[starts].tolist(), starts.tolist(), ends.tolist(), strict=True):
                buckets.setdefault(rank, []).append(places[begin:end])
                yield rank

        ranks = add(np.arange(len(pair), dtype=np.int32), pair)
        while True:
            for rank in ranks:
                words[rank >> WORD_BITS] |= 1 << (rank & WORD_MASK)
                filled |= 1 << (rank >> WORD_BITS)
            if not filled:
                break
            word = (filled & -filled).bit_length() - 1
            bits = words[word]
            rank = word << WORD_BITS | (bits & -bits).bit_length() - 1
            words[word] = bits & (bits - 1)
            if not words[word]:
                filled &= filled - 1

            left = np.sort(np.concatenate(buckets.pop(rank)))
            left = left[pair[left] == rank]
            own = owner[left]
            # A piece merges its leftmost pair; the others wait, since a lower rank may come first.
            first = np.append(True, own[1:] != own[:-1])[: len(own)]
            waiting, left = left[~first], left[first]
            right = after[left]
            end = after[right]
            previous = before[left]
            token[left], token[right] = rank, -1
            after[left], before[end] = end, left
            # The first piece has no end mark before it; its place -1 is the last one, which has no pair either.
            changed = np.concatenate([left, previous])
            pair[right] = -1
            pair[changed] = found = self._pair_ranks(token[changed], token[np.concatenate([end, left])])
            ranks = add(np.concatenate([changed, waiting]), np.append(found, np.full(len(waiting), rank, np.int32)))
        left_over = token >= 0
        ids = token[left_over].astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(owner[left_over], minlength=len(pieces)))
        return [ids[begin:end] for begin, end in zip([0, *ends.tolist()], ends.tolist(), strict=False)]

    def _encode_new(self) -> None:
        """Merge the pieces that have a number but no ids yet."""
        new = [piece.encode() for piece in self._numbers.new]
        self._numbers.new, self._numbers.new_chars = [], 0
        known = self.ranks.get
        ids = {i: struct.pack("<I", rank) for i, rank in enumerate(map(known, new)) if rank is not None}
        short = [i for i, piece in enumerate(new) if i not in ids and len(piece) <= SHORT_PIECE]
        groups = np.cumsum([len(new[i]) for i in short]) // MERGED_AT_ONCE
        for group in np.split(np.array(short, np.int64), np.flatnonzero(np.diff(groups)) + 1):
            own = group.tolist()
            ids |= zip(own, self.merge_short([new[i] for i in own]), strict=True)
        for i, piece in enumerate(new):
            if i not in ids:
                own = self.merge(piece)
                ids[i] = struct.pack(f"<{len(own)}I", *own)
        self._encoded += map(ids.__getitem__, range(len(new)))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        waiting = []
        for text in texts:
            waiting.append(np.fromiter(map(self._numbers.__getitem__, self._split(text)), np.int32))
            if self._numbers.new_chars > MERGED_AT_ONCE or self._numbers.chars > REMEMBERED_CHARS:
                yield from self._joined(waiting)
                waiting = []
        yield from self._joined(waiting)

    def _joined(self, texts: list[np.ndarray]) -> Iterator[bytes]:
        self._encode_new()
        for numbers in texts:
            yield b"".join(map(self._encoded.__getitem__, numbers.tolist()))
        if self._numbers.chars > REMEMBERED_CHARS:
            self._numbers, self._encoded = _Numbers(), []

    def encode(self, text: str) -> bytes:
        """The ids of one text."""
        return next(self.encode_all([text]))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class _Numbers(dict):
    """Numbers pieces in the order in which they are met."""

    def __init__(self):
        self.new: list[str] = []
        self.chars = self.new_chars = 0

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        self.chars += len(piece)
        self.new_chars += len(piece)
        return number


_coders: dict[str, ByteBPE] = {}


def _shared_coder(spark, ranks_path: str):
    """A function that gives each Python worker its coder for the ranks in a file that the driver reads."""
    with open(ranks_path, "rb") as file:
        content = file.read()
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
    key = hashlib.sha256(content).hexdigest()

    def coder() -> ByteBPE:
        if key not in _coders:
            _coders.clear()
            _coders[key] = ByteBPE(ranks.value)
        return _coders[key]

    return coder


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text, for every row."""
    coder = _shared_coder(docs.sparkSession, ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder()
        for batch in batches:
            encoded = own.encode_all(text.as_py() or "" for text in batch["text"])
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = [np.frombuffer(x, "<i4") for x in islice(encoded, len(part))]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids array<int>"
    )


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``bytes``, what the ``ids`` of every row stand for; null ids give no bytes."""
    coder = _shared_coder(encoded.sparkSession, ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder()
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = [own.decode(np.array(ids or [], "<u4").tobytes()) for ids in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(texts, pa.binary())], ["doc_id", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, bytes binary")


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Number and digest of every text's ids, and the digest of what they decode to.

    Encoding and decoding happen in one pass, so ids are not moved about.
    """
    coder = _shared_coder(docs.sparkSession, ranks_path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder()
        for batch in batches:
            out = []
            for ids in own.encode_all(text.as_py() or "" for text in batch["text"]):
                out.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(own.decode(ids)).hexdigest()))
            counts, encoded, decoded = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_tokens(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token digests of every row of ``documents``.

    ``tokenizer_dir`` holds the rank files; by default it is what the
    environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return token_digests(docs, os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
