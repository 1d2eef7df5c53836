"""Whole texts as numpy arrays: words, their hashes and hashes of word sequences.

The helpers work on the UTF-8 bytes of an Arrow string column, many rows at a
time. Every separator used here is an ASCII character and every byte of a
longer code point counts as part of a word, so splitting bytes gives the same
words as splitting code points. A null text counts as empty.

``text_blocks`` cuts a column into blocks of about ``BLOCK_BYTES``, which bounds
the working memory whatever the batch size; one text is never cut, so a single
huge text needs about 60 bytes of memory a byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_ODD_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_ODD_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and the code that each byte is hashed by."""

    is_word: np.ndarray
    codes: np.ndarray


def alphabet(separators: bytes, fold_case: bool = False) -> Alphabet:
    """Words are runs of bytes outside ``separators``; A-Z hash as a-z with ``fold_case``."""
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    codes = _BYTE_CODES.copy()
    if fold_case:
        codes[65:91] = codes[97:123]
    return Alphabet(is_word, codes)


WHITE_SPACE = b" \t\n\v\f\r"
SPACED_WORDS = alphabet(WHITE_SPACE)
FOLDED_SPACED_WORDS = alphabet(WHITE_SPACE, fold_case=True)
LINES = alphabet(b"\n")
#: Digits, letters and everything outside ASCII.
FOLDED_ALPHANUMERIC_WORDS = alphabet(
    bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True
)


@dataclass(frozen=True)
class Block:
    """Rows ``first`` to ``first + len(offsets) - 1`` of a column: row i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES, block_rows: int = 1 << 16) -> Iterator[Block]:
    """The column's rows in order, in blocks of whole texts and at most ``block_rows`` rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + block_rows, len(column))
        start = offsets[first]
        yield Block(first, data[start : offsets[last]], offsets[first : last + 1] - start)
        first = last


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``size`` of each."""
    global _powers
    if len(_powers[0]) < size:
        size = max(size, 2 * BLOCK_BYTES)
        tables = []
        for base in (_ODD_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if size > 16 * BLOCK_BYTES:
            return tables[0], tables[1]
        _powers = tables[0], tables[1]
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the result."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


@dataclass(frozen=True)
class Words:
    """The words of a block: byte ranges, hashes, and ``row_words``, where each row's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    row_words: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.row_words)


def words_of(block: Block, kind: Alphabet) -> Words:
    """Every word of every row of the block, none reaching over a row's end."""
    data, size = block.data, len(block.data)
    inside = kind.is_word[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    borders = block.offsets[1:-1]
    borders = borders[(borders > 0) & (borders < size)]
    opens[borders] = inside[borders]
    closes[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _power_tables(size + 1)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(kind.codes[data] * up[:size], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, block.offsets))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` words from each word on; rows are not kept apart."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = total * np.uint64(_ODD_BASE) + hashes[k : k + count]
    return mix(total)


def windows_inside_rows(row_words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows of ``length`` words that lie inside one row, and their rows."""
    counts = np.maximum(0, np.diff(row_words) - length + 1)
    rows = np.repeat(np.arange(len(counts)), counts)
    skipped = row_words[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1]))
    return np.arange(len(rows)) + skipped[rows], rows


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over each row's range."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]
