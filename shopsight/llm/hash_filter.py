"""A fixed-size filter of 64-bit hashes that tasks use before a join.

It answers "certainly not in the set" or "perhaps in the set", so rows that
cannot join are left out before they are shuffled; the join that follows
decides. Its size does not depend on how many hashes it holds: with very many
it lets more rows through, and no row is ever lost.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2**24 slots: 2 MB broadcast, 16 MB in each Python worker.
SLOT_BITS = 24

_open_filters: dict[str, np.ndarray] = {}


class HashFilter:
    """The slots taken by the hashes of a column."""

    def __init__(self, hashes: DataFrame, column: str):
        slot = F.shiftrightunsigned(F.col(column), 64 - SLOT_BITS)
        taken = (
            hashes.select(slot.alias("slot"))
            .groupBy(F.shiftright("slot", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
            .toArrow()
        )
        words = np.zeros(1 << (SLOT_BITS - 6), np.int64)
        words[taken["word"].to_numpy()] = taken["bits"].to_numpy()
        self._key = uuid.uuid4().hex
        self._shared: Broadcast = hashes.sparkSession.sparkContext.broadcast(words.tobytes())

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the unsigned hashes may be in the set."""
        slots = _open_filters.get(self._key)
        if slots is None:
            while len(_open_filters) > 3:
                _open_filters.pop(next(iter(_open_filters)))
            bits = np.unpackbits(np.frombuffer(self._shared.value, np.uint8), bitorder="little")
            slots = _open_filters[self._key] = bits.view(bool)
        return slots[hashes >> np.uint64(64 - SLOT_BITS)]
