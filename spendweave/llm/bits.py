"""Bit tables of a fixed size, with which tasks leave out rows that a later join would drop anyway.

A table can let too much through, never too little, and its size doesn't depend on the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A table has 2^BITS bits, in words of 64; a key's first BITS bits name its place.
BITS = 24


def bit_table(keys: DataFrame) -> np.ndarray:
    """A bit table that holds all values of the column `key`, and by chance some others."""
    rows = (keys.groupBy(F.shiftrightunsigned("key", 70 - BITS).alias("slot"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - BITS}) & 63 AS int))")).alias("bits"))
            .toArrow())
    table = np.zeros(1 << (BITS - 6), np.int64)
    table[rows.column("slot").to_numpy()] = rows.column("bits").to_numpy()
    return table.view(np.uint64)


def held_by(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys (unsigned 64 bits) the table lets through."""
    bit = (keys >> np.uint64(64 - BITS)) & np.uint64(63)
    return (table[(keys >> np.uint64(70 - BITS)).astype(np.int64)] >> bit) & np.uint64(1) > 0
