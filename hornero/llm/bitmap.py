"""A bitmap of hashes that is small enough for every task, whatever it stands for.

It may hold hashes that were never put in, so what it lets through is compared exactly afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

#: A bitmap takes 4 MB, however many hashes it holds.
BITS = 25


def fill_bitmap(hashes: DataFrame) -> np.ndarray:
    """Bitmap of the column ``hash`` (long), as 64-bit words."""
    slot = F.shiftrightunsigned("hash", 64 - BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - BITS}) & 63 as int))")
    filled = hashes.groupBy(F.shiftrightunsigned(slot, 6).alias("place")).agg(F.bit_or(bit).alias("bits"))
    table = filled.toPandas()
    bitmap = np.zeros(1 << (BITS - 6), np.uint64)
    bitmap[table["place"].to_numpy(np.int64)] = table["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes (unsigned) the bitmap may hold."""
    slots = hashes >> np.uint64(64 - BITS)
    return (bitmap[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)
