"""Sets of 64-bit hashes as bitmaps of fixed size.

A task asks whether a hash may be in the set before it shuffles a row for it. Hashes that share a bit with a member pass
needlessly, but no member is missed. The size doesn't depend on the data, so the bitmap can be sent to every task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a bitmap, as a power of two: 16 MB.
MAP_BITS = 27


def bitmap(hashes: DataFrame, column: str) -> np.ndarray:
    """The set of the hashes in a column, told by their first MAP_BITS bits, as 64-bit blocks."""
    block = F.shiftrightunsigned(column, 64 - MAP_BITS + 6)
    bit = F.expr(f"shiftleft(1L, cast((`{column}` >>> {64 - MAP_BITS}) & 63 as int))")
    blocks = hashes.groupBy(block.alias("block")).agg(F.bit_or(bit).alias("bits")).toArrow()
    found = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    found[blocks["block"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)
    return found


def may_contain(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the set."""
    bit = hashes >> np.uint64(65 - (64 * len(found)).bit_length())
    return (found[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
