"""A set of 64-bit hashes that may hold a few more than were put in, in a fixed amount of memory."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.core.broadcast import Broadcast

FILTER_BITS = 27


class HashFilter:
    """``2 ** bits`` bits, one of them set for each hash of the set.

    The size never grows with the data. A fuller set lets more strangers pass,
    so use it to save work, not to decide results.
    """

    def __init__(self, hashes: DataFrame, column: str, bits: int = FILTER_BITS):
        """The set of a table's column of longs. Each 64 bits are put together before they reach the driver."""
        self.bits = bits
        places = hashes.select(F.shiftrightunsigned(column, 64 - bits).alias("place"))
        bit = F.expr("shiftleft(1L, CAST(place % 64 AS INT))")
        words = places.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("set"))
        table = np.zeros(1 << max(0, bits - 6), np.int64)
        found = words.toArrow()
        table[found.column("word").to_numpy()] = found.column("set").to_numpy()
        self.words = table.view(np.uint64)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be in the set; never false for one that is."""
        place = hashes >> np.uint64(64 - self.bits)
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def shared_filter(hashes: DataFrame, column: str) -> Broadcast[HashFilter]:
    """A set of hashes for use in tasks."""
    return hashes.sparkSession.sparkContext.broadcast(HashFilter(hashes, column))
