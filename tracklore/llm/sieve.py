"""A size-bounded Bloom filter, built in Spark and probed with NumPy, for pre-filtering rows before a join."""

import operator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the filter at 2**22 64-bit words (32 MB).
_MAX_ADDRESS_BITS = 22
# The upper bits of a hash select a word. The six bits at each of these offsets select a bit within it.
_OFFSETS = (0, 6, 12, 18)


class BloomFilter:
    """A Bloom filter over a column of 64-bit hashes. The false positive rate rises beyond a few million entries."""

    def __init__(self, df: DataFrame, column: str):
        address_bits = min(max(df.count(), 1).bit_length(), _MAX_ADDRESS_BITS)
        address = (
            F.shiftrightunsigned(column, 64 - address_bits).cast("int").alias("address")
        )
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright({column}, {offset}) & 63))"
            for offset in _OFFSETS
        )
        nonzero_words = (
            df.groupBy(address).agg(F.bit_or(F.expr(mask)).alias("bits")).toArrow()
        )
        self._shift = np.uint64(64 - address_bits)
        self._words = np.zeros(1 << address_bits, np.uint64)
        self._words[nonzero_words["address"].to_numpy()] = (
            nonzero_words["bits"].to_numpy().view(np.uint64)
        )

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indexes of the hashes that the filter might contain. There are no false negatives."""
        words = self._words[(hashes >> self._shift).view(np.int64)]
        bits = (
            words >> (hashes >> np.uint64(offset) & np.uint64(63))
            for offset in _OFFSETS
        )
        return np.flatnonzero(reduce(operator.and_, bits) & np.uint64(1))
