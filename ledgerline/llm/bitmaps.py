"""Fixed-size bitmaps of 64-bit fingerprints, small enough to send to every task.

A bitmap never misses a fingerprint it was given. With more of them it lets more
others through, so what passes it must still be compared exactly; its size does
not grow with the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Bitmap:
    def __init__(self, words: np.ndarray) -> None:
        self._words = words
        self._shift = np.uint64(64 - 6 - (len(words).bit_length() - 1))

    def holds(self, values: np.ndarray) -> np.ndarray:
        places = values.astype(np.uint64, copy=False) >> self._shift
        return (self._words[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1) > 0


def bitmap(values: DataFrame, bits: int) -> Bitmap:
    """A bitmap of 2 ** `bits` bits over the one bigint column of `values`; NULLs are left out."""
    value = F.col(values.columns[0])
    place = F.shiftrightunsigned(value, 64 - bits)
    rows = (values.where(value.isNotNull())
            .groupBy(F.shiftright(place, 6).alias("word"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"),
                                          place.bitwiseAND(63).cast("int"))).alias("bits"))
            .toArrow())
    words = np.zeros(1 << (bits - 6), np.uint64)
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return Bitmap(words)
