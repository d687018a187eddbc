"""Bit filters of a fixed size, built by Spark and sent to every task.

A filter never grows with the data, so it can always be broadcast. When the data outgrow
it, more keys pass by chance; whoever uses it confirms them exactly afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BITS = 26


def positions(hashes: np.ndarray, bits: int = DEFAULT_BITS) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def contains(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (words[places >> 6] >> (places & 63).astype(np.uint64)) & np.uint64(1) == 1


def collect_bits(places: DataFrame, column: str, bits: int = DEFAULT_BITS) -> np.ndarray:
    """The filter whose set bits are the values of `column`; at most 2**bits / 64 rows reach the driver."""
    one = F.lit(1).cast("long")
    words = places.groupBy(F.shiftright(column, 6).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", one, F.col(column).bitwiseAND(F.lit(63)).cast("int"))).alias("bits"))
    rows = words.toArrow()
    found = np.zeros(1 << (bits - 6), np.uint64)
    found[rows["word"].to_numpy()] = rows["bits"].to_numpy().astype(np.int64).view(np.uint64)
    return found
