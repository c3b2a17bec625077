"""Key filters that several corpus operators share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.config import materialize

#: Bits of a key filter (2 MB), whatever the number of keys.
FILTER_BITS = 1 << 24
#: Keys that are sent to every task at most (8 MB); more are joined by a shuffle.
SENT_KEYS = 1_000_000


def join_side(keys: DataFrame) -> DataFrame:
    """64-bit keys, written and counted, to join with; few ones are broadcast, so that the other side stays in place."""
    keys = materialize(keys)
    return F.broadcast(keys) if keys.count() <= SENT_KEYS else keys


def key_filter(keys: DataFrame, key: Column) -> np.ndarray:
    """A bitmap of 64-bit keys, of the same size for any number of keys.

    A clear bit proves that a key is absent. A set bit may be a coincidence, so what
    passes the filter is still joined with the keys.
    """
    slot = F.pmod(key, F.lit(FILTER_BITS))
    words = (
        keys.select((slot / 64).cast("int").alias("word"), F.expr("1L").alias("one"), (slot % 64).cast("int").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or(F.call_function("shiftleft", F.col("one"), F.col("bit"))).alias("bits"))
        .collect()  # at most FILTER_BITS / 64 rows
    )
    out = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    for word, bits in words:
        out[word] = bits
    return out.view(np.uint64)


def may_contain(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys.astype(np.uint64, copy=False) & np.uint64(FILTER_BITS - 1)
    return (bitmap[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
