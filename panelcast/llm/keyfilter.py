"""A bitmap of hashed keys that tasks use to drop rows that no join could match.

The bitmap has a fixed size, however many keys it holds. With more keys it lets more
rows pass, and the exact join behind it stays right.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 26


def build(keys: DataFrame, column: str) -> np.ndarray:
    """Bitmap (8 MB) of the low bits of a column of 64-bit keys.

    Spark builds it from parts of 32,768 slots; the driver only puts at most
    2,048 parts together.
    """
    slot = F.col(column).bitwiseAND(F.lit(SLOTS - 1)) + F.lit(1)
    parts = (
        keys.select(slot.alias("slot"))
        .groupBy(F.bitmap_bucket_number("slot").alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
        .collect()
    )
    bits = np.zeros(SLOTS // 8, np.uint8)
    for row in parts:
        chunk = np.frombuffer(bytes(row["bits"]), np.uint8)
        at = (row["part"] - 1) * len(chunk)
        bits[at : at + len(chunk)] = chunk
    return bits


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each 64-bit key whether the bitmap's keys may include it."""
    slot = keys & np.uint64(SLOTS - 1)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def matcher(keys: DataFrame, column: str) -> Callable[[str | Column], Column]:
    """A condition on a column of 64-bit keys: whether ``keys`` may include each."""
    bits = keys.sparkSession.sparkContext.broadcast(build(keys, column))

    @F.pandas_udf("boolean")
    def may_match(found: pd.Series) -> pd.Series:
        return pd.Series(may_hold(bits.value, found.to_numpy(np.int64).view(np.uint64)))

    return may_match
