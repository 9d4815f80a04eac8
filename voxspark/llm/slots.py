"""Sets of hashes as bitmaps of one fixed size, whatever the number of rows.

A hash is in the set if the bit of its slot is. Other hashes may share the slot, so a set can hold more than was
put into it, never less: it serves to leave out what can't matter, and an exact step follows.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 27
"""A bitmap takes 2 ** BITS / 8 bytes, 16 MB."""


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64((1 << BITS) - 1)).astype(np.int64)


def slot(key: Column) -> Column:
    """The slot of a hash that is stored as long, its lowest bits."""
    return key.bitwiseAND(F.lit((1 << BITS) - 1))


def slot_set(rows: DataFrame) -> Broadcast:
    """The values of column slot as a bitmap that every task can read."""
    at = F.col("slot") + 1
    parts = (rows.groupBy(F.bitmap_bucket_number(at).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")))
    found = np.zeros(1 << BITS - 3, np.uint8)
    for part, bits in parts.toLocalIterator():
        found[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return rows.sparkSession.sparkContext.broadcast(found)


def inside(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = slots(hashes)
    return found[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1
