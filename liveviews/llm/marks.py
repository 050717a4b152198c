"""Bit tables of fixed size that let a scan skip what cannot match.

A table marks the places of a set of 64-bit keys. It never misses a marked key
and lets few others through, so a scan can drop the rest before a shuffle and
leave the exact decision to the join or count that follows. Its size does not
depend on the data; only its precision does.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_marks(keys: DataFrame, key: str, bits: int = 27) -> Broadcast:
    """Table of 2**``bits`` bits with the places of ``keys`` marked. At most
    2**(bits - 6) rows of 16 bytes reach the driver."""
    place = F.col(key).bitwiseAND(F.lit((1 << bits) - 1))
    bit = F.expr(f"shiftleft(1L, cast(`{key}` & 63 as int))")
    cells = keys.select(F.shiftright(place, 6).cast("int").alias("cell"), bit.alias("bit"))
    found = cells.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << (bits - 6), dtype=np.uint64)
    table[found["cell"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(table)


def is_marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's place is marked."""
    place = keys.view(np.uint64) & np.uint64(len(table) * 64 - 1)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
