"""A filter of fixed size for keys that occur in another table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 27


class KeyFilter:
    """Tells keys that may occur in a table from keys that don't; never misses one that does.

    It takes 2 ** bits / 8 bytes (16 MB) whatever the table's size, so that it can be sent to every
    task. The more keys it holds, the fewer it rules out.
    """

    def __init__(self, keys: DataFrame, bits: int = FILTER_BITS) -> None:
        """`keys` has one long column, `key`; nulls are ignored."""
        slot = F.col("key").bitwiseAND(F.lit((1 << bits) - 1))
        cell, bit = F.shiftright(slot, 6).cast("int"), F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
        found = keys.filter("key is not null").groupBy(cell.alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self.mask = np.uint64((1 << bits) - 1)
        cells = np.zeros(1 << bits - 6, dtype="uint64")
        cells[found["cell"].to_numpy()] = found["bits"].to_numpy().view("uint64")
        self.shared = keys.sparkSession.sparkContext.broadcast(cells)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """For an array of unsigned 64-bit keys, whether each may be in the table."""
        slots = keys & self.mask
        return (self.shared.value[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)
