"""A table of bits, always of the same size, that tells which hashed values are surely not in a set.

However large the set is, the table stays small enough for every task; a fuller one lets more
values through that aren't in the set, which costs time but no result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIEVE_BITS = 26


def sieve_of(rows: DataFrame) -> np.ndarray:
    """The table with a bit set for every ``slot``, a number of ``SIEVE_BITS`` bits."""
    bit = F.call_function("shiftleft", F.lit(1), (F.col("slot") % 8).cast("int"))
    found = rows.groupBy(F.shiftright("slot", 3).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    sieve = np.zeros(1 << SIEVE_BITS - 3, np.uint8)
    sieve[found["at"].to_numpy()] = found["bits"].to_numpy()
    return sieve


def passes(sieve: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Which of the slots are set."""
    return sieve[slots >> slots.dtype.type(3)] >> (slots & slots.dtype.type(7)).astype(np.uint8) & 1 != 0
