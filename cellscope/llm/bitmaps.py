"""Sets of 64-bit hashes as bitmaps of one fixed size.

A bitmap goes to every task however large its set is.  It never misses a
member; in a crowded one more strangers pass, and a join sorts them out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23


def bitmap(hashes: DataFrame) -> np.ndarray:
    """The bitmap of the column ``hash``; at most ``BITS / 64`` numbers reach the driver."""
    rows = (hashes.select(F.pmod("hash", F.lit(BITS)).alias("place"))
            .groupBy((F.col("place") / 64).cast("int").alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, CAST(place % 64 AS int))")).alias("bits")).toArrow())
    out = np.zeros(BITS // 64, dtype=np.int64)
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return out


def members(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the set."""
    place = (hashes.view(np.int64) & (BITS - 1))
    return (bits[place >> 6] >> (place & 63)) & 1 > 0
