"""Reproducible random numbers: a hash of (seed, stream name, row number).

``rand(seed)`` depends on how rows are split into partitions; hashing the row's
own number gives the same value on any cluster and any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_int(seed: int, stream: str, row, n) -> Column:
    """An integer uniform in 1..n, independent across ``stream`` names and rows."""
    row = F.col(row) if isinstance(row, str) else row
    n = F.lit(n) if isinstance(n, int) else n
    h = F.xxhash64(F.lit(int(seed)), F.lit(stream), row)
    # pmod of a 64-bit hash; the bias is below n / 2**63.
    return (F.pmod(h, n.cast("long")) + 1).cast("long")
