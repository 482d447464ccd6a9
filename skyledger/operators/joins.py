"""Joins with a checked broadcast side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a dimension-like side may have to be broadcast to every task
# (about 40 MB of 22-character ids as a hashed relation).
BROADCAST_ROW_LIMIT = 1_000_000


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 small_rows: int | None = None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join, broadcasting ``small`` only when its counted size is within ``limit``.

    Beyond the limit the join is left to Spark as a shuffle join, where AQE
    splits skewed partitions (a hot listing or author) and may still switch to
    a broadcast at run time.
    """
    rows = small.count() if small_rows is None else small_rows
    side = F.broadcast(small) if rows <= limit else small
    return big.join(side, on, how)
