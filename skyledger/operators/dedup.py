"""Exact-repeat removal.

Raw exports repeat whole rows; rows equal in their natural key are copies, so
hashing on the key alone removes repeats with a narrower shuffle key than the
whole row. Partial aggregation before the shuffle keeps a hot key cheap.
"""

from pyspark.sql import DataFrame


def drop_repeats(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per natural key (or per whole row when no key is given).

    Callers project to the columns they need first, so the shuffle carries
    only those columns.
    """
    return df.dropDuplicates(key) if key else df.distinct()
