"""Gap-free day sequences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def day_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "day") -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included.

    Built from ``spark.range`` so the rows are generated in parallel; the row
    count is the number of days, known before the job runs.
    """
    if start > end:
        raise ValueError(f"empty day range: {start} after {end}")
    days = (end - start).days + 1
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def days_between(df: DataFrame, group: list[str], start: str, end: str, name: str) -> DataFrame:
    """Explode each group's [start, end] span into one row per day (spans are bounded)."""
    return df.select(*group, F.explode(F.sequence(F.col(start), F.col(end),
                                                  F.expr("INTERVAL 1 DAY"))).alias(name))
