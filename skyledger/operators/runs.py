"""Maximal runs of consecutive days (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_runs(days: DataFrame, group: list[str], day: str, start: str = "run_start",
                     end: str = "run_end") -> DataFrame:
    """Collapse distinct days into maximal runs of consecutive days per group.

    Within a group, day minus its row number is constant along a run. The
    window is partitioned by the group; callers pass groups of bounded size
    (stations, feeds) or a single calendar of bounded length.
    """
    w = Window.partitionBy(*group).orderBy(day) if group else Window.orderBy(day)
    tagged = days.withColumn("_run", F.date_sub(F.col(day), F.row_number().over(w).cast("int")))
    return (tagged.groupBy(*group, "_run")
            .agg(F.min(day).alias(start), F.max(day).alias(end),
                 F.count(F.lit(1)).alias("days"))
            .drop("_run"))


def missing_day_runs(present: DataFrame, group: list[str], day: str) -> DataFrame:
    """Runs of days absent from ``present`` within each group's own first..last span.

    Works from the present days alone: each present day and the next present
    day of its group bound a gap when they are more than one day apart, so no
    calendar has to be generated.
    """
    w = Window.partitionBy(*group).orderBy(day)
    nxt = present.select(*group, day, F.lead(day).over(w).alias("_next"))
    gaps = nxt.where(F.datediff("_next", day) > 1)
    return gaps.select(*group, F.date_add(day, 1).alias("gap_start"),
                       F.date_sub("_next", 1).alias("gap_end"),
                       (F.datediff("_next", day) - 1).cast("long").alias("days"))
