"""Raw-table profiling and key checks: column profiles, repeated keys, required columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.text import strip_outer


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """One row per column: rows, null_rows, blank_rows (text only) and exact distinct values.

    All counts of a table come from one aggregation; the distinct counts are
    planned by Spark as one expand-and-aggregate pass over the table.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_null{i}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count_if(strip_outer(c) == "").alias(f"_blank{i}"))
        aggs.append(F.count_distinct(c).alias(f"_dist{i}"))
    row = df.agg(*aggs)
    entries = []
    for i, field in enumerate(df.schema.fields):
        blank = (F.col(f"_blank{i}") if isinstance(field.dataType, T.StringType)
                 else F.lit(None).cast("long"))
        entries.append(F.struct(F.lit(table).alias("table_name"),
                                F.lit(field.name).alias("column_name"),
                                F.col("_rows").alias("rows"), F.col(f"_null{i}").alias("null_rows"),
                                blank.alias("blank_rows"), F.col(f"_dist{i}").alias("distinct_values")))
    return row.select(F.inline(F.array(*entries)))


def repeated_keys(df: DataFrame, table: str, key) -> DataFrame:
    """Keys found in more than one row, with the number of different whole rows among them.

    Counting rows per key is one partially aggregated pass; only the rows of
    repeated keys (a small share) are then compared whole.
    """
    keyed = df.withColumn("_key", key)
    counts = (keyed.where(F.col("_key").isNotNull()).groupBy("_key")
              .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1))
    whole = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    repeated = keyed.join(counts.select("_key"), "_key", "left_semi")
    distinct_rows = repeated.groupBy("_key").agg(F.count_distinct(whole).alias("distinct_rows"))
    return (counts.join(distinct_rows, "_key")
            .select(F.lit(table).alias("table_name"), F.col("_key").alias("key_value"),
                    F.col("rows").cast("long"), F.col("distinct_rows").cast("long")))


def required_column_report(df: DataFrame, table: str, needed: list[str],
                           required: list[str]) -> DataFrame:
    """Per needed column: present, non_null_rows, finding (required and absent or empty)."""
    present = [c for c in needed if c in df.columns]
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in present]) if present else None
    row = counts.first() if counts is not None else None
    out = []
    for c in needed:
        n = int(row[c]) if (row is not None and c in present) else 0
        is_present = c in present
        finding = c in required and (not is_present or n == 0)
        out.append((table, c, is_present, n, finding))
    return df.sparkSession.createDataFrame(
        out, "table_name string, column_name string, present boolean, non_null_rows bigint, "
             "finding boolean")
