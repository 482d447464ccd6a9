"""Data-quality checks that return findings as DataFrames.

Each check is one pass (or one shuffle) over its table, so it can run on the
full warehouse before anything is written: not-null findings from one scan,
uniqueness findings from one aggregation over all key columns together, and
foreign-key findings from anti-joins against the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINDINGS_SCHEMA = "rule string, table_name string, column_name string, value string, rows bigint"


def null_columns(df: DataFrame, columns: list[str]):
    """Array of the names of ``columns`` that are null in the row."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))


def not_null_findings(df: DataFrame, table: str, columns: list[str], row_id) -> DataFrame:
    """One finding per (column, row id) with a null in a required column."""
    hits = (df.select(F.explode(null_columns(df, columns)).alias("column_name"),
                      row_id.cast("string").alias("value")))
    return (hits.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit("not_null").alias("rule"), F.lit(table).alias("table_name"),
                    "column_name", "value", "rows"))


def unique_findings(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One finding per (column, value) that occurs in more than one row; nulls are skipped."""
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v"))
                      for c in columns])
    exploded = df.select(F.inline(pairs)).where(F.col("v").isNotNull())
    counted = exploded.groupBy("c", "v").agg(F.count(F.lit(1)).alias("rows"))
    return (counted.where(F.col("rows") > 1)
            .select(F.lit("unique").alias("rule"), F.lit(table).alias("table_name"),
                    F.col("c").alias("column_name"), F.col("v").alias("value"), "rows"))


def foreign_key_violations(fact: DataFrame, dims: dict[str, DataFrame],
                           row_id: str = "review_id") -> DataFrame:
    """Fact rows whose non-null key has no row in its dimension: row id, column, value.

    ``dims`` maps a fact key column to the dimension DataFrame that holds it.
    Dimensions are small next to the fact; Spark (with AQE) broadcasts them when
    their measured size allows and shuffles otherwise.
    """
    parts = []
    for column, dim in dims.items():
        keys = dim.select(F.col(column).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        missing = (fact.where(F.col(column).isNotNull())
                   .join(keys, fact[column] == keys["_k"], "left_anti")
                   .select(F.col(row_id).alias(row_id), F.lit(column).alias("column_name"),
                           F.col(column).cast("long").alias("value")))
        parts.append(missing)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_findings(fact: DataFrame, dims: dict[str, DataFrame], table: str = "fact_reviews",
                         row_id: str = "review_id") -> DataFrame:
    v = foreign_key_violations(fact, dims, row_id)
    return (v.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit("foreign_key").alias("rule"), F.lit(table).alias("table_name"),
                    "column_name", F.col("value").cast("string").alias("value"), "rows"))


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: column_name, null_rows, total_rows (one aggregation pass)."""
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    row = df.agg(*aggs)
    stacked = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows"))
                        for i, c in enumerate(columns)])
    return row.select(F.inline(stacked), F.col("_total").alias("total_rows"))
