"""Headered CSV weather feeds, bound by trimmed column name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns each feed must carry, by trimmed header name.
TEMPERATURE_COLUMNS = ["station_id", "date", "min", "max"]
PRECIPITATION_COLUMNS = ["station_id", "date", "precipitation"]


def files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files at ``path`` that are not empty, grouped by their first line.

    Files and headers come to the driver, which lists the files for any read anyway.
    """
    lines = (spark.read.text(path).where(F.col("_metadata.file_block_start") == 0)
             .select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("at")))
    first = lines.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    groups = first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))
    return {r.header: r.files for r in groups.orderBy("header").collect()}


def read_headered_csv(spark: SparkSession, path: str, required: list[str]) -> DataFrame:
    """Every value as text, in the columns ``required``, found by each file's own trimmed header.

    Spark takes one order of columns for all files of a read. So files are read in groups of
    the same header, whose columns are picked by name. Files may differ in the order of
    columns and hold further ones. A file without a required column fails the read, and the
    error names it; so does a missing path.
    """
    groups = files_by_header(spark, path)
    if not groups:
        raise ValueError(f"{path}: no file with a header")
    parts = []
    for files in groups.values():
        raw = spark.read.option("header", True).option("inferSchema", False).option("mode", "FAILFAST").csv(files)
        trimmed = raw.toDF(*[c.strip() for c in raw.columns])
        missing = [c for c in required if c not in trimmed.columns]
        if missing:
            raise ValueError(f"{files[0]}: missing header(s) {missing}")
        parts.append(trimmed.select(*required))
    return reduce(DataFrame.unionByName, parts)


def read_weather_csv(spark: SparkSession, temperature_path: str,
                     precipitation_path: str) -> DataFrame:
    """Both feeds stacked: feed, station_id, date, value_a, value_b (all text)."""
    temp = read_headered_csv(spark, temperature_path, TEMPERATURE_COLUMNS)
    prec = read_headered_csv(spark, precipitation_path, PRECIPITATION_COLUMNS)
    stacked = (temp.select(F.lit("temperature").alias("feed"), "station_id", "date",
                           F.col("min").alias("value_a"), F.col("max").alias("value_b"))
               .unionByName(prec.select(F.lit("precipitation").alias("feed"), "station_id", "date",
                                        F.col("precipitation").alias("value_a"),
                                        F.lit(None).cast("string").alias("value_b"))))
    # An empty cell, quoted or not, reads as null.
    return stacked.select("feed", *[F.nullif(F.col(c), F.lit("")).alias(c)
                                    for c in ["station_id", "date", "value_a", "value_b"]])


def write_headered_csv(df: DataFrame, path: str, header_names: dict[str, str] | None = None,
                       files: int = 1) -> None:
    """Write a headered CSV, optionally renaming header cells (e.g. padded names)."""
    if header_names:
        df = df.select(*[F.col(c).alias(header_names.get(c, c)) for c in df.columns])
    (df.repartition(files).write.mode("errorifexists").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
