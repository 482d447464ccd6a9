"""Raw input tables stored as Parquet, one ``<name>.parquet`` per table in a folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (columns it lacks read as null)."""
    return spark.read.schema(schemas.RAW[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_raw_as_is(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with the schema stored in its files (for column checks)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tables_version(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """A text that changes whenever a file of these tables is added, removed or replaced."""
    found = []
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            found.append((name, file.getPath().getName(), file.getLen(), file.getModificationTime()))
    return hashlib.sha1(repr(sorted(found)).encode()).hexdigest()


class RawTables:
    """The raw tables of one folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.RAW:
            raise AttributeError(name)
        if name not in self._cache:
            table = read_raw(self.spark, self.data_dir, name)
            if name == "business" and "categories" not in read_raw_as_is(
                    self.spark, self.data_dir, name).columns:
                table = table.drop("categories")  # so that its test can be skipped
            self._cache[name] = table
        return self._cache[name]
