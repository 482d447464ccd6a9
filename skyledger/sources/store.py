"""Warehouse table store: immutable snapshots plus an append-only commit log.

Every write goes to a fresh folder ``<root>/<table>/build=<id>``; only after
all tables of a build are written is one row per table appended to
``<root>/_commits``. A commit either *replaces* a table (a full build) or
*appends* a delta to it (an incremental merge or a streaming batch). A table
reads as its newest replacing snapshot plus every later appended delta, so:

* a build that stops part way is never seen (it has no commit rows);
* a rerun produces a new identical snapshot instead of duplicating rows;
* appends never rewrite earlier data, and nothing is ever deleted (retiring
  old snapshots is left to the operator's retention policy).

A commit may carry a ``tag`` (e.g. a streaming batch id) so a replayed step
can see that it already committed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = ("build_id string, table_name string, row_count bigint, mode string, "
                 "tag string")


class WarehouseMissing(RuntimeError):
    """No committed snapshot exists in the store."""


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_build_id(self) -> str:
        now = time.time_ns()
        return (time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 10**9))
                + f"{now % 10**9:09d}-" + uuid.uuid4().hex[:8])

    def path(self, name: str, build_id: str) -> str:
        return f"{self.root}/{name}/build={build_id}"

    def write(self, build_id: str, name: str, df: DataFrame, *, cluster_by: list[str] | None = None,
              partition_by: list[str] | None = None, sort_by: list[str] | None = None) -> int:
        """Write one table (or delta) of a build and return its row count.

        ``cluster_by`` range-partitions rows on those columns so each file holds a
        narrow key range (row-group statistics then skip files on range lookups);
        ``sort_by`` orders rows within each file. The count is read back from the
        written files' footers, which needs no pass over the data.
        """
        if cluster_by:
            df = df.repartitionByRange(*cluster_by)
        if sort_by:
            df = df.sortWithinPartitions(*sort_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        path = self.path(name, build_id)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).count()

    def commit(self, build_id: str, row_counts: dict[str, int], mode: str = "replace",
               tag: str | None = None, replaced: tuple[str, ...] = ()) -> None:
        """Make a build's tables visible together; those in ``replaced`` replace whatever ``mode`` says."""
        rows = [(build_id, name, int(count), "replace" if name in replaced else mode, tag)
                for name, count in row_counts.items()]
        (self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists")
         .parquet(f"{self.root}/_commits/build={build_id}"))

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits")
        except AnalysisException:
            return None

    def has_tag(self, tag: str) -> bool:
        commits = self._commits()
        return commits is not None and not commits.where(F.col("tag") == tag).isEmpty()

    def tag_of(self, name: str) -> str | None:
        """The tag of the commit that last replaced a table."""
        commits = self._commits()
        if commits is None:
            return None
        own = commits.where((F.col("table_name") == name) & (F.col("mode") == "replace"))
        return own.agg(F.max_by("tag", "build_id")).first()[0]

    def latest_build(self) -> str | None:
        """Newest build that replaced tables (the base of every table's current state)."""
        commits = self._commits()
        if commits is None:
            return None
        row = commits.where(F.col("mode") == "replace").agg(F.max("build_id").alias("b")).first()
        return row["b"] if row else None

    def snapshots(self, name: str) -> list[str]:
        """Build ids making up a table: its newest replacement and later appends."""
        commits = self._commits()
        if commits is None:
            return []
        # The commit log has one row per table per build: a small, bounded table.
        rows = (commits.where(F.col("table_name") == name)
                .select("build_id", "mode").distinct().orderBy("build_id").collect())
        ids: list[str] = []
        for r in rows:
            if r["mode"] == "replace":
                ids = [r["build_id"]]
            else:
                ids.append(r["build_id"])
        return ids

    def read(self, name: str, build_id: str | None = None) -> DataFrame:
        """A table as committed (or one uncommitted build's files, by ``build_id``)."""
        ids = [build_id] if build_id else self.snapshots(name)
        if not ids:
            raise WarehouseMissing(f"no committed table {name!r} under {self.root}")
        paths = [self.path(name, b) for b in ids]
        if len(paths) == 1:
            return self.spark.read.option("basePath", paths[0]).parquet(paths[0])
        # One scan over all parts, however many deltas were appended.
        return self.spark.read.option("basePath", f"{self.root}/{name}").parquet(*paths).drop("build")

    def exists(self, name: str) -> bool:
        return bool(self.snapshots(name))
