"""Streaming review loads.

A file stream of raw reviews (a landing folder; late files are welcome) is
processed in micro-batches by a ``foreachBatch`` sink that writes through the
append-only table store:

* every batch commits its deltas with a tag naming the stream's checkpoint and
  the batch id, so a batch replayed after a failure sees its own commit and
  does nothing;
* review_ids already stored are dropped with an anti-join against the stored
  ids, so even a restart from a lost checkpoint adds no duplicates;
* nothing is dropped for lateness: a late review updates its day's totals.

Totals are stored as per-batch partial aggregates and summed on read, so no
batch ever rewrites earlier data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators.keys import with_dense_key
from skyledger.plans import warehouse
from skyledger.plans.reviews import counted_reviews, select_reviews
from skyledger.sources.store import TableStore, WarehouseMissing

# Files that wait are taken together up to this size. Each batch compares its reviews with all
# stored ids and commits several tables, so a batch for each small file would cost far more.
BATCH_BYTES = 2 << 30


def review_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                  batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Raw review files of ``folder`` (matching ``file_glob``) as a stream.

    A batch has up to ``batch_bytes`` of files, or one larger file.
    """
    return (spark.readStream.schema(schemas.REVIEW).option("pathGlobFilter", file_glob)
            .option("maxBytesPerTrigger", batch_bytes).parquet(folder))


def _stored_or_empty(store: TableStore, name: str, schema: str) -> DataFrame:
    try:
        return store.read(name)
    except WarehouseMissing:
        return store.spark.createDataFrame([], schema)


def _max_key(df: DataFrame, col: str) -> int:
    v = df.agg(F.max(col).alias("m")).first()["m"]
    return int(v) if v is not None else 0


class FactLoader:
    """foreachBatch handler appending facts (and optionally the wet/dry report parts)."""

    def __init__(self, dims: dict[str, DataFrame], sink: TableStore, stream_name: str,
                 with_report: bool = False):
        self.dims = dims
        self.sink = sink
        self.stream_name = stream_name
        self.with_report = with_report
        cal = dims["dim_date"].agg(F.min("full_date").alias("lo"),
                                   F.max("full_date").alias("hi")).first()
        self.start, self.end = cal["lo"], cal["hi"]
        self.listing_rows = dims["dim_restaurant"].count()

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        tag = f"{self.stream_name}#{epoch_id}"
        if self.sink.has_tag(tag):
            self.refresh()
            return
        rest = self.dims["dim_restaurant"]
        selected = select_reviews(batch, rest.select("business_id"), self.listing_rows)
        stored = _stored_or_empty(self.sink, "fact_reviews", schemas.FACT_REVIEWS.simpleString())
        seen_q = _stored_or_empty(self.sink, "quarantine", "review_id string, reason string, "
                                  "user_id string, business_id string, stars double, date date")
        fresh = selected.join(stored.select("review_id"), "review_id", "left_anti").persist()
        quarantine = (warehouse.quarantined_in_range(fresh, self.start, self.end)
                      .join(seen_q.select("review_id", "reason"), ["review_id", "reason"],
                            "left_anti"))
        facts = (warehouse.fact_rows(fresh, self.start, self.end)
                 .join(rest.select("business_id", "restaurant_key"), "business_id")
                 .join(self.dims["dim_user"].select("user_id", "user_key"), "user_id"))
        keyed = with_dense_key(facts, ["review_id"], "review_fact_key",
                               start=_max_key(stored, "review_fact_key")).select(
            *schemas.FACT_REVIEWS.fieldNames())
        build_id = self.sink.new_build_id()
        counts = {}
        counts["fact_reviews"] = self.sink.write(build_id, "fact_reviews", keyed)
        counts["quarantine"] = self.sink.write(build_id, "quarantine", quarantine)
        if self.with_report:
            written = self.sink.read("fact_reviews", build_id)
            parts = (written.join(F.broadcast(self.dims["dim_date"]), "date_key")
                     .groupBy("had_precipitation")
                     .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"),
                          F.min("rating").alias("lo"), F.max("rating").alias("hi")))
            counts["precipitation_parts"] = self.sink.write(build_id, "precipitation_parts", parts)
        self.sink.commit(build_id, counts, mode="append", tag=tag)
        fresh.unpersist()
        self.refresh()

    def refresh(self) -> None:
        """Store the report anew; a batch replayed after a stop may have missed that."""
        if self.with_report:
            refresh_result(self.sink, "precipitation_report",
                           stored_precipitation_report(self.sink))


class DailyRatingLoader:
    """foreachBatch handler keeping per-day review counts, rating sums and authors."""

    def __init__(self, sink: TableStore, stream_name: str):
        self.sink = sink
        self.stream_name = stream_name

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        tag = f"{self.stream_name}#{epoch_id}"
        if self.sink.has_tag(tag):
            self.refresh()
            return
        seen = _stored_or_empty(self.sink, "counted_reviews", "review_id string")
        pairs = _stored_or_empty(self.sink, "day_users", "review_date date, user_id string")
        fresh = (counted_reviews(batch).join(seen, "review_id", "left_anti")
                 .select("review_id", F.col("date").alias("review_date"), "user_id", "stars"))
        fresh = fresh.persist()
        parts = fresh.groupBy("review_date").agg(F.count(F.lit(1)).alias("n"),
                                                 F.sum("stars").alias("s"))
        new_pairs = (fresh.where(F.col("user_id").isNotNull()).select("review_date", "user_id")
                     .distinct().join(pairs, ["review_date", "user_id"], "left_anti"))
        build_id = self.sink.new_build_id()
        counts = {}
        for name, df in [("counted_reviews", fresh.select("review_id")), ("daily_parts", parts),
                         ("day_users", new_pairs)]:
            counts[name] = self.sink.write(build_id, name, df)
        self.sink.commit(build_id, counts, mode="append", tag=tag)
        fresh.unpersist()
        self.refresh()

    def refresh(self) -> None:
        """Store the ratings anew; a batch replayed after a stop may have missed that."""
        refresh_result(self.sink, "daily_ratings", stored_daily_ratings(self.sink))


def refresh_result(sink: TableStore, name: str, result: DataFrame) -> None:
    """Store the current result (a table bounded by days or groups) as a new snapshot.

    It is recomputed from every committed part, so a batch that stopped before
    this step is covered by the next one.
    """
    build_id = sink.new_build_id()
    sink.commit(build_id, {name: sink.write(build_id, name, result)})


def stored_result(sink: TableStore, name: str, schema: str) -> DataFrame:
    return _stored_or_empty(sink, name, schema)


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler``, then stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stored_facts(sink: TableStore) -> DataFrame:
    return _stored_or_empty(sink, "fact_reviews", schemas.FACT_REVIEWS.simpleString())


def stored_daily_ratings(sink: TableStore) -> DataFrame:
    parts = _stored_or_empty(sink, "daily_parts", "review_date date, n bigint, s double")
    pairs = _stored_or_empty(sink, "day_users", "review_date date, user_id string")
    totals = parts.groupBy("review_date").agg(F.sum("n").cast("long").alias("num_reviews"),
                                              (F.sum("s") / F.sum("n")).alias("average_rating"))
    users = pairs.groupBy("review_date").agg(F.count(F.lit(1)).alias("num_users"))
    return (totals.join(users, "review_date", "left")
            .select("review_date", "num_reviews", "average_rating",
                    F.coalesce(F.col("num_users"), F.lit(0)).cast("long").alias("num_users")))


def stored_precipitation_report(sink: TableStore) -> DataFrame:
    parts = _stored_or_empty(sink, "precipitation_parts",
                             "had_precipitation boolean, n bigint, s double, lo double, hi double")
    return (parts.groupBy("had_precipitation")
            .agg(F.sum("n").cast("long").alias("num_reviews"),
                 (F.sum("s") / F.sum("n")).alias("average_rating"),
                 F.min("lo").alias("min_rating"), F.max("hi").alias("max_rating")))
