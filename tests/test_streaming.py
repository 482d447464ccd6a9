"""Streaming loads: split input, late files, replays and restarts give the batch results."""

import os

from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.plans import activity_sql, warehouse_sql
from skyledger.sources.store import TableStore
from skyledger.sources.tables import read_raw
from tests.compare import assert_matches_sql, assert_same_rows
from tests.conftest import data_dir


def _split_reviews(spark, folder, parts=4):
    """Write the review table as ``parts`` files, returning their paths in arrival order."""
    raw = read_raw(spark, data_dir("sf0.01"), "review")
    tagged = raw.withColumn("_part", F.abs(F.hash("review_id")) % parts)
    paths = []
    for i in range(parts):
        out = f"{folder}/staging/p{i}"
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(out)
        paths.append(next(f"{out}/{n}" for n in os.listdir(out) if n.endswith(".parquet")))
    return paths


def _land(paths, landing):
    os.makedirs(landing, exist_ok=True)
    for i, p in enumerate(paths):
        os.link(p, f"{landing}/batch-{i:03d}.parquet")


def test_daily_ratings_survive_restart_and_replay(spark, duck_sf001, scratch):
    paths = _split_reviews(spark, scratch)
    landing = scratch + "/landing"
    sink = TableStore(spark, scratch + "/sink")
    _land(paths[:2], landing)
    jobs.stream_daily_ratings_from(spark, landing, "*.parquet", sink, scratch + "/ck1").collect()
    # Late files arrive; the same checkpoint resumes.
    os.link(paths[2], f"{landing}/batch-002.parquet")
    os.link(paths[3], f"{landing}/batch-003.parquet")
    jobs.stream_daily_ratings_from(spark, landing, "*.parquet", sink, scratch + "/ck1").collect()
    # A restart from a lost checkpoint replays every file; nothing counts twice.
    out = jobs.stream_daily_ratings_from(spark, landing, "*.parquet", sink, scratch + "/ck2")
    assert_matches_sql(out, duck_sf001, activity_sql.STREAM_DAILY_RATINGS_SQL)


def test_fact_stream_matches_batch_facts(spark, duck_sf001, scratch):
    paths = _split_reviews(spark, scratch, parts=3)
    landing = scratch + "/landing"
    _land(paths, landing)
    store = TableStore(spark, scratch + "/wh")
    jobs.build_warehouse_into(spark, data_dir("sf0.01"), store.root)
    sink = TableStore(spark, scratch + "/sink")
    jobs.stream_facts_from(spark, store.root, landing, "*.parquet", sink, scratch + "/ck1",
                           with_report=True)
    jobs.stream_facts_from(spark, store.root, landing, "*.parquet", sink, scratch + "/ck2",
                           with_report=True)
    from skyledger.streaming.reviews import stored_facts, stored_precipitation_report, stored_result
    facts = stored_facts(sink)
    keys = [r[0] for r in facts.select("review_fact_key").collect()]
    assert len(keys) == len(set(keys)) and min(keys) > 0
    got = facts.select("review_id", "date_key", "restaurant_key", "user_key", "rating").collect()
    want = duck_sf001.execute(
        "SELECT review_id, date_key, restaurant_key, user_key, rating FROM ("
        + warehouse_sql.FACT_REVIEWS_SQL + ")").fetchall()
    assert_same_rows(got, want)
    assert_matches_sql(stored_precipitation_report(sink), duck_sf001,
                       warehouse_sql.RATING_BY_PRECIPITATION_SQL)
    kept = stored_result(sink, "precipitation_report", "had_precipitation boolean")
    assert_matches_sql(kept, duck_sf001, warehouse_sql.RATING_BY_PRECIPITATION_SQL)


def test_small_files_share_a_batch(spark, scratch):
    from skyledger.streaming import reviews as streaming
    landing, sizes = scratch + "/landing", []
    read_raw(spark, data_dir("sf0.001"), "review").repartition(6).write.parquet(landing)
    stream = streaming.review_stream(spark, landing)
    streaming.run_available(stream, lambda batch, n: sizes.append(batch.count()), scratch + "/ck1")
    assert sizes == [spark.read.parquet(landing).count()]
    streaming.run_available(streaming.review_stream(spark, landing, batch_bytes=1),
                            lambda batch, n: sizes.append(batch.count()), scratch + "/ck2")
    assert len(sizes) == 7 and sum(sizes[1:]) == sizes[0]


def test_facts_in_many_batches_match_one_batch(spark, scratch):
    from skyledger.streaming import reviews as streaming
    landing, found = scratch + "/landing", []
    _land(_split_reviews(spark, scratch, parts=3), landing)
    jobs.build_warehouse_into(spark, data_dir("sf0.01"), scratch + "/wh")
    for size in (1, streaming.BATCH_BYTES):
        sink = TableStore(spark, f"{scratch}/sink{size}")
        loader = streaming.FactLoader(jobs.read_warehouse(spark, scratch + "/wh"), sink, "s", with_report=True)
        streaming.run_available(streaming.review_stream(spark, landing, batch_bytes=size), loader, f"{scratch}/ck{size}")
        assert len(sink.snapshots("fact_reviews")) == (3 if size == 1 else 1)
        found.append((sorted(streaming.stored_facts(sink).drop("review_fact_key").collect()),
                      sorted(streaming.stored_precipitation_report(sink).collect())))
    assert found[0] == found[1] and found[0][0]
