"""Results after a raw table was replaced. All rows are made up for the test."""

import pytest

from skyledger import jobs, schemas
from skyledger.sources.store import WarehouseMissing

DAYS = [f"2020010{d}" for d in range(1, 8)]


def test_jobs_follow_a_replaced_table(spark, scratch):
    def put(name, rows):
        spark.createDataFrame(rows, schemas.RAW[name]).write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")

    reviews = [(f"r{k}", f"u{k % 3}", "b1", 1.0 + k % 5, 0, 0, 0, "", f"2020-01-0{1 + k % 7}") for k in range(12)]
    put("business", [("b1", "B", None, "Reno", "NV", None, None, None, 4.0, 3, 1, "Food")])
    put("daily_temperature", [("ST10001", d, "32", "50", None, None) for d in DAYS])
    put("daily_precipitation", [("ST10001", d, "0.1", None) for d in DAYS])
    with pytest.raises(WarehouseMissing):
        jobs.analysis_reports(spark, scratch)
    put("review", reviews)
    count = lambda: jobs.query_warehouse(spark, scratch, "SELECT count(*) AS n FROM fact_reviews").first().n
    streamed = lambda: sum(r.num_reviews for r in jobs.stream_daily_ratings(spark, scratch).collect())
    assert (count(), streamed()) == (12, 12)
    put("review", reviews[:5])
    assert (count(), streamed()) == (5, 5)
    build = jobs.TableStore(spark, jobs.warehouse_for(spark, scratch)).latest_build()
    assert count() == 5 and jobs.TableStore(spark, jobs.warehouse_for(spark, scratch)).latest_build() == build
