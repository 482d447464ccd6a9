"""Inputs at the edge of what the jobs accept."""

import math
import random

import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.functions.dates import parse_compact_date, review_time
from skyledger.plans import listings, reports
from skyledger.sources.tables import RawTables
from tests.conftest import data_dir


def test_a_trailing_newline_is_no_part_of_a_date(spark):
    rows = spark.createDataFrame([("2019-01-01\n", "20190101\n"), ("2019-01-01", "20190101")], "t string, d string")
    found = rows.select(review_time(F.col("t")).isNotNull(), parse_compact_date(F.col("d")).isNotNull()).collect()
    assert [tuple(r) for r in found] == [(False, False), (True, True)]


def test_listings_without_categories_skip_that_test(spark, scratch):
    business = spark.read.parquet(data_dir("sf0.01") + "/business.parquet")
    business.drop("categories").write.parquet(scratch + "/t/business.parquet")
    found = listings.select_businesses(RawTables(spark, scratch + "/t").business)
    chosen = listings.select_businesses(business)
    assert found.join(chosen, "business_id").count() == chosen.count() < found.count()
    assert found.where("categories is not null").count() == 0


def test_a_constant_temperature_has_no_unique_fit(spark):
    facts = spark.range(500).selectExpr("21.3d as max_temp_c", "(id % 7) * 0.1d as precipitation_mm",
                                        "id % 3 = 0 as is_weekend", "cast(id % 5 as double) as rating")
    with pytest.raises(ValueError):
        reports.rating_weather_regression(facts)
    fitted = reports.rating_weather_regression(facts.withColumn("max_temp_c", F.rand(1) * 40))
    assert fitted.count() == 4


def test_nearest_of_many_stations(spark):
    rng = random.Random(14)
    place = lambda: (round(rng.uniform(-89, 89), 3), round(rng.uniform(-180, 180), 3))
    stations = [(f"s{k:05d}", *place()) for k in range(20_000)]
    stations += [("s99998", 10.0, 179.99), ("s99999", 10.0, 179.99)]
    places = [(f"b{k}", *place()) for k in range(15)] + [("b99", 10.0, -179.99)]

    def km(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        return math.asin(math.sqrt(math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2))
    found = listings.nearest_station(spark.createDataFrame(places, "business_id string, latitude double, longitude double"),
                                     spark.createDataFrame(stations, "station_id string, latitude double, longitude double"))
    got = {r.business_id: r.station_id for r in found.collect()}
    assert got == {b: min((km(y, x, v, u), s) for s, v, u in stations)[1] for b, y, x in places}
    assert got["b99"] == "s99998"


def test_streams_read_one_file_and_a_folder_of_parts_alike(spark, scratch):
    review = spark.read.parquet(data_dir("sf0.001") + "/review.parquet")
    review.repartition(3).write.parquet(scratch + "/parts/review.parquet")
    counts = {r[0]: r[1] for r in jobs.stream_daily_ratings(spark, data_dir("sf0.001")).select("review_date", "num_reviews").collect()}
    parts = {r[0]: r[1] for r in jobs.stream_daily_ratings(spark, scratch + "/parts").select("review_date", "num_reviews").collect()}
    assert counts and counts == parts
