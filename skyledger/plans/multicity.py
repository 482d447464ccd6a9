"""A star schema for every city at once, each listing judged by its nearest station.

Instead of one station's weather folded into the calendar, weather becomes its
own table keyed by (station_key, date_key), and every restaurant carries the
key of its nearest station:

* ``dim_date``: the calendar of the analysis range (no weather);
* ``dim_station``: weather stations, keyed by station_id order;
* ``daily_weather``: cleaned weather per station and day within the range;
* ``dim_restaurant``: pattern-matching listings with a usable location, their
  normalised city and state, nearest station and distance;
* ``dim_user`` and ``fact_reviews`` as in the single-city build, the fact also
  carrying the station key so reports join weather on (station_key, date_key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import calendar_columns, date_key
from skyledger.functions.text import category_matches
from skyledger.operators import checks
from skyledger.operators.joins import join_checked
from skyledger.operators.keys import with_dense_key
from skyledger.operators.spine import day_spine
from skyledger.plans import warehouse
from skyledger.plans.listings import located, nearest_station
from skyledger.plans.reviews import select_reviews
from skyledger.plans.weather import clean_weather

TABLE_ORDER = ["dim_date", "dim_station", "daily_weather", "dim_restaurant", "dim_user",
               "fact_reviews"]


def build_multi_city(spark: SparkSession, business: DataFrame, review: DataFrame,
                     stations: DataFrame, temperature: DataFrame, precipitation: DataFrame,
                     pattern: str | None = "Restaurant|Food") -> dict[str, DataFrame]:
    places = located(business)
    if pattern is not None:
        places = places.where(category_matches(F.col("categories"), pattern))
    near = nearest_station(places, stations)
    listing_rows = places.count()
    if listing_rows == 0:
        raise warehouse.EmptyInput("no located listings match the pattern")
    reviews = select_reviews(review, places, listing_rows).persist()
    weather = clean_weather(temperature, precipitation)
    start, end = warehouse.analysis_range(reviews, weather)

    cal = day_spine(spark, start, end, "full_date")
    dim_date = cal.select(*[e.alias(n) for n, e in calendar_columns(F.col("full_date")).items()])
    dim_station = with_dense_key(stations.dropDuplicates(["station_id"]), ["station_id"],
                                 "station_key").select(
        "station_key", "station_id", "name", "city", "state", "latitude", "longitude",
        "elevation_m")
    station_keys = dim_station.select("station_id", "station_key")
    daily_weather = (weather.where(F.col("date").between(F.lit(start), F.lit(end)))
                     .join(F.broadcast(station_keys), "station_id")
                     .select("station_key", date_key(F.col("date")).alias("date_key"),
                             "max_temp_c", "min_temp_c", "precipitation_mm",
                             (F.col("precipitation_mm") > 0).alias("had_precipitation")))
    rest = with_dense_key(places.join(near, "business_id"), ["business_id"], "restaurant_key")
    dim_restaurant = (rest.join(F.broadcast(station_keys), "station_id")
                      .select("restaurant_key", "business_id", "name", "categories", "city", "state",
                              "city_norm", "state_norm", "postal_code", "latitude", "longitude",
                              F.col("stars").alias("business_stars"),
                              F.col("review_count").alias("business_review_count"),
                              "station_key", "distance_km"))
    dim_user = warehouse.build_dim_user(reviews)
    facts = warehouse.fact_rows(reviews, start, end)
    keyed = (join_checked(facts, dim_restaurant.select("business_id", "restaurant_key",
                                                       "station_key"),
                          "business_id", small_rows=listing_rows)
             .join(dim_user.select("user_id", "user_key"), "user_id"))
    fact = with_dense_key(keyed, ["review_id"], "review_fact_key").select(
        "review_fact_key", "review_id", "date_key", "restaurant_key", "user_key", "station_key",
        "rating")
    return {"dim_date": dim_date, "dim_station": dim_station, "daily_weather": daily_weather,
            "dim_restaurant": dim_restaurant, "dim_user": dim_user, "fact_reviews": fact}


def multi_city_findings(t: dict[str, DataFrame]) -> DataFrame:
    """Not-null, key and foreign-key findings over the multi-city tables."""
    parts = [
        checks.not_null_findings(t["fact_reviews"], "fact_reviews",
                                 ["review_fact_key", "review_id", "date_key", "restaurant_key",
                                  "user_key", "station_key", "rating"], F.col("review_id")),
        checks.unique_findings(t["fact_reviews"], "fact_reviews", ["review_fact_key", "review_id"]),
        checks.unique_findings(t["dim_restaurant"], "dim_restaurant",
                               ["restaurant_key", "business_id"]),
        checks.unique_findings(t["dim_user"], "dim_user", ["user_key", "user_id"]),
        checks.unique_findings(t["dim_date"], "dim_date", ["date_key"]),
        checks.unique_findings(t["dim_station"], "dim_station", ["station_key", "station_id"]),
        checks.unique_findings(
            t["daily_weather"].select(F.concat_ws("|", "station_key", "date_key").alias("k")),
            "daily_weather", ["k"]),
        checks.foreign_key_findings(t["fact_reviews"], {
            "date_key": t["dim_date"], "restaurant_key": t["dim_restaurant"],
            "user_key": t["dim_user"], "station_key": t["dim_station"]}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def city_wet_dry_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Wet/dry review count and mean rating per (state, city), each fact judged by its
    restaurant's nearest station on the review day; facts whose station has no weather
    row that day are left out. Facts are reduced per (restaurant, station, day) first."""
    per_day = (tables["fact_reviews"].groupBy("restaurant_key", "station_key", "date_key")
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")))
    with_weather = per_day.join(tables["daily_weather"].select(
        "station_key", "date_key", "had_precipitation"), ["station_key", "date_key"])
    places = tables["dim_restaurant"].select("restaurant_key", F.col("state_norm").alias("state"),
                                             F.col("city_norm").alias("city"))
    return (with_weather.join(places, "restaurant_key")
            .groupBy("state", "city", "had_precipitation")
            .agg(F.sum("_n").cast("long").alias("num_reviews"),
                 (F.sum("_s") / F.sum("_n")).alias("average_rating")))


def city_temperature_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Review count and mean rating per (state, city, band of the nearest station's maximum
    temperature on the review day); days without a temperature are left out."""
    from skyledger.functions.bands import temperature_band
    per_day = (tables["fact_reviews"].groupBy("restaurant_key", "station_key", "date_key")
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")))
    weather = (tables["daily_weather"].where(F.col("max_temp_c").isNotNull())
               .select("station_key", "date_key",
                       temperature_band(F.col("max_temp_c")).alias("temp_range")))
    places = tables["dim_restaurant"].select("restaurant_key", F.col("state_norm").alias("state"),
                                             F.col("city_norm").alias("city"))
    return (per_day.join(weather, ["station_key", "date_key"]).join(places, "restaurant_key")
            .groupBy("state", "city", "temp_range")
            .agg(F.sum("_n").cast("long").alias("num_reviews"),
                 (F.sum("_s") / F.sum("_n")).alias("average_rating")))
