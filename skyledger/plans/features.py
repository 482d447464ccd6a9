"""Features of single reviews for training rating models, as known on the day before each review.

Records of listings and authors so far are running sums over their daily totals. A
listing has at most one such total a day, however many reviews it gets. So the running
sum of even the most reviewed listing is short, and its reviews are joined by listing
and day, which spreads them over the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import join_checked
from skyledger.plans.listings import located, nearest_station
from skyledger.plans.reviews import counted_reviews

WET_DAYS = 7


def record_so_far(reviews: DataFrame, key: str, prefix: str) -> DataFrame:
    """Per ``key`` and day with reviews: number and mean stars of its reviews on earlier days."""
    daily = (reviews.where(F.col(key).isNotNull()).groupBy(key, "date")
             .agg(F.count("*").alias("n"), F.sum("stars").alias("stars")))
    earlier = Window.partitionBy(key).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(key, "date", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(f"{prefix}_reviews"),
                        (F.sum("stars").over(earlier) / F.sum("n").over(earlier)).alias(f"{prefix}_mean"))


def weather_so_far(weather: DataFrame) -> DataFrame:
    """Per station and day: the day's weather, and how many of the days before it were wet.

    There is a row for every day that has weather or comes shortly after a wet day.
    """
    after = F.explode(F.sequence(F.date_add("date", 1), F.date_add("date", WET_DAYS)))
    wet = (weather.where(F.col("precipitation_mm") > 0).select("station_id", after.alias("date"))
           .groupBy("station_id", "date").agg(F.count("*").alias("wet_days_before")))
    days = weather.select("station_id", "date", "max_temp_c", "precipitation_mm")
    return days.join(wet, ["station_id", "date"], "full")


def review_features(review: DataFrame, business: DataFrame, stations: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per counted review of a known listing, with nothing from its own day's or later reviews.

    A mean over no reviews is null. Without an author both author columns are null, and
    without a located listing all weather columns.
    """
    nearest = nearest_station(located(business), stations).select("business_id", "station_id")
    listings = business.select("business_id").distinct().join(nearest, "business_id", "left")
    reviews = join_checked(counted_reviews(review), listings, "business_id")
    by_day = ["station_id", "date"]
    rows = (reviews.join(record_so_far(reviews, "business_id", "listing"), ["business_id", "date"])
            .join(record_so_far(reviews, "user_id", "user"), ["user_id", "date"], "left")
            .join(weather_so_far(weather), by_day, "left"))
    wet = F.when(F.col("station_id").isNotNull(), F.coalesce("wet_days_before", F.lit(0)))
    return rows.select("review_id", F.col("date").alias("review_date"), "stars", "listing_reviews", "listing_mean",
                       "user_reviews", "user_mean", "max_temp_c", "precipitation_mm",
                       wet.cast("long").alias("wet_days_before"))
