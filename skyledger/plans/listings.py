"""Business listings: selection by place and category, typed ingest, nearest station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import haversine_km
from skyledger.functions.text import (category_matches, flatten_categories, normalize_city,
                                      normalize_state)
from skyledger.operators.dedup import drop_repeats
from skyledger.params import WarehouseParams

BUSINESS_COLUMNS = ["business_id", "name", "address", "city", "state", "postal_code", "latitude",
                    "longitude", "stars", "review_count", "is_open", "categories"]


def with_categories(business: DataFrame) -> DataFrame:
    """Listings with a ``categories`` column, null where the export has none."""
    if "categories" in business.columns:
        return business
    return business.withColumn("categories", F.lit(None).cast("string"))


def flattened(business: DataFrame) -> DataFrame:
    """Listings, one per business_id, with categories flattened to text."""
    return drop_repeats(with_categories(business).select(*BUSINESS_COLUMNS), ["business_id"]).withColumn(
        "categories", flatten_categories(F.col("categories")))


def state_test(state: str):
    return F.coalesce(F.col("state") == F.lit(state), F.lit(False))


def city_test(city: str):
    return F.coalesce(normalize_city(F.col("city")) == F.lit(city.strip().lower()), F.lit(False))


def select_businesses(business: DataFrame, params: WarehouseParams = WarehouseParams()) -> DataFrame:
    """Listings of one state (exact), city (case and outer space ignored) and category pattern.

    Rows are tested before repeats are dropped (copies are identical, so the
    kept set is the same): the state equality then reaches the Parquet scan and
    only matching rows are shuffled. An export without categories skips their test.
    """
    rows = with_categories(business).select(*BUSINESS_COLUMNS).where(F.col("state") == F.lit(params.state))
    rows = rows.withColumn("categories", flatten_categories(F.col("categories")))
    cond = city_test(params.city)
    if params.pattern is not None and "categories" in business.columns:
        cond = cond & category_matches(F.col("categories"), params.pattern)
    return drop_repeats(rows.where(cond), ["business_id"]).select(*BUSINESS_COLUMNS)


def ingest_businesses(business: DataFrame) -> DataFrame:
    """Typed, de-duplicated listings with normalised place names and a location flag."""
    has_location = (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                    & ~((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0)))
    return flattened(business).select(
        *BUSINESS_COLUMNS,
        normalize_city(F.col("city")).alias("city_norm"),
        normalize_state(F.col("state")).alias("state_norm"),
        has_location.alias("has_location"))


def located(business: DataFrame) -> DataFrame:
    """De-duplicated listings whose latitude and longitude are present and not both 0.0."""
    return ingest_businesses(business).where(F.col("has_location"))


def nearest_station(listings: DataFrame, stations: DataFrame) -> DataFrame:
    """Each located listing with its nearest station (ties to the smaller station_id).

    The stations meet in one broadcast row, a small reference table beside the
    listings. One expression runs over them for each listing, so no pairs of
    listings and stations are made. Without stations there are no rows.
    """
    known = (stations.select("station_id", "latitude", "longitude").dropDuplicates(["station_id"])
             .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
             .agg(F.collect_list(F.struct("station_id", "latitude", "longitude")).alias("stations"))
             .where(F.size("stations") > 0))
    away = F.transform("stations", lambda s: F.struct(
        haversine_km(F.col("latitude"), F.col("longitude"), s["latitude"], s["longitude"]).alias("d"),
        s["station_id"].alias("s")))
    best = listings.crossJoin(F.broadcast(known)).select("business_id", F.array_min(away).alias("best"))
    return best.select("business_id", F.col("best.s").alias("station_id"), F.col("best.d").alias("distance_km"))
