"""The star-schema build: analysis range, the three dimensions and the fact table.

Order of work for one build:

1. select listings (a scan and filter) and count them, which also decides
   whether their ids can be broadcast into the review semi-join;
2. select reviews of those listings and clean the chosen station's weather;
3. one aggregation each gives the review and weather day ranges, whose overlap
   is the analysis range (empty or disjoint inputs fail here, before any write);
4. the date dimension is generated from that range (its size is the number of
   days, a known bound, so it is always broadcast);
5. restaurants, users and facts get dense keys (see ``operators.keys``).

Reports that only need days and ratings use ``fact_rows``, which skips the key
numbering and the two dimension joins: every selected review with a user and
stars has a user and a restaurant row by construction.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.dates import calendar_columns, date_key
from skyledger.operators import checks
from skyledger.operators.joins import join_checked
from skyledger.operators.keys import with_dense_key
from skyledger.operators.spine import day_spine
from skyledger.params import WarehouseParams
from skyledger.plans.listings import select_businesses
from skyledger.plans.reviews import select_reviews
from skyledger.plans.weather import clean_weather
from skyledger.sources.tables import RawTables


class EmptyInput(RuntimeError):
    """A build input has no rows, or review and weather days do not overlap."""


def analysis_range(reviews: DataFrame, weather: DataFrame) -> tuple[dt.date, dt.date]:
    """The later of the two first days and the earlier of the two last days.

    Both sides' bounds come from one aggregation job over the union of their
    days. Fails when either side is empty or the ranges do not overlap
    (``greatest`` and ``least`` would otherwise skip an empty side's null bound).
    """
    days = (reviews.select(F.lit("reviews").alias("side"), "date")
            .unionByName(weather.select(F.lit("weather").alias("side"), "date")))
    bounds = {r["side"]: r for r in days.groupBy("side").agg(
        F.min("date").alias("lo"), F.max("date").alias("hi")).collect()}
    r, w = bounds.get("reviews"), bounds.get("weather")
    if r is None or r["lo"] is None:
        raise EmptyInput("no selected reviews with a valid date")
    if w is None or w["lo"] is None:
        raise EmptyInput("no weather rows with a valid date for the station")
    start, end = max(r["lo"], w["lo"]), min(r["hi"], w["hi"])
    if start > end:
        raise EmptyInput(f"review days {r['lo']}..{r['hi']} and weather days "
                         f"{w['lo']}..{w['hi']} do not overlap")
    return start, end


def build_dim_date(spark: SparkSession, start: dt.date, end: dt.date,
                   station_weather: DataFrame) -> DataFrame:
    """Gap-free calendar with day attributes and the station's weather."""
    cal = day_spine(spark, start, end, "full_date")
    cols = calendar_columns(F.col("full_date"))
    cal = cal.select(*[expr.alias(name) for name, expr in cols.items()])
    # Clipped to the range, the station's weather has at most one row per calendar
    # day, a bound known before the job runs, so it is broadcast.
    weather = (station_weather.where(F.col("date").between(F.lit(start), F.lit(end)))
               .select(F.col("date").alias("full_date"), "max_temp_c", "min_temp_c",
                       "precipitation_mm"))
    joined = cal.join(F.broadcast(weather), "full_date", "left")
    precip = F.coalesce(F.col("precipitation_mm"), F.lit(0.0))
    return joined.select(
        "date_key", "full_date", "year", "month", "day", "day_of_week", "day_name", "month_name",
        "quarter", "is_weekend", "max_temp_c", "min_temp_c", precip.alias("precipitation_mm"),
        (precip > 0).alias("had_precipitation"))


def build_dim_restaurant(listings: DataFrame, start: int = 0) -> DataFrame:
    """Selected listings keyed 1..n in business_id order, ratings renamed."""
    return restaurant_columns(with_dense_key(listings, ["business_id"], "restaurant_key", start=start))


def restaurant_columns(keyed: DataFrame) -> DataFrame:
    """Keyed listings as rows of the restaurant dimension."""
    return keyed.select(
        "restaurant_key", "business_id", "name", "categories", "city", "state", "postal_code",
        "latitude", "longitude", F.col("stars").alias("business_stars"),
        F.col("review_count").alias("business_review_count"))


def first_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct non-null authors with their smallest review_id (partial aggregation first)."""
    return (reviews.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.min("review_id").alias("first_review_id")))


def build_dim_user(reviews: DataFrame, start: int = 0) -> DataFrame:
    """Distinct authors keyed 1..n by their smallest review_id; name is a placeholder."""
    keyed = with_dense_key(first_reviews(reviews), ["first_review_id"], "user_key", start=start)
    return keyed.select("user_key", "user_id", F.lit("N/A").alias("name"))


def in_range(reviews: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return reviews.where(F.col("date").between(F.lit(start), F.lit(end)))


def fact_rows(reviews: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Facts before keying: in-range reviews with a user and stars.

    Columns review_id, date_key, business_id, user_id, rating.
    """
    return (in_range(reviews, start, end)
            .where(F.col("user_id").isNotNull() & F.col("stars").isNotNull())
            .select("review_id", date_key(F.col("date")).alias("date_key"), "business_id",
                    "user_id", F.col("stars").alias("rating")))


def quarantined_in_range(reviews: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """In-range selected reviews that lack user_id or stars, one row per missing field."""
    reasons = F.array_compact(F.array(F.when(F.col("user_id").isNull(), F.lit("no_user")),
                                      F.when(F.col("stars").isNull(), F.lit("no_stars"))))
    return in_range(reviews, start, end).select(
        "review_id", F.explode(reasons).alias("reason"), "user_id", "business_id", "stars",
        "date")


def key_facts(facts: DataFrame, dim_restaurant: DataFrame, dim_user: DataFrame,
              restaurant_rows: int | None = None, start: int = 0) -> DataFrame:
    """Swap business and user ids for dimension keys and number facts by review_id."""
    with_rest = join_checked(facts, dim_restaurant.select("business_id", "restaurant_key"),
                             "business_id", "inner", small_rows=restaurant_rows)
    with_user = with_rest.join(dim_user.select("user_id", "user_key"), "user_id", "inner")
    keyed = with_dense_key(with_user, ["review_id"], "review_fact_key", start=start)
    return keyed.select("review_fact_key", "review_id", "date_key", "restaurant_key", "user_key",
                        "rating")


def validation_findings(tables: dict[str, DataFrame]) -> DataFrame:
    """Not-null, uniqueness and foreign-key findings over the four warehouse tables."""
    row_ids = {"dim_date": "date_key", "dim_restaurant": "business_id", "dim_user": "user_id",
               "fact_reviews": "review_id"}
    parts = []
    for name, df in tables.items():
        parts.append(checks.not_null_findings(df, name, schemas.REQUIRED[name],
                                              F.col(row_ids[name])))
        parts.append(checks.unique_findings(df, name, schemas.UNIQUE[name]))
    dims = {col: tables[dim] for col, dim in schemas.FOREIGN_KEYS.items()}
    parts.append(checks.foreign_key_findings(tables["fact_reviews"], dims))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def delta_findings(stored: dict[str, DataFrame], deltas: dict[str, DataFrame],
                   merged: dict[str, DataFrame]) -> DataFrame:
    """Findings for rows about to be appended to already validated tables.

    Deltas must hold no nulls in required columns and no repeated keys; their
    keys must be new to the stored table; new facts' keys must exist in the
    merged dimensions. The cost follows the size of the deltas, not the tables.
    """
    row_ids = {"dim_date": "date_key", "dim_restaurant": "business_id", "dim_user": "user_id",
               "fact_reviews": "review_id"}
    parts = []
    for name, delta in deltas.items():
        parts.append(checks.not_null_findings(delta, name, schemas.REQUIRED[name],
                                              F.col(row_ids[name])))
        parts.append(checks.unique_findings(delta, name, schemas.UNIQUE[name]))
        for column in schemas.UNIQUE[name]:
            clash = (delta.select(column).where(F.col(column).isNotNull())
                     .join(stored[name].select(column), column, "left_semi"))
            parts.append(clash.groupBy(column).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit("unique").alias("rule"), F.lit(name).alias("table_name"),
                F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value"),
                (F.col("rows") + F.lit(1)).alias("rows")))
    if "fact_reviews" in deltas:
        dims = {col: merged[dim] for col, dim in schemas.FOREIGN_KEYS.items()}
        parts.append(checks.foreign_key_findings(deltas["fact_reviews"], dims))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class Build:
    """One warehouse build over raw tables, computed lazily and at most once per piece."""

    raw: RawTables
    params: WarehouseParams = field(default_factory=WarehouseParams)
    persist: bool = False

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    def _keep(self, df: DataFrame) -> DataFrame:
        return df.persist(StorageLevel.MEMORY_AND_DISK) if self.persist else df

    @cached_property
    def listings(self) -> DataFrame:
        return self._keep(select_businesses(self.raw.business, self.params))

    @cached_property
    def listing_rows(self) -> int:
        return self.listings.count()

    @cached_property
    def reviews(self) -> DataFrame:
        """Selected reviews (review_id, user_id, business_id, stars, date)."""
        if self.listing_rows == 0:
            raise EmptyInput("no listings match the selection")
        return self._keep(select_reviews(self.raw.review, self.listings, self.listing_rows))

    @cached_property
    def weather(self) -> DataFrame:
        """The station's cleaned weather."""
        return self._keep(clean_weather(self.raw.daily_temperature, self.raw.daily_precipitation,
                                        self.params.station))

    @cached_property
    def range(self) -> tuple[dt.date, dt.date]:
        return analysis_range(self.reviews, self.weather)

    @cached_property
    def dim_date(self) -> DataFrame:
        start, end = self.range
        return self._keep(build_dim_date(self.spark, start, end, self.weather))

    @cached_property
    def facts(self) -> DataFrame:
        """Unkeyed facts: review_id, date_key, business_id, user_id, rating."""
        start, end = self.range
        return fact_rows(self.reviews, start, end)

    @cached_property
    def facts_by_day(self) -> DataFrame:
        """Unkeyed facts with their dim_date row (the date dimension is broadcast)."""
        return self.facts.join(F.broadcast(self.dim_date), "date_key")

    @cached_property
    def dim_restaurant(self) -> DataFrame:
        return self._keep(build_dim_restaurant(self.listings))

    @cached_property
    def dim_user(self) -> DataFrame:
        return self._keep(build_dim_user(self.reviews))

    @cached_property
    def fact_reviews(self) -> DataFrame:
        return self._keep(key_facts(self.facts, self.dim_restaurant, self.dim_user,
                                    self.listing_rows))

    @cached_property
    def quarantine(self) -> DataFrame:
        start, end = self.range
        return quarantined_in_range(self.reviews, start, end)

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_date": self.dim_date, "dim_restaurant": self.dim_restaurant,
                "dim_user": self.dim_user, "fact_reviews": self.fact_reviews}

    def release(self) -> None:
        if self.persist:
            for name in ("listings", "reviews", "weather", "dim_date", "dim_restaurant",
                         "dim_user", "fact_reviews"):
                if name in self.__dict__:
                    self.__dict__[name].unpersist()
