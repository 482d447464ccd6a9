"""Declared schemas of the raw inputs and of the warehouse tables.

Raw tables are read with these schemas rather than inferred ones, so a column
the build needs is always present (an absent one reads as all null, which the
required-column check reports) and ids such as postal codes stay text.
"""

from pyspark.sql import types as T

S, D, L, B = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


BUSINESS = _struct(("business_id", S), ("name", S), ("address", S), ("city", S), ("state", S),
                   ("postal_code", S), ("latitude", D), ("longitude", D), ("stars", D),
                   ("review_count", L), ("is_open", L), ("categories", S))

REVIEW = _struct(("review_id", S), ("user_id", S), ("business_id", S), ("stars", D),
                 ("useful", L), ("funny", L), ("cool", L), ("text", S), ("date", S))

REVIEWER = _struct(("user_id", S), ("name", S), ("review_count", L), ("member_since", S),
                   ("friends", T.ArrayType(S)), ("useful", L), ("fans", L),
                   ("average_stars", D), ("elite", S))

WEATHER_STATION = _struct(("station_id", S), ("name", S), ("city", S), ("state", S),
                          ("latitude", D), ("longitude", D), ("elevation_m", D))

DAILY_TEMPERATURE = _struct(("station_id", S), ("date", S), ("min", S), ("max", S),
                            ("normal_min", S), ("normal_max", S))

DAILY_PRECIPITATION = _struct(("station_id", S), ("date", S), ("precipitation", S),
                              ("precipitation_normal", S))

WEATHER_UPDATE = _struct(("update_id", S), ("station_id", S), ("date", S), ("min", S), ("max", S),
                         ("precipitation", S), ("published", S))

STATION_HISTORY = _struct(("span_id", S), ("station_id", S), ("latitude", D), ("longitude", D),
                          ("opened", T.DateType()), ("closed", T.DateType()))

RAW = {
    "business": BUSINESS,
    "review": REVIEW,
    "reviewer": REVIEWER,
    "weather_station": WEATHER_STATION,
    "daily_temperature": DAILY_TEMPERATURE,
    "daily_precipitation": DAILY_PRECIPITATION,
    "weather_update": WEATHER_UPDATE,
    "station_history": STATION_HISTORY,
}

# Review JSON Lines carry many fields; the fact build needs five of them.
REVIEW_JSON = _struct(("review_id", S), ("user_id", S), ("business_id", S), ("stars", D),
                      ("date", S))

# Listing JSON Lines: categories stays text because it may be a string or an array.
BUSINESS_JSON = _struct(("business_id", S), ("name", S), ("categories", S), ("city", S),
                        ("state", S), ("postal_code", S), ("latitude", D), ("longitude", D),
                        ("stars", D), ("review_count", L))

# Warehouse tables, columns in order.
DIM_DATE = T.StructType([
    T.StructField("date_key", L, False), T.StructField("full_date", T.DateType(), False),
    T.StructField("year", L, False), T.StructField("month", L, False),
    T.StructField("day", L, False), T.StructField("day_of_week", L, False),
    T.StructField("day_name", S), T.StructField("month_name", S),
    T.StructField("quarter", L, False), T.StructField("is_weekend", B, False),
    T.StructField("max_temp_c", D), T.StructField("min_temp_c", D),
    T.StructField("precipitation_mm", D), T.StructField("had_precipitation", B)])

DIM_RESTAURANT = T.StructType([
    T.StructField("restaurant_key", L, False), T.StructField("business_id", S, False),
    T.StructField("name", S), T.StructField("categories", S), T.StructField("city", S),
    T.StructField("state", S), T.StructField("postal_code", S), T.StructField("latitude", D),
    T.StructField("longitude", D), T.StructField("business_stars", D),
    T.StructField("business_review_count", L)])

DIM_USER = T.StructType([
    T.StructField("user_key", L, False), T.StructField("user_id", S, False),
    T.StructField("name", S)])

FACT_REVIEWS = T.StructType([
    T.StructField("review_fact_key", L, False), T.StructField("review_id", S, False),
    T.StructField("date_key", L, False), T.StructField("restaurant_key", L, False),
    T.StructField("user_key", L, False), T.StructField("rating", D, False)])

WAREHOUSE = {
    "dim_date": DIM_DATE,
    "dim_restaurant": DIM_RESTAURANT,
    "dim_user": DIM_USER,
    "fact_reviews": FACT_REVIEWS,
}

# NOT NULL columns and keys of the star schema: the first column of each table
# is its surrogate (or calendar) key, the second its natural key.
REQUIRED = {
    "dim_date": ["date_key", "full_date", "year", "month", "day", "day_of_week", "quarter",
                 "is_weekend"],
    "dim_restaurant": ["restaurant_key", "business_id"],
    "dim_user": ["user_key", "user_id"],
    "fact_reviews": ["review_fact_key", "review_id", "date_key", "restaurant_key", "user_key",
                     "rating"],
}
UNIQUE = {
    "dim_date": ["date_key", "full_date"],
    "dim_restaurant": ["restaurant_key", "business_id"],
    "dim_user": ["user_key", "user_id"],
    "fact_reviews": ["review_fact_key", "review_id"],
}
# Fact column -> dimension table holding it as its key.
FOREIGN_KEYS = {"date_key": "dim_date", "restaurant_key": "dim_restaurant",
                "user_key": "dim_user"}
