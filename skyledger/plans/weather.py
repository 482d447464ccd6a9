"""Daily weather: cleaning the raw feeds and the feed-quality reports.

Weather feeds are small next to reviews (one row per station and day), so
their shuffles are cheap; filters on a station are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import parse_compact_date
from skyledger.functions.numbers import fahrenheit_to_celsius, inches_to_mm, parse_decimal, round1
from skyledger.functions.text import strip_outer
from skyledger.operators.dedup import drop_repeats
from skyledger.operators.runs import missing_day_runs
from skyledger.operators.spine import days_between

FEED_KEY = ["station_id", "date"]


def _station(df: DataFrame, station: str | None) -> DataFrame:
    return df.where(F.col("station_id") == station) if station else df


def clean_weather(temperature: DataFrame, precipitation: DataFrame,
                  station: str | None = None) -> DataFrame:
    """One cleaned metric row per (station_id, date) present in either feed.

    Rows count only with a real ``yyyyMMdd`` day; repeats count once. Values
    are read as decimal text (anything else is missing), converted to °C and
    mm, and rounded to one decimal with halves to even. Missing precipitation
    becomes 0.0; missing temperatures stay null.
    """
    # Dates are parsed before repeats are dropped: valid dates are exactly the
    # eight-digit texts, so the kept rows are the same, and both feeds come out
    # hash-partitioned on (station_id, date), which the full join then reuses.
    temp = drop_repeats(
        _station(temperature, station)
        .select("station_id", parse_compact_date(F.col("date")).alias("date"),
                parse_decimal(F.col("min")).alias("min_f"),
                parse_decimal(F.col("max")).alias("max_f"))
        .where(F.col("date").isNotNull()), FEED_KEY)
    prec = drop_repeats(
        _station(precipitation, station)
        .select("station_id", parse_compact_date(F.col("date")).alias("date"),
                parse_decimal(F.col("precipitation")).alias("prcp_in"))
        .where(F.col("date").isNotNull()), FEED_KEY)
    return _metrics(temp.join(prec, FEED_KEY, "full"))


def _metrics(readings: DataFrame) -> DataFrame:
    """Readings in °F and inches as rounded metric values."""
    return readings.select(
        "station_id", "date",
        round1(fahrenheit_to_celsius(F.col("min_f"))).alias("min_temp_c"),
        round1(fahrenheit_to_celsius(F.col("max_f"))).alias("max_temp_c"),
        round1(F.coalesce(inches_to_mm(F.col("prcp_in")), F.lit(0.0))).alias("precipitation_mm"))


def correct_weather(weather: DataFrame, updates: DataFrame, station: str | None = None) -> DataFrame:
    """Cleaned weather with the days that were published later.

    ``updates`` holds all days published so far. The last publication of a day
    (of equal times, the one with the greatest ``update_id``) replaces its whole
    reading or adds the day; an unreadable value is missing even if the feed has one.
    """
    readings = (_station(updates, station)
                .select("station_id", parse_compact_date(F.col("date")).alias("date"), F.struct(
                    "published", "update_id", parse_decimal(F.col("min")).alias("min_f"),
                    parse_decimal(F.col("max")).alias("max_f"),
                    parse_decimal(F.col("precipitation")).alias("prcp_in")).alias("reading"))
                .where(F.col("date").isNotNull()))
    last = readings.groupBy(*FEED_KEY).agg(F.max("reading").alias("reading"))
    days = _metrics(last.select(*FEED_KEY, "reading.*"))
    return weather.join(days, FEED_KEY, "left_anti").unionByName(days)


def quarantine_weather(temperature: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Feed rows dropped or read as missing during cleaning, with the first reason that applies."""
    temp = drop_repeats(temperature.select("station_id", "date", "min", "max"), FEED_KEY)
    bad_temp = (parse_decimal(F.col("min")).isNull() | parse_decimal(F.col("max")).isNull())
    t = temp.select(
        F.lit("temperature").alias("feed"), "station_id", "date",
        F.when(parse_compact_date(F.col("date")).isNull(), "bad_date")
        .when(bad_temp, "missing_temperature").alias("reason"))
    prec = drop_repeats(precipitation.select("station_id", "date", "precipitation"), FEED_KEY)
    p = prec.select(
        F.lit("precipitation").alias("feed"), "station_id", "date",
        F.when(parse_compact_date(F.col("date")).isNull(), "bad_date")
        .when(strip_outer(F.col("precipitation")) == "T", "trace")
        .when(parse_decimal(F.col("precipitation")).isNull(), "missing_precipitation")
        .alias("reason"))
    return t.unionByName(p).where(F.col("reason").isNotNull())


def _valid_days(feed: DataFrame, name: str) -> DataFrame:
    return (feed.select(F.lit(name).alias("feed"), "station_id",
                        parse_compact_date(F.col("date")).alias("day"))
            .where(F.col("day").isNotNull()).distinct())


def weather_coverage_gaps(temperature: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Maximal runs of days each station's feed lacks, within the feed's own span."""
    days = _valid_days(temperature, "temperature").unionByName(
        _valid_days(precipitation, "precipitation"))
    return missing_day_runs(days, ["feed", "station_id"], "day")


def station_monthly_climate(weather: DataFrame) -> DataFrame:
    """Monthly summary per station over cleaned weather rows."""
    return (weather.groupBy("station_id", F.year("date").cast("long").alias("year"),
                            F.month("date").cast("long").alias("month"))
            .agg(F.count(F.lit(1)).alias("days_reported"),
                 F.avg("max_temp_c").alias("avg_max_temp_c"),
                 F.avg("min_temp_c").alias("avg_min_temp_c"),
                 F.sum("precipitation_mm").alias("total_precipitation_mm"),
                 F.count_if(F.col("precipitation_mm") > 0).alias("wet_days"),
                 F.count_if(F.col("max_temp_c").isNull()).alias("missing_temp_days")))


def fill_temperature_gaps(weather: DataFrame) -> DataFrame:
    """Gap-free daily weather per station, carrying the last known temperature forward.

    The calendar of each station spans its own first..last day; the carry is a
    window per station ordered by day, whose size is bounded by that span.
    """
    spans = weather.groupBy("station_id").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    calendar = days_between(spans, ["station_id"], "_lo", "_hi", "date")
    full = calendar.join(weather, ["station_id", "date"], "left")
    w = (Window.partitionBy("station_id").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried_max = F.last("max_temp_c", ignorenulls=True).over(w)
    carried_min = F.last("min_temp_c", ignorenulls=True).over(w)
    return full.select(
        "station_id", "date",
        carried_max.alias("max_temp_c"), carried_min.alias("min_temp_c"),
        F.coalesce(F.col("precipitation_mm"), F.lit(0.0)).alias("precipitation_mm"),
        (F.col("max_temp_c").isNull() & carried_max.isNotNull()).alias("filled_max"),
        (F.col("min_temp_c").isNull() & carried_min.isNotNull()).alias("filled_min"))


def date_bounds_of(days: DataFrame, source: str) -> DataFrame:
    """min/max valid day and valid/invalid row counts of a column ``day`` (null = invalid)."""
    return days.agg(F.lit(source).alias("source"), F.min("day").alias("min_date"),
                    F.max("day").alias("max_date"),
                    F.count("day").alias("valid_rows"),
                    F.count_if(F.col("day").isNull()).alias("invalid_rows"))
