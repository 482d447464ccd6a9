"""Jobs over a folder of raw tables: each takes (spark, data_dir) and returns a DataFrame.

These are the entry points a scheduler runs. Each reads the raw Parquet tables
of ``data_dir`` with declared schemas and composes the plans; jobs that store
tables write them under the session's warehouse folder (see
``session.warehouse_for``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.params import WarehouseParams
from skyledger.plans import reports, warehouse
from skyledger.plans.warehouse import Build
from skyledger.sources.store import TableStore
from skyledger.sources.tables import RawTables, tables_version
from skyledger.session import checkpoint_dir, warehouse_for

WAREHOUSE_TABLES = ["dim_date", "dim_restaurant", "dim_user", "fact_reviews"]
BUILD_INPUTS = ["business", "review", "daily_temperature", "daily_precipitation"]


def build(spark: SparkSession, data_dir: str, params: WarehouseParams = WarehouseParams(),
          persist: bool = False) -> Build:
    """The lazily computed warehouse build of one raw-table folder."""
    return Build(RawTables(spark, data_dir), params, persist)


# ---------------------------------------------------------------- build stages

def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned weather of every station: one row per station and day."""
    from skyledger.plans.weather import clean_weather as clean
    raw = RawTables(spark, data_dir)
    return clean(raw.daily_temperature, raw.daily_precipitation)


def select_businesses(spark: SparkSession, data_dir: str,
                      params: WarehouseParams = WarehouseParams()) -> DataFrame:
    """Listings of the build's state, city and category pattern."""
    return build(spark, data_dir, params).listings


def select_reviews(spark: SparkSession, data_dir: str,
                   params: WarehouseParams = WarehouseParams()) -> DataFrame:
    """Dated reviews of the selected listings."""
    return build(spark, data_dir, params).reviews


def analysis_date_range(spark: SparkSession, data_dir: str,
                        params: WarehouseParams = WarehouseParams()) -> DataFrame:
    """The day range shared by the selected reviews and the station's weather."""
    start, end = build(spark, data_dir, params).range
    return spark.createDataFrame([(start, end)], "start_date date, end_date date")


def dim_date(spark: SparkSession, data_dir: str,
             params: WarehouseParams = WarehouseParams()) -> DataFrame:
    """Gap-free calendar of the analysis range with the station's weather."""
    return build(spark, data_dir, params).dim_date


def dim_restaurant(spark: SparkSession, data_dir: str,
                   params: WarehouseParams = WarehouseParams()) -> DataFrame:
    """Selected listings keyed 1..n by business_id."""
    return build(spark, data_dir, params).dim_restaurant


def dim_user(spark: SparkSession, data_dir: str,
             params: WarehouseParams = WarehouseParams()) -> DataFrame:
    """Authors of the selected reviews keyed 1..n by their first review_id."""
    return build(spark, data_dir, params).dim_user


def fact_reviews(spark: SparkSession, data_dir: str,
                 params: WarehouseParams = WarehouseParams()) -> DataFrame:
    """In-range selected reviews with an author and stars, with dimension keys."""
    return build(spark, data_dir, params).fact_reviews


# ---------------------------------------------------------------- build and store

def write_warehouse(b: Build, store: TableStore, tag: str | None = None) -> dict[str, int]:
    """Validate the four tables, then write dimensions first and the fact last.

    Nothing is written when validation finds anything. The commit rows that
    make the build visible are appended only after every table is written.
    """
    tables = b.tables()
    findings = warehouse.validation_findings(tables).limit(20).collect()
    if findings:
        raise ValueError(f"warehouse validation failed: {[r.asDict() for r in findings]}")
    build_id = store.new_build_id()
    counts = {}
    for name in ["dim_date", "dim_restaurant", "dim_user"]:
        counts[name] = store.write(build_id, name, tables[name], sort_by=[tables[name].columns[0]])
    quarantined = store.write(build_id, "quarantine", b.quarantine)
    # Clustered by day; the fact key breaks ties so a busy day spreads over several files.
    counts["fact_reviews"] = store.write(build_id, "fact_reviews", tables["fact_reviews"],
                                         cluster_by=["date_key", "review_fact_key"],
                                         sort_by=["date_key", "review_fact_key"])
    store.commit(build_id, {**counts, "quarantine": quarantined}, tag=tag)
    return counts


def create_star_schema(spark: SparkSession, warehouse_dir: str) -> dict[str, int]:
    """Make the four warehouse tables empty, with their declared schemas.

    This is a new committed snapshot of empty tables: earlier snapshots stay on
    disk (nothing is deleted) but are no longer what readers see.
    """
    store = TableStore(spark, warehouse_dir)
    build_id = store.new_build_id()
    counts = {name: store.write(build_id, name, spark.createDataFrame([], schemas.WAREHOUSE[name]))
              for name in WAREHOUSE_TABLES}
    store.commit(build_id, counts)
    return counts


def describe_star_schema(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Columns of the stored warehouse tables, their types and the constraints that builds keep."""
    rows = [(name, column, at, kind, column in schemas.REQUIRED[name], column in schemas.UNIQUE[name],
             schemas.FOREIGN_KEYS.get(column) if name == "fact_reviews" else None)
            for name, table in read_warehouse(spark, warehouse_dir).items()
            for at, (column, kind) in enumerate(table.dtypes, 1)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position bigint, "
                                 "data_type string, required boolean, is_unique boolean, refers_to string")


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """A warehouse, stored apart from the regular one, emptied again; describes its new tables."""
    target = warehouse_for(spark, data_dir, "reset")
    build_warehouse_into(spark, data_dir, target)
    create_star_schema(spark, target)
    return describe_star_schema(spark, target)


def build_warehouse_into(spark: SparkSession, data_dir: str, warehouse_dir: str,
                         params: WarehouseParams = WarehouseParams()) -> DataFrame:
    """Build, validate and store the four tables; one row per table with its row count."""
    version = tables_version(spark, data_dir, BUILD_INPUTS)  # before reading: later changes then show
    b = build(spark, data_dir, params, persist=True)
    try:
        counts = write_warehouse(b, TableStore(spark, warehouse_dir), version)
    finally:
        b.release()
    return spark.createDataFrame([(n, counts[n]) for n in WAREHOUSE_TABLES],
                                 "table_name string, row_count bigint")


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry point: raw inputs to the stored, validated star schema (default parameters)."""
    return build_warehouse_into(spark, data_dir, warehouse_for(spark, data_dir))


def read_warehouse(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """The four tables of the newest committed build; fails when there is none."""
    store = TableStore(spark, warehouse_dir)
    return {name: store.read(name).select(*schemas.WAREHOUSE[name].fieldNames())
            for name in WAREHOUSE_TABLES}


def analysis_reports_from(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The three weather reports over a stored warehouse, stacked."""
    t = read_warehouse(spark, warehouse_dir)
    fd = t["fact_reviews"].join(F.broadcast(t["dim_date"]), "date_key")
    return reports.stacked_reports(fd)


def analysis_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reports from the stored warehouse of ``data_dir``; fails if there is none."""
    return analysis_reports_from(spark, warehouse_for(spark, data_dir))


def build_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry point: the three reports from the stored warehouse, brought up to date with the raw tables first."""
    return analysis_reports_from(spark, _built_store(spark, data_dir).root)


# ---------------------------------------------------------------- reports

def _fd(spark, data_dir, params=WarehouseParams()):
    return build(spark, data_dir, params).facts_by_day


def rating_by_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and rating statistics on wet against dry days."""
    return reports.rating_by_precipitation(_fd(spark, data_dir))


def rating_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean rating per band of the day's maximum temperature."""
    return reports.rating_by_temperature(_fd(spark, data_dir))


def rating_by_weekend_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean rating for weekend/weekday crossed with wet/dry."""
    return reports.rating_by_weekend_precipitation(_fd(spark, data_dir))


def daily_review_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar day with its review count, mean rating and weather."""
    b = build(spark, data_dir)
    return reports.daily_review_weather(b.dim_date, b.facts)


def rolling_rating_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day review count, mean rating and wet days per calendar day."""
    b = build(spark, data_dir)
    return reports.rolling_rating_7day(b.dim_date, b.facts)


def monthly_rating_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of the calendar: weather summary, review count and mean rating."""
    b = build(spark, data_dir)
    return reports.monthly_rating_weather(b.dim_date, b.facts)


def rating_histogram_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of ratings within each temperature band."""
    return reports.rating_histogram_by_band(_fd(spark, data_dir))


def temperature_band_by_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean rating per temperature band and weekend flag."""
    return reports.temperature_band_by_weekend(_fd(spark, data_dir))


def yearly_rating_by_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: wet and dry review counts, mean ratings and shares."""
    return reports.yearly_rating_by_precipitation(_fd(spark, data_dir))


def rating_by_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count, mean rating and wet share per day of the week."""
    return reports.rating_by_day_of_week(_fd(spark, data_dir))


def restaurant_wet_dry_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per restaurant: mean rating on wet days minus on dry days."""
    b = build(spark, data_dir)
    return reports.restaurant_wet_dry_gap(b.facts_by_day, b.dim_restaurant)


def reviewer_weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: mean rating on wet days against dry days."""
    b = build(spark, data_dir)
    return reports.reviewer_weather_sensitivity(b.facts_by_day, b.dim_user)


def listing_vs_review_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each restaurant's listed stars against the mean rating of its facts."""
    b = build(spark, data_dir)
    return reports.listing_vs_review_stars(b.facts, b.dim_restaurant)


def top_restaurants_by_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten restaurants with most facts, ties to the smaller business_id."""
    b = build(spark, data_dir)
    return reports.top_restaurants_by_reviews(b.facts, b.dim_restaurant)


def category_rating_by_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wet/dry review count and mean rating per listing category."""
    from skyledger.functions.text import split_categories
    b = build(spark, data_dir)
    return reports.category_rating_by_precipitation(b.facts_by_day, b.listings, split_categories)


def precipitation_rating_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t statistic and degrees of freedom, wet against dry ratings."""
    return reports.precipitation_rating_ttest(_fd(spark, data_dir))


def wet_spell_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean rating within each run of consecutive wet days."""
    b = build(spark, data_dir)
    return reports.wet_spell_ratings(b.dim_date, b.facts)


def wet_day_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the reviews on wet days against those on dry days."""
    from skyledger.operators.joins import join_checked
    b = build(spark, data_dir)
    texts = join_checked(b.raw.review.select("review_id", "business_id", "text"),
                         b.listings.select("business_id"), "business_id", "left_semi",
                         small_rows=b.listing_rows)
    return reports.wet_day_terms(b.facts_by_day, texts.select("review_id", "text"))


def rating_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of rating on max temperature, precipitation, weekend."""
    return reports.rating_weather_regression(_fd(spark, data_dir))


def sampled_rating_by_precipitation(spark: SparkSession, data_dir: str,
                                    fraction: float = 0.1) -> DataFrame:
    """Wet/dry report estimated from a hash-selected sample of the facts."""
    return reports.sampled_rating_by_precipitation(_fd(spark, data_dir), fraction)


# ---------------------------------------------------------------- weather quality

def _feeds(spark, data_dir):
    raw = RawTables(spark, data_dir)
    return raw.daily_temperature, raw.daily_precipitation


def load_weather_files(spark: SparkSession, temperature_path: str, precipitation_path: str,
                       warehouse_dir: str) -> DataFrame:
    """Folders of headered weather CSV files as one cleaned table, stored under ``warehouse_dir``.

    Every file's columns are found by its own header. A file without a needed one fails the job
    before anything is written.
    """
    from skyledger.plans.weather import clean_weather as clean
    from skyledger.sources import csv
    feeds = (csv.read_headered_csv(spark, temperature_path, csv.TEMPERATURE_COLUMNS),
             csv.read_headered_csv(spark, precipitation_path, csv.PRECIPITATION_COLUMNS))
    return _written(TableStore(spark, warehouse_dir), "weather", clean(*feeds))


def quarantine_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather feed rows dropped or read as missing, with a reason; stored apart."""
    from skyledger.plans import weather
    out = weather.quarantine_weather(*_feeds(spark, data_dir))
    return _stored(spark, data_dir, "quarantine_weather", out)


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days missing from each station's feed within its own span."""
    from skyledger.plans import weather
    return weather.weather_coverage_gaps(*_feeds(spark, data_dir))


def station_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly climate summary per station from the cleaned weather."""
    from skyledger.plans import weather
    return weather.station_monthly_climate(clean_weather(spark, data_dir))


def fill_temperature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily weather per station, last known temperatures carried forward."""
    from skyledger.plans import weather
    return weather.fill_temperature_gaps(clean_weather(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid date range and valid/invalid counts of each dated raw source."""
    from skyledger.functions.dates import parse_compact_date, review_day
    from skyledger.plans.weather import date_bounds_of
    raw = RawTables(spark, data_dir)
    r = date_bounds_of(raw.review.select(review_day(F.col("date")).alias("day")), "review")
    t = date_bounds_of(raw.daily_temperature.select(
        parse_compact_date(F.col("date")).alias("day")), "daily_temperature")
    p = date_bounds_of(raw.daily_precipitation.select(
        parse_compact_date(F.col("date")).alias("day")), "daily_precipitation")
    return r.unionByName(t).unionByName(p)


def _stored(spark: SparkSession, data_dir: str, name: str, df: DataFrame,
            partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the table ``name`` of the warehouse folder for ``data_dir`` and read it back."""
    return _written(TableStore(spark, warehouse_for(spark, data_dir, name)), name, df, partition_by)


def _written(store: TableStore, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new committed snapshot of table ``name`` and read it back."""
    build_id = store.new_build_id()
    rows = store.write(build_id, name, df, partition_by=partition_by)
    store.commit(build_id, {name: rows})
    return store.read(name, build_id).select(*df.columns)


# ---------------------------------------------------------------- listings and reviews

def quarantine_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews that can never become facts, one row per reason; stored apart."""
    from skyledger.plans.reviews import quarantine_reasons
    return _stored(spark, data_dir, "quarantine_reviews",
                   quarantine_reasons(RawTables(spark, data_dir).review))


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated reviews stored by review year; failing rows stored apart."""
    from skyledger.plans.reviews import ingest_reviews as ingest
    from skyledger.plans.reviews import quarantine_reasons
    raw = RawTables(spark, data_dir)
    _stored(spark, data_dir, "quarantine_reviews", quarantine_reasons(raw.review))
    clean = ingest(raw.review).withColumn("review_year", F.year("review_date"))
    out = _stored(spark, data_dir, "reviews", clean, partition_by=["review_year"])
    return out.drop("review_year")


def ingest_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated listings with normalised places, stored as a table."""
    from skyledger.plans.listings import ingest_businesses as ingest
    return _stored(spark, data_dir, "listings", ingest(RawTables(spark, data_dir).business))


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose listing or author is missing from the raw tables."""
    from skyledger.plans.reviews import orphan_reviews as orphans
    raw = RawTables(spark, data_dir)
    return orphans(raw.review, raw.business, raw.reviewer)


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located listing with its nearest weather station and the distance."""
    from skyledger.plans.listings import located
    from skyledger.plans.listings import nearest_station as nearest
    raw = RawTables(spark, data_dir)
    return nearest(located(raw.business), raw.weather_station)


def listing_station_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every located listing, the spans of days in which one station in service was the nearest."""
    from skyledger.plans.station_spans import listing_station_spans as spans
    raw = RawTables(spark, data_dir)
    return spans(raw.business, raw.station_history)


def review_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review: its weather and its listing's and author's record so far, for training rating models."""
    from skyledger.plans.features import review_features
    raw = RawTables(spark, data_dir)
    return review_features(raw.review, raw.business, raw.weather_station, clean_weather(spark, data_dir))


def _city_inputs(spark, data_dir):
    raw = RawTables(spark, data_dir)
    return raw.review, raw.business, raw.weather_station, clean_weather(spark, data_dir)


def city_rating_by_precipitation(spark: SparkSession, data_dir: str,
                                 pattern: str | None = WarehouseParams().pattern) -> DataFrame:
    """Wet/dry ratings per city, each listing judged by its nearest station."""
    from skyledger.plans import activity
    return activity.city_rating_by_precipitation(*_city_inputs(spark, data_dir), pattern)


def city_rating_by_temperature(spark: SparkSession, data_dir: str,
                               pattern: str | None = WarehouseParams().pattern) -> DataFrame:
    """Ratings per city and temperature band of the nearest station."""
    from skyledger.plans import activity
    return activity.city_rating_by_temperature(*_city_inputs(spark, data_dir), pattern)


def city_monthly_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly review volume, listings reviewed and mean rating per city."""
    from skyledger.plans import activity
    raw = RawTables(spark, data_dir)
    return activity.city_monthly_reviews(raw.review, raw.business)


def restaurant_monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly review count, mean rating and distinct authors per listing."""
    from skyledger.plans import activity
    return activity.restaurant_monthly_ratings(RawTables(spark, data_dir).review)


def reviewer_activity_vs_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's reviews found against the counts its profile claims."""
    from skyledger.plans import activity
    raw = RawTables(spark, data_dir)
    return activity.reviewer_activity_vs_profile(raw.review, raw.reviewer)


def approx_distinct_reviewers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per month (HyperLogLog++)."""
    from skyledger.plans import activity
    return activity.approx_distinct_reviewers_by_month(RawTables(spark, data_dir).review)


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile text length per rating."""
    from skyledger.plans import activity
    return activity.approx_review_length_quantiles(RawTables(spark, data_dir).review)


# ---------------------------------------------------------------- profiling and checks

PROFILED_TABLES = ["business", "review", "reviewer", "weather_station", "daily_temperature",
                   "daily_precipitation"]


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, blanks and exact distinct values of every raw column."""
    from skyledger.plans.profiling import profile_columns
    from skyledger.sources.tables import read_raw_as_is
    parts = [profile_columns(read_raw_as_is(spark, data_dir, t), t) for t in PROFILED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys found in more than one raw row, repeats told from conflicts."""
    from skyledger.plans.profiling import repeated_keys
    raw = RawTables(spark, data_dir)
    station_day = F.concat(F.col("station_id"), F.lit("|"), F.col("date"))
    parts = [repeated_keys(raw.business, "business", F.col("business_id")),
             repeated_keys(raw.review, "review", F.col("review_id")),
             repeated_keys(raw.reviewer, "reviewer", F.col("user_id")),
             repeated_keys(raw.daily_temperature, "daily_temperature", station_day),
             repeated_keys(raw.daily_precipitation, "daily_precipitation", station_day)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Columns the build reads from each input, and those without which it cannot run.
NEEDED_COLUMNS = {
    "business": ["business_id", "name", "categories", "city", "state", "postal_code", "latitude",
                 "longitude", "stars", "review_count"],
    "review": ["review_id", "user_id", "business_id", "stars", "date"],
    "daily_temperature": ["station_id", "date", "min", "max"],
    "daily_precipitation": ["station_id", "date", "precipitation"],
}
REQUIRED_COLUMNS = {
    "business": ["business_id", "state", "city"],
    "review": ["review_id", "business_id", "date"],
    "daily_temperature": ["station_id", "date"],
    "daily_precipitation": ["station_id", "date"],
}


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns the build reads that are absent or hold no value."""
    from skyledger.plans.profiling import required_column_report
    from skyledger.sources.tables import read_raw_as_is
    parts = [required_column_report(read_raw_as_is(spark, data_dir, t), t, NEEDED_COLUMNS[t],
                                    REQUIRED_COLUMNS[t]) for t in NEEDED_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per field of the in-range selected reviews, before key lookups drop rows."""
    from skyledger.operators.checks import null_counts
    b = build(spark, data_dir)
    start, end = b.range
    return null_counts(warehouse.in_range(b.reviews, start, end),
                       ["review_id", "user_id", "business_id", "stars", "date"])


def stage_counts(spark: SparkSession, data_dir: str,
                 params: WarehouseParams = WarehouseParams()) -> DataFrame:
    """Rows left after each build stage, for monitoring (one aggregation per source)."""
    from skyledger.plans.listings import city_test, flattened, state_test
    from skyledger.functions.text import category_matches
    b = build(spark, data_dir, params)
    raw = b.raw
    listing_flags = flattened(raw.business).select(
        state_test(params.state).alias("s"),
        (state_test(params.state) & city_test(params.city)).alias("c"),
        (state_test(params.state) & city_test(params.city)
         & (category_matches(F.col("categories"), params.pattern) if params.pattern
            else F.lit(True))).alias("k"))
    lc = listing_flags.agg(F.count_if("s").alias("s"), F.count_if("c").alias("c"),
                           F.count_if("k").alias("k")).first()
    raw_b = raw.business.count()
    raw_r = raw.review.count()
    from skyledger.operators.joins import join_checked
    of_selected = (join_checked(raw.review.select("review_id", "business_id"),
                                b.listings.select("business_id"), "business_id", "left_semi",
                                small_rows=b.listing_rows)
                   .select("review_id").distinct().count())
    start, end = b.range
    rc = b.reviews.agg(F.count(F.lit(1)).alias("dated"),
                       F.count_if(F.col("date").between(F.lit(start), F.lit(end))).alias("rng")
                       ).first()
    counts = [("raw_businesses", raw_b), ("raw_reviews", raw_r), ("state_match", lc["s"]),
              ("city_match", lc["c"]), ("category_match", lc["k"]),
              ("reviews_of_selected", of_selected), ("reviews_dated", rc["dated"]),
              ("reviews_in_range", rc["rng"]), ("fact_rows", b.facts.count()),
              ("weather_days", b.weather.count()), ("dim_date_days", (end - start).days + 1),
              ("restaurants", b.listing_rows),
              ("users", warehouse.first_reviews(b.reviews).count())]
    return spark.createDataFrame([(k, int(v)) for k, v in counts], "stage string, row_count bigint")


# ---------------------------------------------------------------- stored-warehouse jobs

def _built_store(spark: SparkSession, data_dir: str, suffix: str = "") -> TableStore:
    """The stored warehouse of ``data_dir``, built anew if a raw table changed since the last build."""
    store = TableStore(spark, warehouse_for(spark, data_dir, suffix))
    if store.tag_of("fact_reviews") != tables_version(spark, data_dir, BUILD_INPUTS):
        build_warehouse_into(spark, data_dir, store.root)
    return store


def enrich_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored user dimension with names and profile fields from reviewer accounts."""
    from skyledger.plans.incremental import enrich_users
    store = _built_store(spark, data_dir)
    return enrich_users(store.read("dim_user"), RawTables(spark, data_dir).reviewer)


def refresh_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None,
                      params: WarehouseParams = WarehouseParams()) -> DataFrame:
    """Bring new listings, reviews and weather days into a stored warehouse; its fact table afterwards."""
    from skyledger.plans.incremental import refresh
    store = TableStore(spark, warehouse_dir or warehouse_for(spark, data_dir))
    b = build(spark, data_dir, params, persist=True)
    try:
        refresh(spark, store, b)
    finally:
        b.release()
    return read_warehouse(spark, store.root)["fact_reviews"]


def recommend_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten restaurants for every reviewer, learned from the facts whose review_id doesn't end in A.

    The others are held out to measure the recommendations.
    """
    from skyledger.plans.recommend import recommend
    checkpoint_dir(spark)
    return recommend(build(spark, data_dir).fact_reviews.where(~F.col("review_id").endswith("A")))


def _merged_weather(spark: SparkSession, data_dir: str, name: str) -> tuple[dict, dict]:
    """A warehouse stored apart from the regular one, before and after the weather updates."""
    from skyledger.plans.incremental import merge_weather
    raw = RawTables(spark, data_dir)
    store = TableStore(spark, warehouse_for(spark, data_dir, name))
    build_warehouse_into(spark, data_dir, store.root)
    before = read_warehouse(spark, store.root)
    merge_weather(spark, store, raw.review, raw.daily_temperature, raw.daily_precipitation, raw.weather_update)
    return before, read_warehouse(spark, store.root)


def merge_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored calendar after late and corrected weather days were merged into its warehouse."""
    return _merged_weather(spark, data_dir, "weather-updates")[1]["dim_date"]


def compare_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the warehouse that the weather updates added, removed or changed."""
    from skyledger.plans.audit import compare_warehouses as compare
    return compare(*_merged_weather(spark, data_dir, "audit"))


def store_fact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact table partitioned by year and month (sorted by date_key within each)
    and report the stored layout, read back from the written files."""
    from skyledger.plans.incremental import fact_month_layout, with_month
    store = _built_store(spark, data_dir)
    fact = with_month(store.read("fact_reviews").select(*schemas.FACT_REVIEWS.fieldNames()))
    build_id = store.new_build_id()
    rows = store.write(build_id, "fact_reviews_by_month", fact,
                       cluster_by=["year", "month", "date_key", "review_fact_key"],
                       partition_by=["year", "month"], sort_by=["year", "month", "date_key", "review_fact_key"])
    store.commit(build_id, {"fact_reviews_by_month": rows})
    return fact_month_layout(store.read("fact_reviews_by_month", build_id))


def trial_build_capped(spark: SparkSession, data_dir: str, n: int = 100_000,
                       params: WarehouseParams = WarehouseParams()) -> DataFrame:
    """A warehouse build over the n smallest-id raw listings and reviews, stored apart.

    The cap is an ordered limit: each partition keeps its own n smallest rows
    and only those candidates meet in one task, so n bounds what is gathered.
    """
    if n <= 0:
        raise ValueError("the row cap must be positive")
    raw = RawTables(spark, data_dir)
    capped = RawTables(spark, data_dir)
    capped._cache["business"] = raw.business.orderBy("business_id").limit(n)
    capped._cache["review"] = raw.review.orderBy("review_id").limit(n)
    b = Build(capped, params, persist=True)
    target = warehouse_for(spark, data_dir, f"trial{n}")
    try:
        counts = write_warehouse(b, TableStore(spark, target))
    finally:
        b.release()
    return spark.createDataFrame([(t, counts[t]) for t in WAREHOUSE_TABLES],
                                 "table_name string, row_count bigint")


def query_warehouse_sql(spark: SparkSession, warehouse_dir: str, sql: str) -> DataFrame:
    """Run caller-supplied Spark SQL over the stored tables, registered as temp views."""
    for name, df in read_warehouse(spark, warehouse_dir).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def query_warehouse(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    """The caller's Spark SQL over the stored warehouse tables."""
    store = _built_store(spark, data_dir)
    return query_warehouse_sql(spark, store.root, sql)


# ---------------------------------------------------------------- streaming

def _stream_paths(spark: SparkSession, data_dir: str, name: str, inputs: list[str]) -> tuple[TableStore, str]:
    """Sink and checkpoint of a stream over the tables as they are: a replaced table starts a stream of its own."""
    base = warehouse_for(spark, data_dir, f"{name}-{tables_version(spark, data_dir, inputs)[:12]}")
    return TableStore(spark, base + "/sink"), base + "/checkpoint"


def review_files(data_dir: str) -> str:
    """The review table as a stream's source: one file, or a folder of part files.

    Spark takes a plain stream path for a folder; a pattern may name either.
    """
    return f"{data_dir.rstrip('/')}/review.parque[t]"


def stream_facts_from(spark: SparkSession, warehouse_dir: str, folder: str, file_glob: str,
                      sink: TableStore, checkpoint: str, with_report: bool = False) -> None:
    """Stream review files of ``folder`` into fact deltas against stored dimensions."""
    from skyledger.streaming import reviews as streaming
    dims = read_warehouse(spark, warehouse_dir)
    loader = streaming.FactLoader(dims, sink, checkpoint, with_report)
    streaming.run_available(streaming.review_stream(spark, folder, file_glob), loader, checkpoint)


def stream_fact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming load of the review table into facts against the built dimensions."""
    from skyledger.streaming import reviews as streaming
    store = _built_store(spark, data_dir)
    sink, checkpoint = _stream_paths(spark, data_dir, "stream-facts", BUILD_INPUTS)
    stream_facts_from(spark, store.root, review_files(data_dir), "*.parquet", sink, checkpoint)
    return streaming.stored_facts(sink)


def stream_precipitation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wet/dry report kept current while reviews stream in."""
    from skyledger.streaming import reviews as streaming
    store = _built_store(spark, data_dir)
    sink, checkpoint = _stream_paths(spark, data_dir, "stream-report", BUILD_INPUTS)
    stream_facts_from(spark, store.root, review_files(data_dir), "*.parquet", sink, checkpoint,
                      with_report=True)
    return streaming.stored_result(sink, "precipitation_report",
                                   "had_precipitation boolean, num_reviews bigint, "
                                   "average_rating double, min_rating double, max_rating double")


def stream_daily_ratings_from(spark: SparkSession, folder: str, file_glob: str, sink: TableStore,
                              checkpoint: str) -> DataFrame:
    """Stream review files of a folder into the stored per-day ratings."""
    from skyledger.streaming import reviews as streaming
    loader = streaming.DailyRatingLoader(sink, checkpoint)
    streaming.run_available(streaming.review_stream(spark, folder, file_glob), loader, checkpoint)
    return streaming.stored_result(sink, "daily_ratings", "review_date date, num_reviews bigint, "
                                   "average_rating double, num_users bigint")


def stream_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review day: running count, mean stars and distinct authors over all listings."""
    sink, checkpoint = _stream_paths(spark, data_dir, "stream-daily", ["review"])
    return stream_daily_ratings_from(spark, review_files(data_dir), "*.parquet", sink, checkpoint)


# ---------------------------------------------------------------- graph and learning

def reviewer_friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reviewer's circle of friends: smallest reachable id and size."""
    from skyledger.plans.social import reviewer_friend_components as circles
    return circles(RawTables(spark, data_dir).reviewer)


def review_polarity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favourable-review probabilities for held-out reviews, learned from text."""
    from skyledger.plans.polarity import review_polarity_classifier as classify
    return classify(RawTables(spark, data_dir).review)


def build_multi_city_warehouse(spark: SparkSession, data_dir: str,
                               pattern: str | None = WarehouseParams().pattern) -> DataFrame:
    """Star schema for every city, each listing tied to its nearest station's weather;
    validated, then stored (dimensions first, fact last). One row per stored table."""
    from skyledger.plans.multicity import TABLE_ORDER, build_multi_city, multi_city_findings
    raw = RawTables(spark, data_dir)
    tables = build_multi_city(spark, raw.business, raw.review, raw.weather_station,
                              raw.daily_temperature, raw.daily_precipitation, pattern)
    findings = multi_city_findings(tables).limit(20).collect()
    if findings:
        raise ValueError(f"multi-city validation failed: {[r.asDict() for r in findings]}")
    store = TableStore(spark, warehouse_for(spark, data_dir, "multicity"))
    build_id = store.new_build_id()
    counts = {}
    for name in TABLE_ORDER:
        df = tables[name]
        if name == "fact_reviews":
            counts[name] = store.write(build_id, name, df,
                                       cluster_by=["date_key", "review_fact_key"],
                                       sort_by=["date_key", "review_fact_key"])
        else:
            counts[name] = store.write(build_id, name, df, sort_by=[df.columns[0]])
    store.commit(build_id, counts)
    return spark.createDataFrame([(n, counts[n]) for n in TABLE_ORDER],
                                 "table_name string, row_count bigint")


def multi_city_rating_by_precipitation(
        spark: SparkSession, data_dir: str,
        pattern: str | None = WarehouseParams().pattern) -> DataFrame:
    """Wet/dry ratings per city over the multi-city star schema (in-range facts with an
    author and stars, weather of each restaurant's nearest station)."""
    from skyledger.plans.multicity import build_multi_city, city_wet_dry_report
    raw = RawTables(spark, data_dir)
    tables = build_multi_city(spark, raw.business, raw.review, raw.weather_station,
                              raw.daily_temperature, raw.daily_precipitation, pattern)
    return city_wet_dry_report(tables)


def multi_city_rating_by_temperature(spark: SparkSession, data_dir: str,
                                     pattern: str | None = WarehouseParams().pattern) -> DataFrame:
    """Rating by temperature band per city over the multi-city star schema."""
    from skyledger.plans.multicity import build_multi_city, city_temperature_report
    raw = RawTables(spark, data_dir)
    tables = build_multi_city(spark, raw.business, raw.review, raw.weather_station,
                              raw.daily_temperature, raw.daily_precipitation, pattern)
    return city_temperature_report(tables)


def restaurant_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per restaurant and year: facts, mean rating and its change from the previous year."""
    b = build(spark, data_dir)
    return reports.restaurant_rating_trend(b.facts_by_day, b.dim_restaurant)


def city_weather_sensitivity(spark: SparkSession, data_dir: str,
                             pattern: str | None = WarehouseParams().pattern) -> DataFrame:
    """Per city: how much rain moves ratings (wet-minus-dry gap and Welch t statistic)."""
    from skyledger.plans import activity
    return activity.city_weather_sensitivity(*_city_inputs(spark, data_dir), pattern)
