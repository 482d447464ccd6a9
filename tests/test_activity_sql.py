"""Feed-quality, activity and profiling jobs against independent DuckDB SQL."""

import pytest

from skyledger import jobs
from skyledger.plans import activity_sql as ref
from tests.compare import assert_matches_sql
from tests.conftest import data_dir

CASES = [
    ("quarantine_weather", ref.QUARANTINE_WEATHER_SQL),
    ("weather_coverage_gaps", ref.WEATHER_COVERAGE_GAPS_SQL),
    ("station_monthly_climate", ref.STATION_MONTHLY_CLIMATE_SQL),
    ("fill_temperature_gaps", ref.FILL_TEMPERATURE_GAPS_SQL),
    ("date_bounds", ref.DATE_BOUNDS_SQL),
    ("quarantine_reviews", ref.QUARANTINE_REVIEWS_SQL),
    ("orphan_reviews", ref.ORPHAN_REVIEWS_SQL),
    ("nearest_station", ref.NEAREST_STATION_SQL),
    ("city_rating_by_precipitation", ref.CITY_RATING_BY_PRECIPITATION_SQL),
    ("city_rating_by_temperature", ref.CITY_RATING_BY_TEMPERATURE_SQL),
    ("city_monthly_reviews", ref.CITY_MONTHLY_REVIEWS_SQL),
    ("restaurant_monthly_ratings", ref.RESTAURANT_MONTHLY_RATINGS_SQL),
    ("reviewer_activity_vs_profile", ref.REVIEWER_ACTIVITY_VS_PROFILE_SQL),
    ("ingest_businesses", ref.INGEST_BUSINESSES_SQL),
    ("ingest_reviews", ref.INGEST_REVIEWS_SQL),
    ("check_required_columns", ref.CHECK_REQUIRED_COLUMNS_SQL),
    ("check_not_null", ref.CHECK_NOT_NULL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck_sf001, duck_odd, folder, name, sql):
    con = duck_sf001 if folder == "sf0.01" else duck_odd
    df = getattr(jobs, name)(spark, data_dir(folder))
    assert_matches_sql(df, con, sql)


def test_multi_city_table_sizes(spark, duck_sf001):
    df = jobs.build_multi_city_warehouse(spark, data_dir("sf0.01"))
    assert_matches_sql(df, duck_sf001, ref.MULTI_CITY_COUNTS_SQL)


def test_multi_city_wet_dry_report(spark, duck_sf001):
    df = jobs.multi_city_rating_by_precipitation(spark, data_dir("sf0.01"))
    assert_matches_sql(df, duck_sf001, ref.MULTI_CITY_RATING_BY_PRECIPITATION_SQL)


def test_multi_city_temperature_report(spark, duck_sf001):
    df = jobs.multi_city_rating_by_temperature(spark, data_dir("sf0.01"))
    assert_matches_sql(df, duck_sf001, ref.MULTI_CITY_RATING_BY_TEMPERATURE_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_city_weather_sensitivity(spark, duck_sf001, duck_odd, folder):
    con = duck_sf001 if folder == "sf0.01" else duck_odd
    df = jobs.city_weather_sensitivity(spark, data_dir(folder))
    assert_matches_sql(df, con, ref.CITY_WEATHER_SENSITIVITY_SQL, rel=1e-7)
