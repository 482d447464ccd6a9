"""The warehouse build and its reports against independent DuckDB SQL."""

import pytest

from skyledger import jobs
from skyledger.plans import warehouse_sql as ref
from tests.compare import assert_matches_sql
from tests.conftest import data_dir

CASES = [
    ("clean_weather", ref.CLEAN_WEATHER_SQL, False),
    ("select_businesses", ref.SELECT_BUSINESSES_SQL, False),
    ("select_reviews", ref.SELECT_REVIEWS_SQL, False),
    ("analysis_date_range", ref.ANALYSIS_DATE_RANGE_SQL, False),
    ("dim_date", ref.DIM_DATE_SQL, False),
    ("dim_restaurant", ref.DIM_RESTAURANT_SQL, False),
    ("dim_user", ref.DIM_USER_SQL, False),
    ("fact_reviews", ref.FACT_REVIEWS_SQL, False),
    ("rating_by_precipitation", ref.RATING_BY_PRECIPITATION_SQL, False),
    ("rating_by_temperature", ref.RATING_BY_TEMPERATURE_SQL, True),
    ("rating_by_weekend_precipitation", ref.RATING_BY_WEEKEND_PRECIPITATION_SQL, True),
    ("daily_review_weather", ref.DAILY_REVIEW_WEATHER_SQL, False),
    ("monthly_rating_weather", ref.MONTHLY_RATING_WEATHER_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf001(spark, duck_sf001, name, sql, ordered):
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    assert_matches_sql(df, duck_sf001, sql, ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", CASES[:9], ids=[c[0] for c in CASES[:9]])
def test_matches_sql_odd(spark, duck_odd, name, sql, ordered):
    df = getattr(jobs, name)(spark, data_dir("odd"))
    assert_matches_sql(df, duck_odd, sql, ordered=ordered)


def test_build_and_reports_from_store(spark, duck_sf001):
    counts = jobs.build_warehouse(spark, data_dir("sf0.01"))
    assert_matches_sql(counts, duck_sf001, ref.BUILD_WAREHOUSE_SQL)
    assert_matches_sql(jobs.build_and_report(spark, data_dir("sf0.01")), duck_sf001,
                       ref.ANALYSIS_REPORTS_SQL)


@pytest.mark.parametrize("name,sql", [("enrich_dim_user", ref.ENRICH_DIM_USER_SQL),
                                      ("store_fact_by_month", ref.STORE_FACT_BY_MONTH_SQL)])
def test_stored_warehouse_jobs(spark, duck_sf001, name, sql):
    assert_matches_sql(getattr(jobs, name)(spark, data_dir("sf0.01")), duck_sf001, sql)


@pytest.mark.parametrize("cap", [3, 1500])
def test_capped_trial_build(spark, duck_sf001, cap):
    if cap == 3:
        with pytest.raises(Exception):
            jobs.trial_build_capped(spark, data_dir("sf0.01"), n=cap).collect()
        return
    assert_matches_sql(jobs.trial_build_capped(spark, data_dir("sf0.01"), n=cap), duck_sf001,
                       ref.trial_build_capped_sql(cap))
