"""Warehouse reports, profiles and estimates against DuckDB SQL or brute force."""

import numpy as np
import pytest

from skyledger import jobs
from skyledger.plans import activity_sql, warehouse_sql as ref
from tests.compare import assert_matches_sql
from tests.conftest import data_dir

CASES = [
    ("rolling_rating_7day", ref.ROLLING_RATING_7DAY_SQL, False),
    ("rating_histogram_by_band", ref.RATING_HISTOGRAM_BY_BAND_SQL, False),
    ("temperature_band_by_weekend", ref.TEMPERATURE_BAND_BY_WEEKEND_SQL, True),
    ("yearly_rating_by_precipitation", ref.YEARLY_RATING_BY_PRECIPITATION_SQL, True),
    ("rating_by_day_of_week", ref.RATING_BY_DAY_OF_WEEK_SQL, True),
    ("restaurant_wet_dry_gap", ref.RESTAURANT_WET_DRY_GAP_SQL, False),
    ("reviewer_weather_sensitivity", ref.REVIEWER_WEATHER_SENSITIVITY_SQL, False),
    ("listing_vs_review_stars", ref.LISTING_VS_REVIEW_STARS_SQL, False),
    ("top_restaurants_by_reviews", ref.TOP_RESTAURANTS_BY_REVIEWS_SQL, True),
    ("category_rating_by_precipitation", ref.CATEGORY_RATING_BY_PRECIPITATION_SQL, False),
    ("precipitation_rating_ttest", ref.PRECIPITATION_RATING_TTEST_SQL, False),
    ("wet_spell_ratings", ref.WET_SPELL_RATINGS_SQL, False),
    ("restaurant_rating_trend", ref.RESTAURANT_RATING_TREND_SQL, False),
    ("profile_raw_columns", activity_sql.PROFILE_RAW_COLUMNS_SQL, False),
    ("check_unique_keys", activity_sql.CHECK_UNIQUE_KEYS_SQL, False),
    ("stage_counts", activity_sql.STAGE_COUNTS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck_sf001, duck_odd, folder, name, sql, ordered):
    con = duck_sf001 if folder == "sf0.01" else duck_odd
    df = getattr(jobs, name)(spark, data_dir(folder))
    assert_matches_sql(df, con, sql, ordered=ordered, rel=1e-7)


def test_regression_matches_least_squares(spark, duck_sf001):
    rows = np.array(duck_sf001.execute(ref.REGRESSION_INPUT_SQL).fetchall(), dtype=float)
    x = np.column_stack([np.ones(len(rows)), rows[:, 1], rows[:, 2], rows[:, 3]])
    beta, *_ = np.linalg.lstsq(x, rows[:, 0], rcond=None)
    got = {r["term"]: r for r in jobs.rating_weather_regression(spark, data_dir("sf0.01")).collect()}
    for term, b in zip(["intercept", "max_temp_c", "precipitation_mm", "is_weekend"], beta):
        assert got[term]["coefficient"] == pytest.approx(b, rel=1e-6, abs=1e-9)
        assert got[term]["n"] == len(rows)


def test_approx_distinct_within_five_percent(spark, duck_sf001):
    exact = {(y, m): n for y, m, n in duck_sf001.execute(
        activity_sql.APPROX_DISTINCT_EXACT_SQL).fetchall()}
    got = {(r["year"], r["month"]): r["approx_users"] for r in
           jobs.approx_distinct_reviewers_by_month(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_length_quantiles_rank_within_one_percent(spark, duck_sf001):
    lengths = {}
    for stars, n in duck_sf001.execute(activity_sql.REVIEW_LENGTHS_SQL).fetchall():
        lengths.setdefault(stars, []).append(n)
    got = jobs.approx_review_length_quantiles(spark, data_dir("sf0.01")).collect()
    assert {r["stars"] for r in got} == set(lengths)
    for r in got:
        values = sorted(lengths[r["stars"]])
        size = len(values)
        assert r["num_reviews"] == size
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = r[col]
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            assert lo <= hi, f"{col} {v} is not an actual length"
            target = q * size
            assert lo - 0.01 * size - 1 <= target <= hi + 0.01 * size + 1


def test_sampled_report_is_close_for_big_groups(spark, duck_sf001):
    exact = {r[0]: r for r in duck_sf001.execute(ref.RATING_BY_PRECIPITATION_SQL).fetchall()}
    got = jobs.sampled_rating_by_precipitation(spark, data_dir("sf0.01"), fraction=0.5).collect()
    for r in got:
        n = exact[r["had_precipitation"]][1]
        assert r["est_reviews"] > 0
        if n >= 500:
            assert abs(r["est_reviews"] - n) <= 0.15 * n
