"""Independent DuckDB SQL for the warehouse build and its reports.

Written independently of the DataFrame code, over the raw tables registered as
views under their own names, with the default parameters (NV, Reno,
Restaurant|Food, station ST10001). The tests run these in DuckDB and compare
the results with the Spark jobs.
"""

# Outer white space of any kind (ASCII, Unicode space separators, NEL).
_WS = r"[\s\p{Z}\x{85}]"

def _strip(x: str) -> str:
    return "regexp_replace(" + x + ", '^" + _WS + "+|" + _WS + "+$', '', 'g')"


def _decimal(x: str) -> str:
    s = _strip(x)
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
            f" THEN TRY_CAST({s} AS DOUBLE) END")


def _compact_day(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END"


def _review_day(x: str) -> str:
    return (f"CAST(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({x}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END AS DATE)")


def _round1(x: str) -> str:
    return f"(round_even(({x}) * 10.0, 0) / 10.0 + 0.0)"


def _f_to_c(x: str) -> str:
    return f"((CAST({x} AS DOUBLE) - CAST(32 AS DOUBLE)) * CAST(5 AS DOUBLE) / CAST(9 AS DOUBLE))"


def _flatten(x: str) -> str:
    arr = f"from_json({x}, '[\"VARCHAR\"]')"
    return (f"CASE WHEN {x} IS NULL THEN NULL "
            f"WHEN json_valid({x}) AND json_type({x}) = 'ARRAY' "
            f"THEN CASE WHEN len({arr}) = 0 THEN NULL ELSE array_to_string({arr}, ', ') END "
            f"ELSE {x} END")


def clean_weather_cte(station_filter: str = "") -> str:
    where = f"WHERE station_id = '{station_filter}'" if station_filter else ""
    return f"""
t_raw AS (SELECT DISTINCT station_id, date, min, max FROM daily_temperature {where}),
p_raw AS (SELECT DISTINCT station_id, date, precipitation FROM daily_precipitation {where}),
t AS (SELECT station_id, {_compact_day('date')} AS date, {_decimal('min')} AS min_f,
             {_decimal('max')} AS max_f FROM t_raw),
p AS (SELECT station_id, {_compact_day('date')} AS date, {_decimal('precipitation')} AS p_in FROM p_raw),
weather AS (
  SELECT COALESCE(t.station_id, p.station_id) AS station_id, COALESCE(t.date, p.date) AS date,
         {_round1(_f_to_c('t.min_f'))} AS min_temp_c,
         {_round1(_f_to_c('t.max_f'))} AS max_temp_c,
         {_round1('COALESCE(p.p_in * CAST(25.4 AS DOUBLE), 0.0)')} AS precipitation_mm
  FROM (SELECT * FROM t WHERE date IS NOT NULL) t
  FULL OUTER JOIN (SELECT * FROM p WHERE date IS NOT NULL) p
  ON t.station_id = p.station_id AND t.date = p.date)"""


CLEAN_WEATHER_SQL = "WITH " + clean_weather_cte() + "\nSELECT * FROM weather"

SELECTED_LISTINGS_CTE = f"""
b_flat AS (SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars,
                  review_count, is_open, {_flatten('categories')} AS categories
           FROM (SELECT DISTINCT * FROM business)),
listings AS (SELECT * FROM b_flat
             WHERE state = 'NV' AND lower({_strip('city')}) = 'reno'
               AND COALESCE(regexp_matches(categories, 'Restaurant|Food', 'i'), false))"""

SELECT_BUSINESSES_SQL = "WITH " + SELECTED_LISTINGS_CTE + "\nSELECT * FROM listings"

SELECTED_REVIEWS_CTE = SELECTED_LISTINGS_CTE + f""",
reviews AS (
  SELECT review_id, user_id, business_id, stars, {_review_day('date')} AS date
  FROM (SELECT DISTINCT review_id, user_id, business_id, stars, date FROM review) r
  WHERE business_id IN (SELECT business_id FROM listings)
    AND {_review_day('date')} IS NOT NULL)"""

SELECT_REVIEWS_SQL = "WITH " + SELECTED_REVIEWS_CTE + "\nSELECT * FROM reviews"

WAREHOUSE_CTE = SELECTED_REVIEWS_CTE + "," + clean_weather_cte("ST10001") + """,
bounds AS (
  SELECT greatest((SELECT min(date) FROM reviews), (SELECT min(date) FROM weather)) AS start_date,
         least((SELECT max(date) FROM reviews), (SELECT max(date) FROM weather)) AS end_date),
cal AS (SELECT CAST(d AS DATE) AS full_date
        FROM bounds, generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP),
                                     INTERVAL 1 DAY) AS g(d)),
dim_date AS (
  SELECT CAST(strftime(c.full_date, '%Y%m%d') AS BIGINT) AS date_key, c.full_date,
         CAST(year(c.full_date) AS BIGINT) AS year, CAST(month(c.full_date) AS BIGINT) AS month,
         CAST(day(c.full_date) AS BIGINT) AS day, CAST(isodow(c.full_date) - 1 AS BIGINT) AS day_of_week,
         dayname(c.full_date) AS day_name, monthname(c.full_date) AS month_name,
         CAST(quarter(c.full_date) AS BIGINT) AS quarter, isodow(c.full_date) IN (6, 7) AS is_weekend,
         w.max_temp_c, w.min_temp_c, COALESCE(w.precipitation_mm, 0.0) AS precipitation_mm,
         COALESCE(w.precipitation_mm, 0.0) > 0 AS had_precipitation
  FROM cal c LEFT JOIN weather w ON w.date = c.full_date),
dim_restaurant AS (
  SELECT CAST(row_number() OVER (ORDER BY business_id) AS BIGINT) AS restaurant_key, business_id, name,
         categories, city, state, postal_code, latitude, longitude, stars AS business_stars,
         review_count AS business_review_count
  FROM listings),
dim_user AS (
  SELECT CAST(row_number() OVER (ORDER BY min(review_id)) AS BIGINT) AS user_key, user_id,
         'N/A' AS name
  FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id),
fact_reviews AS (
  SELECT CAST(row_number() OVER (ORDER BY r.review_id) AS BIGINT) AS review_fact_key, r.review_id,
         d.date_key, dr.restaurant_key, du.user_key, r.stars AS rating
  FROM reviews r, bounds
  JOIN dim_date d ON d.full_date = r.date
  JOIN dim_restaurant dr ON dr.business_id = r.business_id
  JOIN dim_user du ON du.user_id = r.user_id
  WHERE r.date BETWEEN bounds.start_date AND bounds.end_date AND r.stars IS NOT NULL),
fd AS (SELECT f.*, d.* EXCLUDE (date_key) FROM fact_reviews f JOIN dim_date d USING (date_key))"""

_W = "WITH " + WAREHOUSE_CTE + "\n"

ANALYSIS_DATE_RANGE_SQL = _W + "SELECT start_date, end_date FROM bounds"
DIM_DATE_SQL = _W + "SELECT * FROM dim_date"
DIM_RESTAURANT_SQL = _W + "SELECT * FROM dim_restaurant"
DIM_USER_SQL = _W + "SELECT * FROM dim_user"
FACT_REVIEWS_SQL = _W + "SELECT * FROM fact_reviews"

RATING_BY_PRECIPITATION_SQL = _W + """
SELECT had_precipitation, count(*) AS num_reviews, avg(rating) AS average_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM fd WHERE precipitation_mm IS NOT NULL GROUP BY had_precipitation"""

_BAND = """CASE WHEN max_temp_c < 5 THEN 'Very Cold (<5 C)' WHEN max_temp_c < 15 THEN 'Cold (5-15 C)'
     WHEN max_temp_c < 25 THEN 'Mild (15-25 C)' WHEN max_temp_c < 35 THEN 'Warm (25-35 C)'
     ELSE 'Hot (>=35 C)' END"""

RATING_BY_TEMPERATURE_SQL = _W + f"""
SELECT {_BAND} AS temp_range, count(*) AS num_reviews, avg(rating) AS average_rating
FROM fd WHERE max_temp_c IS NOT NULL GROUP BY temp_range ORDER BY min(max_temp_c)"""

RATING_BY_WEEKEND_PRECIPITATION_SQL = _W + """
SELECT is_weekend, had_precipitation, count(*) AS num_reviews, avg(rating) AS average_rating
FROM fd WHERE precipitation_mm IS NOT NULL GROUP BY ALL ORDER BY is_weekend, had_precipitation"""

ANALYSIS_REPORTS_SQL = _W + f"""
SELECT 'precipitation' AS report, CAST(NULL AS BOOLEAN) AS is_weekend, had_precipitation,
       CAST(NULL AS VARCHAR) AS temp_range, count(*) AS num_reviews, avg(rating) AS average_rating
FROM fd GROUP BY had_precipitation
UNION ALL
SELECT 'temperature', NULL, NULL, {_BAND}, count(*), avg(rating)
FROM fd WHERE max_temp_c IS NOT NULL GROUP BY 4
UNION ALL
SELECT 'weekend_precipitation', is_weekend, had_precipitation, NULL, count(*), avg(rating)
FROM fd GROUP BY is_weekend, had_precipitation"""

BUILD_WAREHOUSE_SQL = _W + """
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_restaurant', count(*) FROM dim_restaurant
UNION ALL SELECT 'dim_user', count(*) FROM dim_user
UNION ALL SELECT 'fact_reviews', count(*) FROM fact_reviews"""

DAILY_REVIEW_WEATHER_SQL = _W + """
SELECT d.date_key, d.full_date, count(f.review_id) AS num_reviews, avg(f.rating) AS average_rating,
       d.max_temp_c, d.min_temp_c, d.precipitation_mm, d.had_precipitation, d.is_weekend
FROM dim_date d LEFT JOIN fact_reviews f USING (date_key)
GROUP BY ALL"""

MONTHLY_RATING_WEATHER_SQL = "WITH " + WAREHOUSE_CTE + """,
m AS (SELECT year, month, count(*) AS days, count(*) FILTER (WHERE had_precipitation) AS wet_days,
             avg(max_temp_c) AS avg_max_temp_c, sum(precipitation_mm) AS total_precipitation_mm
      FROM dim_date GROUP BY year, month),
r AS (SELECT year, month, count(*) AS num_reviews, avg(rating) AS average_rating FROM fd GROUP BY ALL)
SELECT m.*, COALESCE(r.num_reviews, 0) AS num_reviews, r.average_rating
FROM m LEFT JOIN r USING (year, month)"""

ROLLING_RATING_7DAY_SQL = "WITH " + WAREHOUSE_CTE + """,
per_day AS (SELECT d.date_key, d.full_date, d.had_precipitation, count(f.review_id) AS n,
                   sum(f.rating) AS s
            FROM dim_date d LEFT JOIN fact_reviews f USING (date_key) GROUP BY ALL)
SELECT date_key, CAST(sum(n) OVER w AS BIGINT) AS reviews_7d,
       sum(s) OVER w / nullif(sum(n) OVER w, 0) AS avg_rating_7d,
       CAST(sum(CAST(had_precipitation AS INTEGER)) OVER w AS BIGINT) AS wet_days_7d,
       CAST(count(*) OVER w AS BIGINT) AS window_days
FROM per_day
WINDOW w AS (ORDER BY full_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""

RATING_HISTOGRAM_BY_BAND_SQL = _W + f"""
SELECT temp_range, rating, num_reviews, num_reviews / sum(num_reviews) OVER (PARTITION BY temp_range) AS share
FROM (SELECT {_BAND} AS temp_range, rating, count(*) AS num_reviews
      FROM fd WHERE max_temp_c IS NOT NULL GROUP BY ALL)"""

TEMPERATURE_BAND_BY_WEEKEND_SQL = _W + f"""
SELECT {_BAND} AS temp_range, is_weekend, count(*) AS num_reviews, avg(rating) AS average_rating
FROM fd WHERE max_temp_c IS NOT NULL GROUP BY ALL ORDER BY min(max_temp_c), is_weekend"""

YEARLY_RATING_BY_PRECIPITATION_SQL = _W + """
SELECT year, had_precipitation, num_reviews, average_rating,
       num_reviews / sum(num_reviews) OVER (PARTITION BY year) AS share_of_year
FROM (SELECT year, had_precipitation, count(*) AS num_reviews, avg(rating) AS average_rating
      FROM fd GROUP BY year, had_precipitation)
ORDER BY year, had_precipitation"""

RATING_BY_DAY_OF_WEEK_SQL = _W + """
SELECT day_of_week, day_name, count(*) AS num_reviews, avg(rating) AS average_rating,
       avg(CAST(had_precipitation AS DOUBLE)) AS wet_fraction
FROM fd GROUP BY ALL ORDER BY day_of_week"""

_SPLIT = """
SELECT {key_cols}, count(*) FILTER (WHERE had_precipitation) AS wet_reviews,
       count(*) FILTER (WHERE NOT had_precipitation) AS dry_reviews,
       avg(rating) FILTER (WHERE had_precipitation) AS wet_avg,
       avg(rating) FILTER (WHERE NOT had_precipitation) AS dry_avg,
       avg(rating) FILTER (WHERE had_precipitation) - avg(rating) FILTER (WHERE NOT had_precipitation) AS gap
FROM fd JOIN {dim} USING ({join_key}) GROUP BY ALL
HAVING count(*) FILTER (WHERE had_precipitation) > 0 AND count(*) FILTER (WHERE NOT had_precipitation) > 0"""

RESTAURANT_WET_DRY_GAP_SQL = _W + _SPLIT.format(
    key_cols="restaurant_key, business_id", dim="dim_restaurant", join_key="restaurant_key")

REVIEWER_WEATHER_SENSITIVITY_SQL = _W + _SPLIT.format(
    key_cols="user_key, user_id", dim="dim_user", join_key="user_key")

LISTING_VS_REVIEW_STARS_SQL = _W + """
SELECT restaurant_key, business_id, business_stars, business_review_count, count(*) AS num_reviews,
       avg(rating) AS mean_rating, avg(rating) - business_stars AS difference
FROM fact_reviews JOIN dim_restaurant USING (restaurant_key)
GROUP BY restaurant_key, business_id, business_stars, business_review_count"""

TOP_RESTAURANTS_BY_REVIEWS_SQL = _W + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, business_id) AS BIGINT) AS rank,
       restaurant_key, business_id, name, count(*) AS num_reviews, avg(rating) AS average_rating
FROM fact_reviews JOIN dim_restaurant USING (restaurant_key)
GROUP BY restaurant_key, business_id, name ORDER BY rank LIMIT 10"""

CATEGORY_RATING_BY_PRECIPITATION_SQL = _W + """,
cats AS (SELECT DISTINCT restaurant_key, lower(""" + _strip("c") + """) AS category
         FROM dim_restaurant, unnest(string_split(categories, ',')) AS u(c))
SELECT category, had_precipitation, count(*) AS num_reviews, avg(rating) AS average_rating
FROM fd JOIN cats USING (restaurant_key) WHERE category <> '' GROUP BY ALL"""

PRECIPITATION_RATING_TTEST_SQL = _W + """,
g AS (SELECT count(*) FILTER (WHERE had_precipitation) AS n_wet,
             count(*) FILTER (WHERE NOT had_precipitation) AS n_dry,
             avg(rating) FILTER (WHERE had_precipitation) AS mean_wet,
             avg(rating) FILTER (WHERE NOT had_precipitation) AS mean_dry,
             var_samp(rating) FILTER (WHERE had_precipitation) AS var_wet,
             var_samp(rating) FILTER (WHERE NOT had_precipitation) AS var_dry FROM fd)
SELECT *, CASE WHEN n_wet >= 2 AND n_dry >= 2 AND NOT (var_wet = 0 AND var_dry = 0)
               THEN (mean_wet - mean_dry) / sqrt(var_wet / n_wet + var_dry / n_dry) END AS t,
       CASE WHEN n_wet >= 2 AND n_dry >= 2 AND NOT (var_wet = 0 AND var_dry = 0)
            THEN pow(var_wet / n_wet + var_dry / n_dry, 2)
                 / (pow(var_wet / n_wet, 2) / (n_wet - 1) + pow(var_dry / n_dry, 2) / (n_dry - 1)) END AS df
FROM g"""

WET_SPELL_RATINGS_SQL = "WITH " + WAREHOUSE_CTE + """,
wet AS (SELECT d.full_date, d.precipitation_mm, count(f.review_id) AS n, sum(f.rating) AS s,
               d.full_date - CAST(row_number() OVER (ORDER BY d.full_date) AS INTEGER) AS grp
        FROM dim_date d LEFT JOIN fact_reviews f USING (date_key)
        WHERE d.had_precipitation GROUP BY d.full_date, d.precipitation_mm)
SELECT min(full_date) AS spell_start, max(full_date) AS spell_end, count(*) AS days,
       sum(precipitation_mm) AS total_precipitation_mm, sum(n) AS num_reviews,
       sum(s) / nullif(sum(n), 0) AS average_rating
FROM wet GROUP BY grp"""

REGRESSION_INPUT_SQL = _W + """
SELECT rating, max_temp_c, precipitation_mm, CAST(is_weekend AS DOUBLE) AS w
FROM fd WHERE max_temp_c IS NOT NULL"""



def trial_build_capped_sql(n: int) -> str:
    """The build over the n smallest-id raw listings and reviews (repeats count separately)."""
    return (f"WITH business AS (SELECT * FROM main.business ORDER BY business_id LIMIT {n}),"
            f" review AS (SELECT * FROM main.review ORDER BY review_id LIMIT {n}), "
            + BUILD_WAREHOUSE_SQL[len("WITH "):])


TRIAL_BUILD_CAPPED_SQL = trial_build_capped_sql(100_000)

ENRICH_DIM_USER_SQL = _W + """
SELECT u.user_key, u.user_id, COALESCE(r.name, 'N/A') AS name,
       CASE WHEN regexp_full_match(r.member_since, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
            THEN try_strptime(CASE WHEN length(r.member_since) = 10 THEN r.member_since || ' 00:00:00'
                                   ELSE r.member_since END, '%Y-%m-%d %H:%M:%S') END AS member_since,
       r.fans, r.review_count
FROM dim_user u LEFT JOIN (SELECT DISTINCT user_id, name, member_since, fans, review_count FROM reviewer) r
USING (user_id)"""

STORE_FACT_BY_MONTH_SQL = _W + """
SELECT CAST(date_key // 10000 AS BIGINT) AS year, CAST(date_key // 100 % 100 AS BIGINT) AS month,
       count(*) AS row_count, min(date_key) AS min_date_key, max(date_key) AS max_date_key
FROM fact_reviews GROUP BY ALL"""

RESTAURANT_RATING_TREND_SQL = _W + """
SELECT restaurant_key, business_id, year, num_reviews, average_rating,
       average_rating - lag(average_rating) OVER (PARTITION BY business_id ORDER BY year) AS change
FROM (SELECT restaurant_key, business_id, year, count(*) AS num_reviews, avg(rating) AS average_rating
      FROM fd JOIN dim_restaurant USING (restaurant_key)
      GROUP BY restaurant_key, business_id, year)"""
