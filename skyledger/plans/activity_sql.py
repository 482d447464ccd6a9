"""Independent DuckDB SQL for the feed-quality, activity and profiling jobs.

Independent of the DataFrame code; the tests compare the jobs with these.
"""

from skyledger.plans.warehouse_sql import (WAREHOUSE_CTE, _compact_day, _decimal, _flatten,
                                           _review_day, _strip, clean_weather_cte)

_BAND = """CASE WHEN max_temp_c < 5 THEN 'Very Cold (<5 C)' WHEN max_temp_c < 15 THEN 'Cold (5-15 C)'
     WHEN max_temp_c < 25 THEN 'Mild (15-25 C)' WHEN max_temp_c < 35 THEN 'Warm (25-35 C)'
     ELSE 'Hot (>=35 C)' END"""

QUARANTINE_WEATHER_SQL = f"""
SELECT * FROM (
  SELECT 'temperature' AS feed, station_id, date,
         CASE WHEN {_compact_day('date')} IS NULL THEN 'bad_date'
              WHEN {_decimal('min')} IS NULL OR {_decimal('max')} IS NULL THEN 'missing_temperature'
         END AS reason
  FROM (SELECT DISTINCT station_id, date, min, max FROM daily_temperature)
  UNION ALL
  SELECT 'precipitation', station_id, date,
         CASE WHEN {_compact_day('date')} IS NULL THEN 'bad_date'
              WHEN {_strip('precipitation')} = 'T' THEN 'trace'
              WHEN {_decimal('precipitation')} IS NULL THEN 'missing_precipitation' END
  FROM (SELECT DISTINCT station_id, date, precipitation FROM daily_precipitation))
WHERE reason IS NOT NULL"""

WEATHER_COVERAGE_GAPS_SQL = f"""
WITH days AS (
  SELECT DISTINCT 'temperature' AS feed, station_id, {_compact_day('date')} AS d FROM daily_temperature
  UNION
  SELECT DISTINCT 'precipitation', station_id, {_compact_day('date')} FROM daily_precipitation),
nxt AS (SELECT feed, station_id, d, lead(d) OVER (PARTITION BY feed, station_id ORDER BY d) AS n
        FROM days WHERE d IS NOT NULL)
SELECT feed, station_id, d + 1 AS gap_start, n - 1 AS gap_end, CAST(n - d - 1 AS BIGINT) AS days
FROM nxt WHERE n - d > 1"""

STATION_MONTHLY_CLIMATE_SQL = "WITH " + clean_weather_cte() + """
SELECT station_id, CAST(year(date) AS BIGINT) AS year, CAST(month(date) AS BIGINT) AS month,
       count(*) AS days_reported, avg(max_temp_c) AS avg_max_temp_c, avg(min_temp_c) AS avg_min_temp_c,
       sum(precipitation_mm) AS total_precipitation_mm,
       count(*) FILTER (WHERE precipitation_mm > 0) AS wet_days,
       count(*) FILTER (WHERE max_temp_c IS NULL) AS missing_temp_days
FROM weather GROUP BY ALL"""

FILL_TEMPERATURE_GAPS_SQL = "WITH " + clean_weather_cte() + """,
spans AS (SELECT station_id, min(date) AS lo, max(date) AS hi FROM weather GROUP BY station_id),
cal AS (SELECT station_id, CAST(d AS DATE) AS date
        FROM spans, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)),
j AS (SELECT c.station_id, c.date, w.max_temp_c AS mx, w.min_temp_c AS mn, w.precipitation_mm
      FROM cal c LEFT JOIN weather w USING (station_id, date)),
f AS (SELECT *, last_value(mx IGNORE NULLS) OVER win AS cmx, last_value(mn IGNORE NULLS) OVER win AS cmn
      FROM j WINDOW win AS (PARTITION BY station_id ORDER BY date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT station_id, date, cmx AS max_temp_c, cmn AS min_temp_c,
       COALESCE(precipitation_mm, 0.0) AS precipitation_mm,
       mx IS NULL AND cmx IS NOT NULL AS filled_max, mn IS NULL AND cmn IS NOT NULL AS filled_min
FROM f"""

DATE_BOUNDS_SQL = f"""
SELECT 'review' AS source, min(d) AS min_date, max(d) AS max_date, count(d) AS valid_rows,
       count(*) FILTER (WHERE d IS NULL) AS invalid_rows
FROM (SELECT {_review_day('date')} AS d FROM review)
UNION ALL
SELECT 'daily_temperature', min(d), max(d), count(d), count(*) FILTER (WHERE d IS NULL)
FROM (SELECT {_compact_day('date')} AS d FROM daily_temperature)
UNION ALL
SELECT 'daily_precipitation', min(d), max(d), count(d), count(*) FILTER (WHERE d IS NULL)
FROM (SELECT {_compact_day('date')} AS d FROM daily_precipitation)"""

_REVIEWS = "(SELECT DISTINCT review_id, user_id, business_id, stars, date FROM review)"

QUARANTINE_REVIEWS_SQL = f"""
SELECT review_id, reason, date, user_id, business_id, stars FROM (
  SELECT *, 'bad_date' AS reason FROM {_REVIEWS} WHERE {_review_day('date')} IS NULL
  UNION ALL SELECT *, 'no_user' FROM {_REVIEWS} WHERE user_id IS NULL
  UNION ALL SELECT *, 'no_stars' FROM {_REVIEWS} WHERE stars IS NULL)"""

ORPHAN_REVIEWS_SQL = f"""
SELECT review_id, business_id, user_id, missing_business, missing_user FROM (
  SELECT r.review_id, r.business_id, r.user_id,
         r.business_id NOT IN (SELECT business_id FROM business) AS missing_business,
         r.user_id IS NOT NULL AND r.user_id NOT IN (SELECT user_id FROM reviewer) AS missing_user
  FROM {_REVIEWS} r)
WHERE missing_business OR missing_user"""

_LOCATED = f"""
located AS (
  SELECT business_id, {_flatten('categories')} AS categories, latitude, longitude,
         upper({_strip('state')}) AS state, lower({_strip('city')}) AS city
  FROM (SELECT DISTINCT * FROM business)
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0.0 AND longitude = 0.0)),
dist AS (
  SELECT l.business_id, s.station_id,
         2 * 6371.0088 * asin(sqrt(least(1.0,
           pow(sin((radians(s.latitude) - radians(l.latitude)) / 2), 2)
           + cos(radians(l.latitude)) * cos(radians(s.latitude))
             * pow(sin((radians(s.longitude) - radians(l.longitude)) / 2), 2)))) AS distance_km
  FROM located l, weather_station s),
nearest AS (
  SELECT business_id, station_id, distance_km FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY distance_km, station_id) AS rn
    FROM dist) WHERE rn = 1)"""

NEAREST_STATION_SQL = "WITH " + _LOCATED + "\nSELECT * FROM nearest"

_COUNTED = f"""
counted AS (
  SELECT review_id, user_id, business_id, stars, {_review_day('date')} AS day FROM {_REVIEWS}
  WHERE {_review_day('date')} IS NOT NULL AND stars IS NOT NULL)"""

_CITY = "WITH " + _LOCATED + "," + _COUNTED + "," + clean_weather_cte() + """,
joined AS (
  SELECT l.state, l.city, w.max_temp_c, w.precipitation_mm, c.stars
  FROM counted c JOIN located l USING (business_id) JOIN nearest n USING (business_id)
  JOIN weather w ON w.station_id = n.station_id AND w.date = c.day
  WHERE COALESCE(regexp_matches(l.categories, 'Restaurant|Food', 'i'), false))
"""

CITY_RATING_BY_PRECIPITATION_SQL = _CITY + """
SELECT state, city, precipitation_mm > 0 AS had_precipitation, count(*) AS num_reviews,
       avg(stars) AS average_rating
FROM joined GROUP BY ALL"""

CITY_RATING_BY_TEMPERATURE_SQL = _CITY + f"""
SELECT state, city, {_BAND} AS temp_range, count(*) AS num_reviews, avg(stars) AS average_rating
FROM joined WHERE max_temp_c IS NOT NULL GROUP BY ALL"""

CITY_MONTHLY_REVIEWS_SQL = "WITH " + _COUNTED + f"""
SELECT upper({_strip('b.state')}) AS state, lower({_strip('b.city')}) AS city,
       CAST(year(c.day) AS BIGINT) AS year, CAST(month(c.day) AS BIGINT) AS month,
       count(*) AS num_reviews, count(DISTINCT c.business_id) AS num_businesses,
       avg(c.stars) AS average_rating
FROM counted c JOIN (SELECT DISTINCT business_id, city, state FROM business) b USING (business_id)
GROUP BY ALL"""

RESTAURANT_MONTHLY_RATINGS_SQL = "WITH " + _COUNTED + """
SELECT business_id, CAST(year(day) AS BIGINT) AS year, CAST(month(day) AS BIGINT) AS month,
       count(*) AS num_reviews, avg(stars) AS average_rating, count(DISTINCT user_id) AS num_users
FROM counted GROUP BY ALL"""

REVIEWER_ACTIVITY_VS_PROFILE_SQL = "WITH " + _COUNTED + """
SELECT c.user_id, count(*) AS reviews_found, min(c.day) AS first_review_date,
       max(c.day) AS last_review_date, avg(c.stars) AS mean_stars,
       p.review_count AS profile_review_count, p.average_stars AS profile_average_stars
FROM counted c JOIN (SELECT DISTINCT user_id, review_count, average_stars FROM reviewer) p USING (user_id)
GROUP BY c.user_id, p.review_count, p.average_stars"""

INGEST_BUSINESSES_SQL = f"""
SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars,
       review_count, is_open, {_flatten('categories')} AS categories,
       lower({_strip('city')}) AS city_norm, upper({_strip('state')}) AS state_norm,
       latitude IS NOT NULL AND longitude IS NOT NULL
         AND NOT (latitude = 0.0 AND longitude = 0.0) AS has_location
FROM (SELECT DISTINCT * FROM business)"""

CHECK_NOT_NULL_SQL = "WITH " + WAREHOUSE_CTE + """
SELECT column_name, null_rows, total_rows FROM (
  SELECT count(*) FILTER (WHERE review_id IS NULL) AS review_id,
         count(*) FILTER (WHERE user_id IS NULL) AS user_id,
         count(*) FILTER (WHERE business_id IS NULL) AS business_id,
         count(*) FILTER (WHERE stars IS NULL) AS stars,
         count(*) FILTER (WHERE date IS NULL) AS date, count(*) AS total_rows
  FROM reviews, bounds WHERE date BETWEEN start_date AND end_date)
UNPIVOT (null_rows FOR column_name IN (review_id, user_id, business_id, stars, date))"""

# Columns of the six raw tables, in order, with whether each is text.
_RAW_COLUMNS = {
    "business": [("business_id", 1), ("name", 1), ("address", 1), ("city", 1), ("state", 1),
                 ("postal_code", 1), ("latitude", 0), ("longitude", 0), ("stars", 0),
                 ("review_count", 0), ("is_open", 0), ("categories", 1)],
    "review": [("review_id", 1), ("user_id", 1), ("business_id", 1), ("stars", 0), ("useful", 0),
               ("funny", 0), ("cool", 0), ("text", 1), ("date", 1)],
    "reviewer": [("user_id", 1), ("name", 1), ("review_count", 0), ("member_since", 1),
                 ("friends", 0), ("useful", 0), ("fans", 0), ("average_stars", 0), ("elite", 1)],
    "weather_station": [("station_id", 1), ("name", 1), ("city", 1), ("state", 1), ("latitude", 0),
                        ("longitude", 0), ("elevation_m", 0)],
    "daily_temperature": [("station_id", 1), ("date", 1), ("min", 1), ("max", 1),
                          ("normal_min", 1), ("normal_max", 1)],
    "daily_precipitation": [("station_id", 1), ("date", 1), ("precipitation", 1),
                            ("precipitation_normal", 1)],
}


def _profile_one(table: str, column: str, text: int) -> str:
    blank = (f"count(*) FILTER (WHERE {_strip(column)} = '')" if text
             else "CAST(NULL AS BIGINT)")
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
            f"count(*) - count({column}) AS null_rows, {blank} AS blank_rows, "
            f"count(DISTINCT {column}) AS distinct_values FROM {table}")


PROFILE_RAW_COLUMNS_SQL = "\nUNION ALL\n".join(
    _profile_one(t, c, x) for t, cols in _RAW_COLUMNS.items() for c, x in cols)


def _repeats(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, k AS key_value, count(*) AS rows, "
            f"count(DISTINCT r) AS distinct_rows "
            f"FROM (SELECT {key} AS k, t AS r FROM {table} t) WHERE k IS NOT NULL "
            f"GROUP BY k HAVING count(*) > 1")


CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join([
    _repeats("business", "business_id"), _repeats("review", "review_id"),
    _repeats("reviewer", "user_id"),
    _repeats("daily_temperature", "station_id || '|' || date"),
    _repeats("daily_precipitation", "station_id || '|' || date")])

STAGE_COUNTS_SQL = "WITH " + WAREHOUSE_CTE + """,
flags AS (SELECT state = 'NV' AS s, state = 'NV' AND lower(""" + _strip("city") + """) = 'reno' AS c
          FROM b_flat)
SELECT 'raw_businesses' AS stage, (SELECT count(*) FROM business) AS row_count
UNION ALL SELECT 'raw_reviews', (SELECT count(*) FROM review)
UNION ALL SELECT 'state_match', (SELECT count(*) FILTER (WHERE s) FROM flags)
UNION ALL SELECT 'city_match', (SELECT count(*) FILTER (WHERE c) FROM flags)
UNION ALL SELECT 'category_match', (SELECT count(*) FROM listings)
UNION ALL SELECT 'reviews_of_selected', (SELECT count(DISTINCT review_id) FROM review
                                         WHERE business_id IN (SELECT business_id FROM listings))
UNION ALL SELECT 'reviews_dated', (SELECT count(*) FROM reviews)
UNION ALL SELECT 'reviews_in_range', (SELECT count(*) FROM reviews, bounds
                                      WHERE date BETWEEN start_date AND end_date)
UNION ALL SELECT 'fact_rows', (SELECT count(*) FROM fact_reviews)
UNION ALL SELECT 'weather_days', (SELECT count(*) FROM weather)
UNION ALL SELECT 'dim_date_days', (SELECT count(*) FROM dim_date)
UNION ALL SELECT 'restaurants', (SELECT count(*) FROM dim_restaurant)
UNION ALL SELECT 'users', (SELECT count(*) FROM dim_user)"""

APPROX_DISTINCT_EXACT_SQL = f"""
SELECT CAST(year(d) AS BIGINT) AS year, CAST(month(d) AS BIGINT) AS month,
       CAST(count(DISTINCT user_id) AS DOUBLE) AS exact_users
FROM (SELECT user_id, {_review_day('date')} AS d FROM review)
WHERE d IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL"""

REVIEW_LENGTHS_SQL = """
SELECT stars, length(text) AS n FROM (SELECT DISTINCT review_id, stars, text FROM review)
WHERE stars IS NOT NULL"""

STREAM_DAILY_RATINGS_SQL = "WITH " + _COUNTED + """
SELECT day AS review_date, count(*) AS num_reviews, avg(stars) AS average_rating,
       count(DISTINCT user_id) AS num_users
FROM counted GROUP BY day"""

MULTI_CITY_COUNTS_SQL = "WITH " + _LOCATED + "," + clean_weather_cte() + """,
sel AS (SELECT * FROM located WHERE COALESCE(regexp_matches(categories, 'Restaurant|Food', 'i'), false)),
reviews AS (
  SELECT review_id, user_id, business_id, stars, """ + _review_day("date") + """ AS day
  FROM (SELECT DISTINCT review_id, user_id, business_id, stars, date FROM review)
  WHERE business_id IN (SELECT business_id FROM sel) AND """ + _review_day("date") + """ IS NOT NULL),
bounds AS (SELECT greatest((SELECT min(day) FROM reviews), (SELECT min(date) FROM weather)) AS lo,
                  least((SELECT max(day) FROM reviews), (SELECT max(date) FROM weather)) AS hi)
SELECT 'dim_date' AS table_name, (SELECT CAST(hi - lo + 1 AS BIGINT) FROM bounds) AS row_count
UNION ALL SELECT 'dim_station', (SELECT count(DISTINCT station_id) FROM weather_station)
UNION ALL SELECT 'daily_weather', (SELECT count(*) FROM weather, bounds WHERE date BETWEEN lo AND hi)
UNION ALL SELECT 'dim_restaurant', (SELECT count(*) FROM sel)
UNION ALL SELECT 'dim_user', (SELECT count(DISTINCT user_id) FROM reviews)
UNION ALL SELECT 'fact_reviews', (SELECT count(*) FROM reviews, bounds
                                  WHERE day BETWEEN lo AND hi AND user_id IS NOT NULL
                                    AND stars IS NOT NULL)"""

_MULTI_CITY_FACTS = "WITH " + _LOCATED + "," + clean_weather_cte() + """,
sel AS (SELECT * FROM located WHERE COALESCE(regexp_matches(categories, 'Restaurant|Food', 'i'), false)),
reviews AS (
  SELECT review_id, user_id, business_id, stars, """ + _review_day("date") + """ AS day
  FROM (SELECT DISTINCT review_id, user_id, business_id, stars, date FROM review)
  WHERE business_id IN (SELECT business_id FROM sel) AND """ + _review_day("date") + """ IS NOT NULL),
bounds AS (SELECT greatest((SELECT min(day) FROM reviews), (SELECT min(date) FROM weather)) AS lo,
                  least((SELECT max(day) FROM reviews), (SELECT max(date) FROM weather)) AS hi),
judged AS (
  SELECT s.state, s.city, w.max_temp_c, w.precipitation_mm, r.stars
  FROM reviews r JOIN sel s ON s.business_id = r.business_id
  JOIN nearest n ON n.business_id = r.business_id
  JOIN weather w ON w.station_id = n.station_id AND w.date = r.day, bounds
  WHERE r.day BETWEEN bounds.lo AND bounds.hi AND r.user_id IS NOT NULL AND r.stars IS NOT NULL)
"""

MULTI_CITY_RATING_BY_PRECIPITATION_SQL = _MULTI_CITY_FACTS + """
SELECT state, city, precipitation_mm > 0 AS had_precipitation, count(*) AS num_reviews,
       avg(stars) AS average_rating
FROM judged GROUP BY ALL"""

MULTI_CITY_RATING_BY_TEMPERATURE_SQL = _MULTI_CITY_FACTS + f"""
SELECT state, city, {_BAND} AS temp_range, count(*) AS num_reviews, avg(stars) AS average_rating
FROM judged WHERE max_temp_c IS NOT NULL GROUP BY ALL"""

INGEST_REVIEWS_SQL = f"""
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text,
       try_strptime(CASE WHEN length(date) = 10 THEN date || ' 00:00:00' ELSE date END,
                    '%Y-%m-%d %H:%M:%S') AS review_time,
       {_review_day('date')} AS review_date
FROM (SELECT DISTINCT * FROM review)
WHERE {_review_day('date')} IS NOT NULL AND user_id IS NOT NULL AND stars IS NOT NULL"""


def _required(table: str, column: str, required: bool) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, true AS present, "
            f"count({column}) AS non_null_rows, "
            f"{'count(' + column + ') = 0' if required else 'false'} AS finding FROM {table}")


# Columns the build reads, and whether each is required, per input (all present in these tables).
_NEEDED = {
    "business": [("business_id", 1), ("name", 0), ("categories", 0), ("city", 1), ("state", 1),
                 ("postal_code", 0), ("latitude", 0), ("longitude", 0), ("stars", 0),
                 ("review_count", 0)],
    "review": [("review_id", 1), ("user_id", 0), ("business_id", 1), ("stars", 0), ("date", 1)],
    "daily_temperature": [("station_id", 1), ("date", 1), ("min", 0), ("max", 0)],
    "daily_precipitation": [("station_id", 1), ("date", 1), ("precipitation", 0)],
}

CHECK_REQUIRED_COLUMNS_SQL = "\nUNION ALL\n".join(
    _required(t, c, bool(r)) for t, cols in _NEEDED.items() for c, r in cols)

CITY_WEATHER_SENSITIVITY_SQL = _CITY + """,
g AS (SELECT state, city,
             count(*) FILTER (WHERE precipitation_mm > 0) AS nw,
             count(*) FILTER (WHERE NOT precipitation_mm > 0) AS nd,
             avg(stars) FILTER (WHERE precipitation_mm > 0) AS mw,
             avg(stars) FILTER (WHERE NOT precipitation_mm > 0) AS md,
             var_samp(stars) FILTER (WHERE precipitation_mm > 0) AS vw,
             var_samp(stars) FILTER (WHERE NOT precipitation_mm > 0) AS vd
      FROM joined GROUP BY state, city)
SELECT state, city, nw AS wet_reviews, nd AS dry_reviews, mw AS wet_avg, md AS dry_avg,
       mw - md AS gap,
       CASE WHEN nw >= 2 AND nd >= 2 AND NOT (vw = 0 AND vd = 0)
            THEN (mw - md) / sqrt(vw / nw + vd / nd) END AS t
FROM g"""
