"""Reports over the warehouse.

Inputs are facts joined to their day (``facts_by_day``: review_id, date_key,
business_id, user_id, rating plus the dim_date columns) or, where a report
needs whole days, dim_date and per-day fact aggregates. Every report reduces
the facts with partial aggregation before any shuffle, so the shuffled data
is bounded by the number of groups, not the number of reviews.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.bands import band_order, temperature_band


def _count():
    """Row count of a group."""
    return F.count(F.lit(1))


def rating_by_precipitation(fd: DataFrame) -> DataFrame:
    """Review count and rating statistics on wet against dry days (row order not fixed)."""
    return (fd.where(F.col("precipitation_mm").isNotNull()).groupBy("had_precipitation")
            .agg(_count().alias("num_reviews"), F.avg("rating").alias("average_rating"),
                 F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating")))


def rating_by_temperature(fd: DataFrame) -> DataFrame:
    """Review count and mean rating per band of the day's maximum temperature, coldest first."""
    t = F.col("max_temp_c")
    return (fd.where(t.isNotNull())
            .groupBy(temperature_band(t).alias("temp_range"))
            .agg(_count().alias("num_reviews"), F.avg("rating").alias("average_rating"),
                 F.min(t).alias("_coldest"))
            .orderBy("_coldest").drop("_coldest"))


def rating_by_weekend_precipitation(fd: DataFrame) -> DataFrame:
    """Review count and mean rating for weekend/weekday crossed with wet/dry days."""
    return (fd.where(F.col("precipitation_mm").isNotNull())
            .groupBy("is_weekend", "had_precipitation")
            .agg(_count().alias("num_reviews"), F.avg("rating").alias("average_rating"))
            .orderBy("is_weekend", "had_precipitation"))


def stacked_reports(fd: DataFrame) -> DataFrame:
    """The three weather reports as one long table."""
    null_b, null_s = F.lit(None).cast("boolean"), F.lit(None).cast("string")
    p = rating_by_precipitation(fd).select(
        F.lit("precipitation").alias("report"), null_b.alias("is_weekend"), "had_precipitation",
        null_s.alias("temp_range"), "num_reviews", "average_rating")
    t = rating_by_temperature(fd).select(
        F.lit("temperature").alias("report"), null_b.alias("is_weekend"),
        null_b.alias("had_precipitation"), "temp_range", "num_reviews", "average_rating")
    w = rating_by_weekend_precipitation(fd).select(
        F.lit("weekend_precipitation").alias("report"), "is_weekend", "had_precipitation",
        null_s.alias("temp_range"), "num_reviews", "average_rating")
    return p.unionByName(t).unionByName(w)


def per_day(facts: DataFrame) -> DataFrame:
    """Facts reduced to one row per day: count and rating sum."""
    return facts.groupBy("date_key").agg(_count().alias("_n"), F.sum("rating").alias("_s"))


def _days_with_facts(dim_date: DataFrame, facts: DataFrame) -> DataFrame:
    """Every dim_date day with its fact count and rating sum (0 and null when none)."""
    return (dim_date.join(per_day(facts), "date_key", "left")
            .withColumn("_n", F.coalesce(F.col("_n"), F.lit(0)).cast("long")))


def daily_review_weather(dim_date: DataFrame, facts: DataFrame) -> DataFrame:
    d = _days_with_facts(dim_date, facts)
    return d.select("date_key", "full_date", F.col("_n").alias("num_reviews"),
                    (F.col("_s") / F.col("_n")).alias("average_rating"), "max_temp_c",
                    "min_temp_c", "precipitation_mm", "had_precipitation", "is_weekend")


def rolling_rating_7day(dim_date: DataFrame, facts: DataFrame) -> DataFrame:
    """Trailing seven-day window over the calendar (bounded by the number of days)."""
    d = _days_with_facts(dim_date, facts).withColumn("_day", F.unix_date("full_date"))
    w = Window.orderBy("_day").rangeBetween(-6, 0)
    n = F.sum("_n").over(w)
    return d.select(
        "date_key", n.cast("long").alias("reviews_7d"),
        (F.sum("_s").over(w) / F.when(n > 0, n)).alias("avg_rating_7d"),
        F.sum(F.col("had_precipitation").cast("long")).over(w).cast("long").alias("wet_days_7d"),
        F.count(F.lit(1)).over(w).cast("long").alias("window_days"))


def monthly_rating_weather(dim_date: DataFrame, facts: DataFrame) -> DataFrame:
    d = _days_with_facts(dim_date, facts)
    n = F.sum("_n")
    return (d.groupBy("year", "month")
            .agg(_count().alias("days"), F.count_if("had_precipitation").alias("wet_days"),
                 F.avg("max_temp_c").alias("avg_max_temp_c"),
                 F.sum("precipitation_mm").alias("total_precipitation_mm"),
                 n.cast("long").alias("num_reviews"),
                 (F.sum("_s") / F.when(n > 0, n)).alias("average_rating")))


def rating_histogram_by_band(fd: DataFrame) -> DataFrame:
    t = F.col("max_temp_c")
    counts = (fd.where(t.isNotNull())
              .groupBy(temperature_band(t).alias("temp_range"), "rating")
              .agg(_count().alias("num_reviews")))
    band_total = F.sum("num_reviews").over(Window.partitionBy("temp_range"))
    return counts.withColumn("share", F.col("num_reviews") / band_total)


def temperature_band_by_weekend(fd: DataFrame) -> DataFrame:
    t = F.col("max_temp_c")
    return (fd.where(t.isNotNull())
            .groupBy(temperature_band(t).alias("temp_range"), "is_weekend")
            .agg(_count().alias("num_reviews"), F.avg("rating").alias("average_rating"),
                 F.min(band_order(t)).alias("_band"))
            .orderBy("_band", "is_weekend").drop("_band"))


def yearly_rating_by_precipitation(fd: DataFrame) -> DataFrame:
    g = (fd.groupBy("year", "had_precipitation")
         .agg(_count().alias("num_reviews"), F.avg("rating").alias("average_rating")))
    year_total = F.sum("num_reviews").over(Window.partitionBy("year"))
    return (g.withColumn("share_of_year", F.col("num_reviews") / year_total)
            .orderBy("year", "had_precipitation"))


def rating_by_day_of_week(fd: DataFrame) -> DataFrame:
    return (fd.groupBy("day_of_week", "day_name")
            .agg(_count().alias("num_reviews"), F.avg("rating").alias("average_rating"),
                 F.avg(F.col("had_precipitation").cast("double")).alias("wet_fraction"))
            .orderBy("day_of_week"))


def wet_dry_split(fd: DataFrame, key: str) -> DataFrame:
    """Per ``key``: wet and dry fact counts and mean ratings, both kinds present."""
    wet = F.col("had_precipitation")
    g = fd.groupBy(key).agg(
        F.count_if(wet).alias("wet_reviews"), F.count_if(~wet).alias("dry_reviews"),
        F.avg(F.when(wet, F.col("rating"))).alias("wet_avg"),
        F.avg(F.when(~wet, F.col("rating"))).alias("dry_avg"))
    return (g.where((F.col("wet_reviews") > 0) & (F.col("dry_reviews") > 0))
            .withColumn("gap", F.col("wet_avg") - F.col("dry_avg")))


def restaurant_wet_dry_gap(fd: DataFrame, dim_restaurant: DataFrame) -> DataFrame:
    g = wet_dry_split(fd, "business_id")
    return g.join(dim_restaurant.select("business_id", "restaurant_key"), "business_id").select(
        "restaurant_key", "business_id", "wet_reviews", "dry_reviews", "wet_avg", "dry_avg", "gap")


def reviewer_weather_sensitivity(fd: DataFrame, dim_user: DataFrame) -> DataFrame:
    g = wet_dry_split(fd, "user_id")
    return g.join(dim_user.select("user_id", "user_key"), "user_id").select(
        "user_key", "user_id", "wet_reviews", "dry_reviews", "wet_avg", "dry_avg", "gap")


def per_business(facts: DataFrame) -> DataFrame:
    return facts.groupBy("business_id").agg(_count().alias("num_reviews"),
                                            F.avg("rating").alias("mean_rating"))


def listing_vs_review_stars(facts: DataFrame, dim_restaurant: DataFrame) -> DataFrame:
    g = per_business(facts)
    return g.join(dim_restaurant, "business_id").select(
        "restaurant_key", "business_id", "business_stars", "business_review_count", "num_reviews",
        "mean_rating", (F.col("mean_rating") - F.col("business_stars")).alias("difference"))


def top_restaurants_by_reviews(facts: DataFrame, dim_restaurant: DataFrame, k: int = 10) -> DataFrame:
    """The k restaurants with most facts (ties to the smaller business_id)."""
    top = per_business(facts).orderBy(F.desc("num_reviews"), F.asc("business_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("num_reviews"), F.asc("business_id"))).cast("long"))
    return (ranked.join(dim_restaurant.select("business_id", "restaurant_key", "name"), "business_id")
            .select("rank", "restaurant_key", "business_id", "name", "num_reviews",
                    F.col("mean_rating").alias("average_rating"))
            .orderBy("rank"))


def category_rating_by_precipitation(fd: DataFrame, listings: DataFrame,
                                     split_categories) -> DataFrame:
    """Per (category, wet) counts and means; facts are reduced per listing before the join."""
    per_listing = fd.groupBy("business_id", "had_precipitation").agg(
        _count().alias("_n"), F.sum("rating").alias("_s"))
    cats = listings.select("business_id",
                           F.explode(split_categories(F.col("categories"))).alias("category"))
    joined = per_listing.join(cats, "business_id")
    return (joined.groupBy("category", "had_precipitation")
            .agg(F.sum("_n").cast("long").alias("num_reviews"),
                 (F.sum("_s") / F.sum("_n")).alias("average_rating")))


def precipitation_rating_ttest(fd: DataFrame) -> DataFrame:
    """Welch's t statistic and degrees of freedom, wet against dry (one aggregation pass)."""
    wet = F.col("had_precipitation")
    g = fd.agg(
        F.count_if(wet).alias("n_wet"), F.count_if(~wet).alias("n_dry"),
        F.avg(F.when(wet, F.col("rating"))).alias("mean_wet"),
        F.avg(F.when(~wet, F.col("rating"))).alias("mean_dry"),
        F.var_samp(F.when(wet, F.col("rating"))).alias("var_wet"),
        F.var_samp(F.when(~wet, F.col("rating"))).alias("var_dry"))
    a = F.col("var_wet") / F.col("n_wet")
    b = F.col("var_dry") / F.col("n_dry")
    ok = ((F.col("n_wet") >= 2) & (F.col("n_dry") >= 2)
          & ~((F.col("var_wet") == 0) & (F.col("var_dry") == 0)))
    t = (F.col("mean_wet") - F.col("mean_dry")) / F.sqrt(a + b)
    df = F.pow(a + b, 2) / (F.pow(a, 2) / (F.col("n_wet") - 1) + F.pow(b, 2) / (F.col("n_dry") - 1))
    return g.select("n_wet", "n_dry", "mean_wet", "mean_dry", "var_wet", "var_dry",
                    F.when(ok, t).alias("t"), F.when(ok, df).alias("df"))


def wet_spell_ratings(dim_date: DataFrame, facts: DataFrame) -> DataFrame:
    """Maximal runs of consecutive wet calendar days with their facts.

    A wet day minus its position among wet days is constant along a run, so
    runs come from one window over the (bounded) calendar and one aggregation.
    """
    wet_days = _days_with_facts(dim_date.where(F.col("had_precipitation")), facts)
    run = F.date_sub(F.col("full_date"),
                     F.row_number().over(Window.orderBy("full_date")).cast("int"))
    n = F.sum("_n")
    return (wet_days.withColumn("_run", run).groupBy("_run")
            .agg(F.min("full_date").alias("spell_start"), F.max("full_date").alias("spell_end"),
                 _count().alias("days"), F.sum("precipitation_mm").alias("total_precipitation_mm"),
                 n.cast("long").alias("num_reviews"),
                 (F.sum("_s") / F.when(n > 0, n)).alias("average_rating"))
            .drop("_run"))


REGRESSION_TERMS = ["intercept", "max_temp_c", "precipitation_mm", "is_weekend"]


def wet_day_terms(facts_by_day: DataFrame, texts: DataFrame) -> DataFrame:
    """Per word: the facts on wet and on dry days whose text has it, their shares and the ratio.

    ``texts`` has ``review_id`` and ``text``; repeated reviews count once. A word is a
    run of letters and combining marks, lower-cased.
    """
    wet = facts_by_day.select("review_id", "had_precipitation")
    total = wet.agg(F.count_if("had_precipitation").alias("wet"),
                    F.count_if(~F.col("had_precipitation")).alias("dry")).first()
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{M}]+)"), F.lit(1)))
    terms = (texts.join(wet, "review_id").dropDuplicates(["review_id"])
             .select("had_precipitation", F.explode(words).alias("term")))
    share = lambda count, all_: F.try_divide(F.col(count), F.lit(all_))
    return (terms.groupBy("term")
            .agg(F.count_if("had_precipitation").alias("wet_reviews"),
                 F.count_if(~F.col("had_precipitation")).alias("dry_reviews"))
            .withColumns({"wet_share": share("wet_reviews", total["wet"]),
                          "dry_share": share("dry_reviews", total["dry"])})
            .withColumn("lift", F.try_divide("wet_share", "dry_share")))


def rating_weather_regression(fd: DataFrame) -> DataFrame:
    """Ordinary least squares of rating on max temperature, precipitation and weekend.

    One aggregation pass gathers the 4x4 cross-product matrix and the 4-vector
    X'y; the 4x4 system is solved on the driver. A singular system fails.
    """
    used = fd.where(F.col("max_temp_c").isNotNull())
    x = [F.lit(1.0), F.col("max_temp_c"), F.col("precipitation_mm"),
         F.col("is_weekend").cast("double")]
    y = F.col("rating")
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(4):
        aggs.append(F.sum(x[i] * y).alias(f"xy{i}"))
        for j in range(i, 4):
            aggs.append(F.sum(x[i] * x[j]).alias(f"xx{i}{j}"))
    row = used.agg(*aggs).first()
    n = int(row["n"])
    xtx = np.zeros((4, 4))
    for i in range(4):
        for j in range(i, 4):
            xtx[i, j] = xtx[j, i] = row[f"xx{i}{j}"] or 0.0
    xty = np.array([row[f"xy{i}"] or 0.0 for i in range(4)])
    # Scaled to a unit diagonal, a rank below four shows whatever the terms' units; the
    # tolerance allows for the rounding of long sums.
    scale = np.sqrt(np.diag(xtx))
    if n < 4 or not scale.all() or np.linalg.eigvalsh(xtx / np.outer(scale, scale))[0] < 1e-10:
        raise ValueError("regression is not identifiable: the fit is not unique")
    beta = np.linalg.solve(xtx, xty)
    spark = fd.sparkSession
    return spark.createDataFrame([(t, float(b), n) for t, b in zip(REGRESSION_TERMS, beta)],
                                 "term string, coefficient double, n bigint")


def sampled_rating_by_precipitation(fd: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Estimate of the wet/dry report from a Bernoulli sample of the facts.

    A fact is in the sample when a seeded 64-bit hash of its review_id falls in
    the lowest ``fraction`` of the hash range: independent per fact, and the same
    whatever the partitioning or row order, so a retried task picks the same rows.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    buckets = 1 << 30
    h = F.pmod(F.xxhash64(F.col("review_id"), F.lit(seed)), F.lit(buckets))
    s = fd.where(h < F.lit(int(fraction * buckets)))
    return (s.groupBy("had_precipitation")
            .agg((_count() / F.lit(float(fraction))).alias("est_reviews"),
                 F.avg("rating").alias("average_rating")))


def restaurant_rating_trend(fd: DataFrame, dim_restaurant: DataFrame) -> DataFrame:
    """Per restaurant and year with facts: count, mean rating, and the change in mean rating
    from the restaurant's previous year with facts (null for its first year).

    Facts are reduced per (restaurant, year) first; the window then runs per
    restaurant over its years, a group bounded by the calendar's length.
    """
    yearly = fd.groupBy("business_id", "year").agg(_count().alias("num_reviews"),
                                                   F.avg("rating").alias("average_rating"))
    w = Window.partitionBy("business_id").orderBy("year")
    trend = yearly.withColumn("change", F.col("average_rating")
                              - F.lag("average_rating").over(w))
    return (trend.join(dim_restaurant.select("business_id", "restaurant_key"), "business_id")
            .select("restaurant_key", "business_id", "year", "num_reviews", "average_rating",
                    "change"))
