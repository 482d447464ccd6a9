"""Reviews: selection for the warehouse, typed ingest, quarantine and orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import review_day, review_time, review_time_valid
from skyledger.operators.dedup import drop_repeats
from skyledger.operators.joins import join_checked

SELECTED_COLUMNS = ["review_id", "user_id", "business_id", "stars", "date"]


def dated(review: DataFrame) -> DataFrame:
    """Reviews with a valid time, ``date`` replaced by the review day (repeats kept)."""
    return (review.withColumn("date", review_day(F.col("date")))
            .where(F.col("date").isNotNull()))


def select_reviews(review: DataFrame, listings: DataFrame, listing_rows: int | None = None) -> DataFrame:
    """Dated reviews of the given listings, one per review_id, five columns.

    The listing ids are the small side of a semi-join, broadcast when their
    counted size allows, so the hot listing's reviews never meet in one task.
    Repeats are dropped after the semi-join, shuffling only kept reviews.
    """
    ids = listings.select("business_id")
    kept = join_checked(review.select(*SELECTED_COLUMNS), ids, "business_id", "left_semi",
                        small_rows=listing_rows)
    return drop_repeats(dated(kept), ["review_id"]).select(*SELECTED_COLUMNS)


def counted_reviews(review: DataFrame) -> DataFrame:
    """Reviews that count in rating reports: valid day and stars present, one per review_id.

    Columns review_id, user_id, business_id, stars and date (the review day).
    """
    narrow = review.select(*SELECTED_COLUMNS).where(F.col("stars").isNotNull())
    return drop_repeats(dated(narrow), ["review_id"])


def quarantine_reasons(review: DataFrame) -> DataFrame:
    """One row per (review_id, reason) for reviews that can never become facts."""
    reasons = F.array_compact(F.array(
        F.when(~review_time_valid(F.col("date")), F.lit("bad_date")),
        F.when(F.col("user_id").isNull(), F.lit("no_user")),
        F.when(F.col("stars").isNull(), F.lit("no_stars"))))
    narrow = drop_repeats(review.select(*SELECTED_COLUMNS), ["review_id"])
    return narrow.select("review_id", F.explode(reasons).alias("reason"), "date", "user_id",
                         "business_id", "stars")


def ingest_reviews(review: DataFrame) -> DataFrame:
    """Typed, de-duplicated clean reviews: valid time, user and stars present."""
    clean = drop_repeats(review, ["review_id"]).where(
        review_time_valid(F.col("date")) & F.col("user_id").isNotNull()
        & F.col("stars").isNotNull())
    return clean.select("review_id", "user_id", "business_id", "stars", "useful", "funny", "cool",
                        "text", review_time(F.col("date")).alias("review_time"),
                        review_day(F.col("date")).alias("review_date"))


def orphan_reviews(review: DataFrame, business: DataFrame, reviewer: DataFrame) -> DataFrame:
    """Reviews whose listing or (non-null) author is absent from the raw tables."""
    reviews = drop_repeats(review.select("review_id", "business_id", "user_id"), ["review_id"])
    listings = business.select("business_id").distinct().withColumn("_b", F.lit(True))
    authors = reviewer.select("user_id").distinct().withColumn("_u", F.lit(True))
    flagged = (join_checked(reviews, listings, "business_id", "left")
               .join(authors, "user_id", "left"))
    missing_business = F.col("_b").isNull()
    missing_user = F.col("user_id").isNotNull() & F.col("_u").isNull()
    return (flagged.where(missing_business | missing_user)
            .select("review_id", "business_id", "user_id",
                    missing_business.alias("missing_business"), missing_user.alias("missing_user")))
