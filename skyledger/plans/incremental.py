"""Incremental maintenance of a stored warehouse.

* ``merge_review_batch``: a later batch of raw reviews extends the calendar,
  adds new users and new facts with keys continuing after the stored ones, and
  commits only the deltas (appends), so existing rows are never rewritten; only
  the deltas are validated (the stored rows were validated when written).
* ``merge_weather``: days published late or corrected renew the calendar, and
  reviews that it newly covers become facts.
* ``refresh``: whole raw tables with new listings, reviews and weather days renew all
  four tables at once; stored rows keep their keys.
* ``upsert_restaurants``: newly selected listings merge into the restaurant
  dimension without renumbering stored ones.
* ``enrich_users``: user placeholders are filled from reviewer accounts.
* ``fact_month_layout``: the fact table stored by review month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.dates import date_from_key, local_time
from skyledger.operators.keys import with_dense_key
from skyledger.params import WarehouseParams
from skyledger.plans import warehouse
from skyledger.plans.reviews import select_reviews
from skyledger.plans.weather import clean_weather, correct_weather
from skyledger.sources.store import TableStore

WAREHOUSE_TABLES = ["dim_date", "dim_restaurant", "dim_user", "fact_reviews"]


def _max_key(df: DataFrame, col: str) -> int:
    v = df.agg(F.max(col).alias("m")).first()["m"]
    return int(v) if v is not None else 0


def stored_tables(store: TableStore) -> dict[str, DataFrame]:
    return {n: store.read(n).select(*schemas.WAREHOUSE[n].fieldNames()) for n in WAREHOUSE_TABLES}


def merge_review_batch(spark: SparkSession, store: TableStore, business: DataFrame,
                       batch: DataFrame, temperature: DataFrame, precipitation: DataFrame,
                       params: WarehouseParams = WarehouseParams()) -> dict[str, int]:
    """Merge a batch of raw reviews into the stored warehouse; returns rows added per table.

    The analysis range is recomputed over the stored calendar and the batch's
    selected reviews (clipped to the station's weather); missing days, new
    users (keys after the largest, by their smallest new review_id) and new
    facts (keys after the largest, by review_id) are appended. Reviews already
    stored add nothing, so replaying the same batch changes nothing.
    """
    old = stored_tables(store)
    dims_rest = old["dim_restaurant"]
    listings = dims_rest.select("business_id")
    rows = listings.count()
    batch_sel = select_reviews(batch, listings, rows).persist()
    weather = clean_weather(temperature, precipitation, params.station)

    # New analysis range: stored calendar and batch reviews, within the weather span.
    cal = old["dim_date"].agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi")).first()
    rb = batch_sel.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    wb = weather.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    los = [d for d in (cal["lo"], rb["lo"]) if d is not None]
    his = [d for d in (cal["hi"], rb["hi"]) if d is not None]
    if not los or wb["lo"] is None:
        raise warehouse.EmptyInput("nothing to merge: no reviews or no weather")
    start, end = max(min(los), wb["lo"]), min(max(his), wb["hi"])
    if start > end:
        raise warehouse.EmptyInput("batch and weather days do not overlap")

    new_days = (warehouse.build_dim_date(spark, start, end, weather)
                .join(old["dim_date"].select("date_key"), "date_key", "left_anti"))

    users_first = warehouse.first_reviews(batch_sel).join(
        old["dim_user"].select("user_id"), "user_id", "left_anti")
    new_users = with_dense_key(users_first, ["first_review_id"], "user_key",
                               start=_max_key(old["dim_user"], "user_key")).select(
        "user_key", "user_id", F.lit("N/A").alias("name"))
    all_users = old["dim_user"].unionByName(new_users)

    facts = (warehouse.fact_rows(batch_sel, start, end)
             .join(old["fact_reviews"].select("review_id"), "review_id", "left_anti"))
    keyed = (facts.join(dims_rest.select("business_id", "restaurant_key"), "business_id")
             .join(all_users.select("user_id", "user_key"), "user_id"))
    new_facts = with_dense_key(keyed, ["review_id"], "review_fact_key",
                               start=_max_key(old["fact_reviews"], "review_fact_key")).select(
        *schemas.FACT_REVIEWS.fieldNames())

    merged = {"dim_date": old["dim_date"].unionByName(new_days), "dim_restaurant": dims_rest,
              "dim_user": all_users, "fact_reviews": old["fact_reviews"].unionByName(new_facts)}
    deltas = {"dim_date": new_days, "dim_user": new_users, "fact_reviews": new_facts}
    findings = warehouse.delta_findings(old, deltas, merged).limit(20).collect()
    if findings:
        batch_sel.unpersist()
        raise ValueError(f"merge validation failed: {[r.asDict() for r in findings]}")

    build_id = store.new_build_id()
    added = {}
    for name, df in deltas.items():
        added[name] = store.write(build_id, name, df, sort_by=[df.columns[0]])
    store.commit(build_id, added, mode="append")
    batch_sel.unpersist()
    return added


def merge_weather(spark: SparkSession, store: TableStore, review: DataFrame, temperature: DataFrame,
                  precipitation: DataFrame, updates: DataFrame,
                  params: WarehouseParams = WarehouseParams()) -> dict[str, int]:
    """Merge late and corrected weather days into the stored warehouse; returns rows written per table.

    ``updates`` holds all days published so far. The calendar, a row a day, is
    written anew over the range that reviews and corrected weather share. Stored
    facts stay unwritten; reviews newly in range are appended with keys after the
    largest. Merging the same updates again writes nothing.
    """
    old = stored_tables(store)
    listings = old["dim_restaurant"].select("business_id", "restaurant_key")
    rows = listings.count()
    reviews = select_reviews(review, listings.select("business_id"), rows)
    weather = correct_weather(clean_weather(temperature, precipitation, params.station), updates,
                              params.station)
    start, end = warehouse.analysis_range(reviews, weather)
    calendar = warehouse.build_dim_date(spark, start, end, weather)
    fresh = (warehouse.fact_rows(reviews, start, end)
             .join(old["fact_reviews"].select("review_id"), "review_id", "left_anti"))
    facts = warehouse.key_facts(fresh, listings, old["dim_user"], rows,
                                start=_max_key(old["fact_reviews"], "review_fact_key"))

    deltas = {"fact_reviews": facts}
    merged = {**old, "dim_date": calendar}
    findings = warehouse.delta_findings(old, deltas, merged).limit(20).collect()
    if findings:
        raise ValueError(f"merge validation failed: {[r.asDict() for r in findings]}")
    same = calendar.exceptAll(old["dim_date"]).isEmpty() and old["dim_date"].exceptAll(calendar).isEmpty()
    if same and facts.isEmpty():
        return {"dim_date": 0, "fact_reviews": 0}
    build_id = store.new_build_id()
    written = {"dim_date": store.write(build_id, "dim_date", calendar, sort_by=["date_key"]),
               "fact_reviews": store.write(build_id, "fact_reviews", facts, sort_by=["date_key", "review_fact_key"])}
    store.commit(build_id, written, mode="append", replaced=("dim_date",))
    return written


def _with_stored_keys(rows: DataFrame, stored: DataFrame, natural: str, key: str, order: str) -> DataFrame:
    """``rows`` with the ``key`` that each has in ``stored``; new ones are numbered after the largest, by ``order``."""
    keys = stored.select(natural, key)
    fresh = with_dense_key(rows.join(keys, natural, "left_anti"), [order], key, start=_max_key(stored, key))
    return rows.join(keys, natural).unionByName(fresh)


def _content(table: DataFrame) -> tuple:
    """A table's number of rows and the sum of their hashes: equal for equal rows in any order."""
    return tuple(table.agg(F.count("*"), F.sum(F.xxhash64(*table.columns).cast("decimal(38, 0)"))).first())


def refresh(spark: SparkSession, store: TableStore, build: warehouse.Build) -> dict[str, int]:
    """Bring the stored warehouse up to date with a build over whole tables; returns its row counts.

    Afterwards the four tables equal those of the build in everything but surrogate keys: rows
    stored before keep theirs, and new ones are numbered after the largest. Reviews of new
    listings count whatever their date. The tables are checked, then written as one complete
    new set, which a single commit makes current. A run that stops earlier leaves the old
    set as it was, and one that finds nothing new writes nothing.
    """
    old = stored_tables(store)
    restaurants = _with_stored_keys(build.listings, old["dim_restaurant"], "business_id", "restaurant_key", "business_id")
    users = _with_stored_keys(warehouse.first_reviews(build.reviews), old["dim_user"], "user_id", "user_key",
                              "first_review_id")
    known = (build.facts.join(restaurants.select("business_id", "restaurant_key"), "business_id")
             .join(users.select("user_id", "user_key"), "user_id"))
    new = {
        "dim_date": build.dim_date,
        "dim_restaurant": warehouse.restaurant_columns(restaurants),
        "dim_user": users.select("user_key", "user_id", F.lit("N/A").alias("name")),
        "fact_reviews": _with_stored_keys(known, old["fact_reviews"], "review_id", "review_fact_key", "review_id")
        .select(*schemas.FACT_REVIEWS.fieldNames()),
    }
    new = {name: table.checkpoint() for name, table in new.items()}
    findings = warehouse.validation_findings(new).limit(20).collect()
    if findings:
        raise ValueError(f"refresh validation failed: {[r.asDict() for r in findings]}")
    content = {name: _content(table) for name, table in new.items()}
    if all(content[name] == _content(old[name]) for name in new):
        return {name: rows for name, (rows, _) in content.items()}
    build_id = store.new_build_id()
    counts = {name: store.write(build_id, name, new[name], sort_by=[new[name].columns[0]])
              for name in ("dim_date", "dim_restaurant", "dim_user")}
    by_day = ["date_key", "review_fact_key"]
    counts["fact_reviews"] = store.write(build_id, "fact_reviews", new["fact_reviews"], cluster_by=by_day, sort_by=by_day)
    store.commit(build_id, counts)
    return counts


def upsert_restaurants(stored: DataFrame, selection: DataFrame) -> DataFrame:
    """Merge selected listings into a stored restaurant dimension.

    Stored listings keep their key and take their current attributes; new ones
    get keys after the largest stored key in business_id order; stored listings
    absent from the selection stay as they are.
    """
    current = selection.select(
        "business_id", "name", "categories", "city", "state", "postal_code", "latitude",
        "longitude", F.col("stars").alias("business_stars"),
        F.col("review_count").alias("business_review_count"))
    keys = stored.select("business_id", "restaurant_key")
    updated = current.join(keys, "business_id")
    kept = stored.join(current.select("business_id"), "business_id", "left_anti")
    fresh = current.join(keys, "business_id", "left_anti")
    start = _max_key(stored, "restaurant_key")
    numbered = with_dense_key(fresh, ["business_id"], "restaurant_key", start=start)
    cols = schemas.DIM_RESTAURANT.fieldNames()
    return updated.select(*cols).unionByName(kept.select(*cols)).unionByName(numbered.select(*cols))


def enrich_users(dim_user: DataFrame, reviewer: DataFrame) -> DataFrame:
    """Fill names and profile fields of the user dimension from reviewer accounts."""
    accounts = reviewer.dropDuplicates(["user_id"]).select(
        "user_id", F.col("name").alias("_name"), "member_since", "fans", "review_count")
    joined = dim_user.join(accounts, "user_id", "left")
    return joined.select("user_key", "user_id",
                         F.coalesce(F.col("_name"), F.lit("N/A")).alias("name"),
                         local_time(F.col("member_since")).alias("member_since"), "fans",
                         "review_count")


def with_month(fact: DataFrame) -> DataFrame:
    day = date_from_key(F.col("date_key"))
    return fact.withColumn("year", F.year(day).cast("long")).withColumn(
        "month", F.month(day).cast("long"))


def fact_month_layout(stored: DataFrame) -> DataFrame:
    """Per stored (year, month) partition: row count and date_key range."""
    return (stored.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("row_count"), F.min("date_key").alias("min_date_key"),
                 F.max("date_key").alias("max_date_key")))
