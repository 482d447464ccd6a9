"""Late weather days in a stored warehouse, and the audit of what they changed.

Expected rows are worked out by hand; all input is made up for the tests.
"""

import datetime as dt

import pytest

from skyledger import jobs, schemas
from skyledger.plans import reports
from skyledger.plans.audit import compare_warehouses
from skyledger.plans.incremental import merge_weather, stored_tables
from skyledger.sources.store import TableStore
from skyledger.sources.tables import RawTables

LISTINGS = [("b1", "One", None, "Reno", "NV", None, None, None, 4.0, 3, 1, "Food")]
REVIEWS = [("r4", "u1", "b1", 5.0, 0, 0, 0, "Wet caf\u00e9, WET", "2020-01-04 10:00:00"),
           ("r2", "u2", "b1", 3.0, 0, 0, 0, "don't", "2020-01-03"),
           ("r1", "u1", "b1", 1.0, 0, 0, 0, "cafe wet", "2020-01-01 09:00:00"),
           ("r0", "u3", "b1", 2.0, 0, 0, 0, "", "2020-01-01 10:00:00")]
TEMPERATURES = [("ST10001", f"2020010{d}", "32", "50", None, None) for d in (3, 4)]
RAIN = [("ST10001", "20200103", "0", None), ("ST10001", "20200104", "1.00", None)]
UPDATES = [("a", "ST10001", "20200103", "41", "M", "0.10", "2020-02-01 00:00:00"),
           ("b", "ST10001", "20200103", "M", "59", "2.00", "2020-02-02 00:00:00"),  # the last one counts
           ("c", "ST10001", "20200101", "14", "23", "T", "2020-02-01 00:00:00"),
           ("e", "ST10001", "20200104", "32", "50", "M", "2020-02-01 00:00:00"),
           ("d", "ST10001", "20200104", "0", "0", "9", "2020-02-01 00:00:00"),  # a tie: e is greater
           ("f", "ST10001", "2020-01-02", "0", "0", "9", "2020-02-01 00:00:00"),
           ("g", "ST10002", "20191231", "0", "0", "9", "2020-02-01 00:00:00")]


@pytest.fixture
def raw(spark, scratch):
    for name, rows in {"business": LISTINGS, "review": REVIEWS, "daily_temperature": TEMPERATURES,
                       "daily_precipitation": RAIN, "weather_update": UPDATES}.items():
        spark.createDataFrame(rows, schemas.RAW[name]).write.parquet(f"{scratch}/{name}.parquet")
    return RawTables(spark, scratch)


def test_weather_updates_renew_the_calendar_and_add_facts(spark, scratch, raw):
    store = TableStore(spark, scratch + "/wh")
    jobs.build_warehouse_into(spark, scratch, store.root)
    before = stored_tables(store)
    merge = lambda: merge_weather(spark, store, raw.review, raw.daily_temperature, raw.daily_precipitation,
                                  raw.weather_update)
    assert merge() == {"dim_date": 4, "fact_reviews": 2}
    after = stored_tables(store)
    days = after["dim_date"].orderBy("date_key").select(
        "full_date", "min_temp_c", "max_temp_c", "precipitation_mm", "had_precipitation").collect()
    assert [tuple(r) for r in days] == [
        (dt.date(2020, 1, 1), -10.0, -5.0, 0.0, False), (dt.date(2020, 1, 2), None, None, 0.0, False),
        (dt.date(2020, 1, 3), None, 15.0, 50.8, True), (dt.date(2020, 1, 4), 0.0, 10.0, 0.0, False)]
    facts = {r.review_id: r.review_fact_key for r in after["fact_reviews"].collect()}
    assert facts == {"r2": 1, "r4": 2, "r0": 3, "r1": 4}

    found = {tuple(r)[:3]: r.changed_columns for r in compare_warehouses(before, after).collect()}
    assert found == {
        ("dim_date", "2020-01-01", "added"): None, ("dim_date", "2020-01-02", "added"): None,
        ("dim_date", "2020-01-03", "changed"): ["max_temp_c", "min_temp_c", "precipitation_mm",
                                                "had_precipitation"],
        ("dim_date", "2020-01-04", "changed"): ["precipitation_mm", "had_precipitation"],
        ("fact_reviews", "r0", "added"): None, ("fact_reviews", "r1", "added"): None}
    assert {r.change for r in compare_warehouses(after, before).collect()} == {"removed", "changed"}
    assert compare_warehouses(after, after).isEmpty()

    assert merge() == {"dim_date": 0, "fact_reviews": 0}
    assert store.snapshots("fact_reviews") and stored_tables(store)["fact_reviews"].count() == 4


def test_words_of_wet_and_dry_days(spark, scratch, raw):
    got = {tuple(r) for r in jobs.wet_day_terms(spark, scratch).collect()}
    assert got == {("wet", 1, 0, 1.0, 0.0, None), ("caf\u00e9", 1, 0, 1.0, 0.0, None),
                   ("don", 0, 1, 0.0, 1.0, 0.0), ("t", 0, 1, 0.0, 1.0, 0.0)}
    dry = spark.createDataFrame([("x", False)], "review_id string, had_precipitation boolean")
    texts = spark.createDataFrame([("x", "Word"), ("x", "Word")], "review_id string, text string")
    assert [tuple(r) for r in reports.wet_day_terms(dry, texts).collect()] == [("word", 0, 1, None, 1.0, None)]


def test_a_reset_warehouse_is_empty_and_described(spark, scratch, raw):
    columns = {(r.table_name, r.column_name): r for r in jobs.reset_warehouse(spark, scratch).collect()}
    assert len(columns) == 34
    key = columns["fact_reviews", "user_key"]
    assert tuple(key)[2:] == (5, "bigint", True, False, "dim_user")
    assert tuple(columns["dim_date", "full_date"])[2:] == (2, "date", True, True, None)
    assert tuple(columns["dim_date", "date_key"])[2:] == (1, "bigint", True, True, None)
