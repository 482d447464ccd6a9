"""Refreshing a stored warehouse from whole tables. All rows are made up for the test."""

import pytest

from skyledger import jobs, schemas
from skyledger.plans import warehouse
from skyledger.plans.incremental import stored_tables
from skyledger.sources.store import TableStore

KEYS = {"dim_date": [], "dim_restaurant": ["restaurant_key"], "dim_user": ["user_key"],
        "fact_reviews": ["review_fact_key", "restaurant_key", "user_key"]}


def business(key, stars=4.0):
    return (key, key.upper(), None, "Reno", "NV", None, None, None, stars, 3, 1, "Food")


def review(key, user, listing, date, stars=3.0):
    return (key, user, listing, stars, 0, 0, 0, "", date)


def write(spark, folder, listings, reviews, days):
    tables = {"business": listings, "review": reviews,
              "daily_temperature": [("ST10001", d, "32", "50", None, None) for d in days],
              "daily_precipitation": [("ST10001", d, "0.1", None) for d in days]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.RAW[name]).write.parquet(f"{folder}/{name}.parquet")


def rows_of(store):
    return {name: sorted(map(tuple, table.collect()), key=str) for name, table in stored_tables(store).items()}


def test_refresh_equals_a_clean_build_but_for_keys(spark, scratch, monkeypatch):
    old = [review("m1", "u2", "b5", "2020-01-02"), review("m2", "u1", "b5", "2020-01-03")]
    new = [review("a1", "u3", "b1", "2020-01-01"), review("a2", "u1", "b1", "2020-01-05"), review("z1", "u0", "b5", "2020-01-04", None),
           review("z2", "u0", "b5", "2020-01-04"), old[0]]
    days = [f"2020010{d}" for d in range(1, 8)]
    write(spark, scratch + "/old", [business("b5")], old, days[1:3])
    write(spark, scratch + "/new", [business("b5", 2.5), business("b1"), business("b9")], old + new, days)
    target = TableStore(spark, scratch + "/wh")
    jobs.build_warehouse_into(spark, scratch + "/old", target.root)
    before = rows_of(target)

    with monkeypatch.context() as broken:  # stopped before anything was published
        broken.setattr(warehouse, "validation_findings", lambda tables: next(iter(tables.values())))
        with pytest.raises(ValueError):
            jobs.refresh_warehouse(spark, scratch + "/new", target.root)
    assert rows_of(target) == before

    facts = {r.review_id: r for r in jobs.refresh_warehouse(spark, scratch + "/new", target.root).collect()}
    after = stored_tables(target)
    assert {k: r.review_fact_key for k, r in facts.items()} == {"m1": 1, "m2": 2, "a1": 3, "a2": 4, "z2": 5}
    assert {r.business_id: r.restaurant_key for r in after["dim_restaurant"].collect()} == {"b5": 1, "b1": 2, "b9": 3}
    assert {r.user_id: r.user_key for r in after["dim_user"].collect()} == {"u2": 1, "u1": 2, "u3": 3, "u0": 4}

    clean = TableStore(spark, scratch + "/clean")
    jobs.build_warehouse_into(spark, scratch + "/new", clean.root)
    for name, table in stored_tables(clean).items():
        plain = lambda t: sorted(map(tuple, t.drop(*KEYS[name]).collect()), key=str)
        assert plain(after[name]) == plain(table)
    assert after["fact_reviews"].join(after["dim_restaurant"], "restaurant_key").count() == 5

    latest, rows = target.latest_build(), rows_of(target)
    jobs.refresh_warehouse(spark, scratch + "/new", target.root)
    assert target.latest_build() == latest and rows_of(target) == rows
