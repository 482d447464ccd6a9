"""A hand-sized warehouse: raw files in every input format through the whole build.

Expected values are worked out by hand from the rows below.
"""

import datetime as dt
import json
import os

import pytest
from skyledger.plans.warehouse import Build, EmptyInput
from skyledger.sources import csv as csv_source
from skyledger.sources.store import TableStore
from skyledger import jobs

# Padded headers and a column order unlike the table's.
TEMPERATURE_CSV = """date , min ,max, station_id
20200102,30,40,ST10001
20200103,32,41,ST10001
20200104,50,59,ST10001
20200105,60,M,ST10001
20200107,70,77,ST10001
20200108,80,95,ST10001
20200230,1,2,ST10001
"""
PRECIPITATION_CSV = """station_id,date,precipitation
ST10001,20200102,0
ST10001,20200103,T
ST10001,20200104,2.75
ST10001,20200105,0.001
ST10001,20200108,4.25
ST10001,20200109,0.10
"""
BUSINESSES = [
    {"business_id": "b1", "name": "One", "state": "NV", "city": "Reno",
     "categories": "Restaurants, Pizza", "postal_code": "01234", "latitude": 39.5,
     "longitude": -119.8, "stars": 4.5, "review_count": 10},
    {"business_id": "b2", "state": "NV", "city": " reno ", "categories": "Seafood"},
    {"business_id": "b3", "state": "nv", "city": "Reno", "categories": "Food"},
    {"business_id": "b4", "state": "NV", "city": "Sparks", "categories": "Food"},
    {"business_id": "b5", "state": "NV", "city": "RENO", "categories": None},
    {"business_id": "b6", "state": "NV", "city": "Reno", "categories": "Auto Repair"},
    {"business_id": "b7", "state": "NV", "city": "Reno", "categories": ["Food", "Bakeries"]},
]
REVIEWS = [
    ("r01", "u1", "b1", 5, "2020-01-01 10:00:00"), ("r02", "u4", "b1", 4, "2020-01-02 23:59:59"),
    ("r03", "u3", "b2", 3, "2020-01-03 00:00:00"), ("r04", "u4", "b1", 5, "2020-01-04 12:00:00"),
    ("r05", "u3", "b2", 2, "2020-01-04 13:00:00"), ("r06", "u2", "b1", 1, "2020-01-05 12:00:00"),
    ("r07", "u2", "b2", 4, "2020-01-06 12:00:00"), ("r08", "u4", "b2", 2, "2020-01-07 12:00:00"),
    ("r09", "u3", "b1", 3, "2020-01-08 23:00:00"), ("r10", "u5", "b4", 5, "2020-01-05 12:00:00"),
    ("r11", "u6", "b1", 5, "bad"),
]


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_missing_csv_header_fails(spark, scratch):
    _write(f"{scratch}/t/t.csv", "date,min\n20200101,3\n")
    _write(f"{scratch}/p/p.csv", PRECIPITATION_CSV)
    with pytest.raises(ValueError):
        csv_source.read_weather_csv(spark, f"{scratch}/t", f"{scratch}/p")


def test_create_star_schema_gives_empty_typed_tables(spark, scratch):
    from skyledger import schemas
    counts = jobs.create_star_schema(spark, scratch + "/wh")
    assert counts == {"dim_date": 0, "dim_restaurant": 0, "dim_user": 0, "fact_reviews": 0}
    tables = jobs.read_warehouse(spark, scratch + "/wh")
    for name, df in tables.items():
        assert df.count() == 0
        assert [f.name for f in df.schema] == schemas.WAREHOUSE[name].fieldNames()


def test_reports_from_a_missing_warehouse_fail(spark, scratch):
    from skyledger.sources.store import WarehouseMissing
    with pytest.raises(WarehouseMissing):
        jobs.analysis_reports_from(spark, scratch + "/nothing-here")


def test_delta_findings_catch_clashes_and_missing_keys(spark):
    from skyledger.plans.warehouse import delta_findings
    stored_users = spark.createDataFrame([(1, "u1", "N/A"), (2, "u2", "N/A")],
                                         "user_key bigint, user_id string, name string")
    new_users = spark.createDataFrame([(2, "u3", "N/A"), (3, None, "N/A")],
                                      "user_key bigint, user_id string, name string")
    dims = {"dim_date": spark.createDataFrame([(20200101,)], "date_key bigint"),
            "dim_restaurant": spark.createDataFrame([(1,)], "restaurant_key bigint"),
            "dim_user": stored_users.unionByName(new_users)}
    facts = spark.createDataFrame([(1, "r1", 20200101, 1, 9, 4.0)],
                                  "review_fact_key bigint, review_id string, date_key bigint, "
                                  "restaurant_key bigint, user_key bigint, rating double")
    found = {(r.rule, r.table_name, r.column_name, r.value) for r in delta_findings(
        {"dim_user": stored_users, "fact_reviews": facts.limit(0)},
        {"dim_user": new_users, "fact_reviews": facts},
        dims).collect()}
    assert found == {("unique", "dim_user", "user_key", "2"),
                     ("not_null", "dim_user", "user_id", None),
                     ("foreign_key", "fact_reviews", "user_key", "9")}
