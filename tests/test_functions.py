"""Column functions and keys on small hand-built rows, odd values included."""

import pytest
from pyspark.sql import functions as F

from skyledger.functions.bands import temperature_band
from skyledger.functions.dates import parse_compact_date, review_day, review_time
from skyledger.functions.numbers import fahrenheit_to_celsius, inches_to_mm, parse_decimal, round1
from skyledger.functions.text import (category_matches, flatten_categories, normalize_city,
                                      split_categories)
from skyledger.operators.keys import with_dense_key


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize("text,expected", [
    ("40", 4.4), ("40.95", 5.0), ("32", 0.0), ("31.99", 0.0), ("M", None), ("NaN", None),
    ("", None), (" 59 ", 15.0), ("1d", None), ("0x10", None), (None, None)])
def test_temperature_parse_convert_round(spark, text, expected):
    got = one(spark, round1(fahrenheit_to_celsius(parse_decimal(F.col("v")))), text)
    assert got == expected
    if got == 0.0:
        assert str(got) == "0.0"  # negative zero is returned as 0.0


@pytest.mark.parametrize("text,expected", [
    ("2.75", 69.8), ("4.25", 108.0), ("0.001", 0.0), ("0.10", 2.5), ("T", None), ("NaN", None)])
def test_precipitation(spark, text, expected):
    assert one(spark, round1(inches_to_mm(parse_decimal(F.col("v")))), text) == expected


def test_round_half_even_matches_numpy(spark):
    import numpy as np
    values = [i / 100 for i in range(0, 1001)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r["x"] for r in df.select(round1(F.col("v") * 25.4).alias("x")).collect()]
    want = [float(np.round(v * 25.4, 1)) + 0.0 for v in values]
    assert got == want


@pytest.mark.parametrize("max_c,band", [
    (-3.0, "Very Cold (<5 C)"), (4.9, "Very Cold (<5 C)"), (5.0, "Cold (5-15 C)"),
    (15.0, "Mild (15-25 C)"), (25.0, "Warm (25-35 C)"), (34.9, "Warm (25-35 C)"),
    (35.0, "Hot (>=35 C)"), (None, "Unknown Temp")])
def test_bands(spark, max_c, band):
    assert one(spark, temperature_band(F.col("v")), max_c, "v double") == band


@pytest.mark.parametrize("text,valid", [
    ("20200229", True), ("20190229", False), ("x20200101", False), ("2020-01-01", False),
    ("202001011", False), (None, False)])
def test_compact_dates(spark, text, valid):
    assert (one(spark, parse_compact_date(F.col("v")), text) is not None) == valid


@pytest.mark.parametrize("text,day", [
    ("2020-01-02 23:59:59", "2020-01-02"), ("2020-01-02", "2020-01-02"),
    ("2020-02-30 10:00:00", None), ("2020-01-02 24:00:00", None), ("31/12/2019", None),
    ("N/A", None), ("", None), (None, None), ("2020-1-2", None), (" 2020-01-02", None)])
def test_review_days(spark, text, day):
    got = one(spark, review_day(F.col("v")), text)
    assert (str(got) if got else None) == day


def test_review_time_is_local_midnight_for_a_day(spark):
    got = one(spark, review_time(F.col("v")), "2020-01-02")
    assert str(got) == "2020-01-02 00:00:00"


@pytest.mark.parametrize("city,match", [
    ("Reno", True), (" reno ", True), ("\tReno\n", True), ("RENO", True), ("Reno ", True),
    ("South Reno", False), (None, False)])
def test_city_normalisation(spark, city, match):
    assert bool(one(spark, F.coalesce(normalize_city(F.col("v")) == "reno", F.lit(False)),
                    city)) == match


@pytest.mark.parametrize("raw,flat", [
    ('["Food", "Bakeries"]', "Food, Bakeries"), ("[]", None), ("", ""),
    ("Restaurants, Pizza", "Restaurants, Pizza"), (None, None)])
def test_flatten_categories(spark, raw, flat):
    assert one(spark, flatten_categories(F.col("v")), raw) == flat


@pytest.mark.parametrize("flat,match", [
    ("Seafood", True), ("Pet Food", True), ("restaurants", True), ("Auto Repair", False),
    (None, False)])
def test_category_pattern(spark, flat, match):
    assert one(spark, category_matches(F.col("v"), "Restaurant|Food"), flat) == match


def test_split_categories(spark):
    got = one(spark, split_categories(F.col("v")), " Food, bakeries ,food,, Bars")
    assert got == ["food", "bakeries", "bars"]


def test_dense_keys_do_not_depend_on_partitioning(spark):
    rows = [(f"id{i:05d}", i % 7) for i in range(5000)]
    df = spark.createDataFrame(rows, "k string, v int")
    want = {f"id{i:05d}": i + 1 for i in range(5000)}
    for parts in (1, 3, 16):
        shuffled = df.repartition(parts + 2)
        got = {r["k"]: r["key"] for r in
               with_dense_key(shuffled, ["k"], "key", num_partitions=parts).collect()}
        assert got == want
    offset = with_dense_key(df, ["k"], "key", start=100).agg(F.min("key"), F.max("key")).first()
    assert tuple(offset) == (101, 5100)


def test_dense_keys_continue_after_the_largest_stored_one(spark):
    rows = [(f"u{(i * 7919) % 3000:05d}",) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string").repartition(5)
    got = {r["k"]: r["key"] for r in with_dense_key(df, ["k"], "key", start=10).collect()}
    assert got == {f"u{i:05d}": i + 11 for i in range(3000)}
    assert with_dense_key(df.where("k is null"), ["k"], "key").count() == 0
