"""CSV files with columns of their own, and categories that only look like arrays. All made up for the tests."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.functions.text import flatten_categories
from skyledger.sources.csv import read_headered_csv


def files(folder, texts):
    Path(folder).mkdir(parents=True)
    for k, text in enumerate(texts):
        Path(folder, f"{k}.csv").write_text(text)
    return folder


def test_each_file_is_read_by_its_own_header(spark, scratch):
    folder = files(scratch + "/t", ["station_id,date,min,max\nA,20200101,1,2\nA,20200102,3,4\n",
                                    " max ,min,\tdate,station_id\n6,5,20200101,B\n",
                                    "extra,date,max,station_id,min\nx,20200103,8,C,7\n", ""])
    found = read_headered_csv(spark, folder, ["station_id", "date", "min", "max"])
    assert sorted(map(tuple, found.collect())) == [("A", "20200101", "1", "2"), ("A", "20200102", "3", "4"),
                                                   ("B", "20200101", "5", "6"), ("C", "20200103", "7", "8")]


def test_weather_files_become_one_clean_table(spark, scratch):
    temperature = files(scratch + "/t", ["station_id,date,min,max\nA,20200101,32,50\n", "max,min,date,station_id\n41,M,20200101,B\n"])
    rain = files(scratch + "/p", ["precipitation,station_id,date\n1.0,A,20200101\n"])
    found = jobs.load_weather_files(spark, temperature, rain, scratch + "/wh")
    day = dt.date(2020, 1, 1)
    assert sorted(map(tuple, found.collect())) == [("A", day, 0.0, 10.0, 25.4), ("B", day, None, 5.0, 0.0)]
    lacking = files(scratch + "/bad", ["station_id,date,precipitation\nA,20200101,0\n", "station_id,date\nA,20200102\n"])
    with pytest.raises(ValueError, match="bad/1.csv.*precipitation"):
        jobs.load_weather_files(spark, temperature, lacking, scratch + "/none")
    assert not Path(scratch, "none").exists()


def test_only_whole_arrays_of_text_are_flattened(spark):
    kept = ["[24] Hour Food", '["Food"] and more', "[Food]", "[1, 2]", '["Food", 3]', "Food, Bars", "", '["a" "b"]', '["a",]', "["]
    flat = {'["Food", "Bars"]': "Food, Bars", ' [ ] ': None, '[]': None, '["A \\"B\\"",\n"C, D"]': 'A "B", C, D', None: None}
    rows = spark.createDataFrame([(t,) for t in [*kept, *flat]], "t string")
    found = dict(rows.select("t", flatten_categories(F.col("t"))).collect())
    assert found == {t: t for t in kept} | flat
