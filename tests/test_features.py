"""Review features and nearest stations over time against plain loops over made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.plans import station_spans
from skyledger.plans.features import review_features
from skyledger.plans.station_spans import listing_station_spans

DAY = dt.date(2020, 3, 1)
LISTINGS = {"hot": (40.0, -119.5), "b2": (36.2, -115.1), "nowhere": (None, None), "zero": (0.0, 0.0)}


def day(n):
    return DAY + dt.timedelta(n)


def listing(business_id, place):
    return (business_id, None, None, None, None, None, *place, None, None, 1, None)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(1)
    reviews = []
    for k in range(400):
        key = "hot" if rng.random() < 0.6 else rng.choice(["b2", "nowhere", "zero", "unknown"])
        date = rng.choice([str(day(rng.randrange(20)))] * 9 + ["no day"])
        reviews.append((f"r{k:03}", rng.choice(["u1", "u2", "u3", None]), key, rng.choice([1.0, 2.0, 5.0, None]),
                        0, 0, 0, "", date))
    weather = [(s, day(n), None if n % 4 == 0 else float(n), rng.choice([0.0, 0.0, 1.5])) for s in ("N", "S")
               for n in range(-9, 20) if rng.random() < 0.8]
    stations = [("N", None, None, None, 39.5, -119.8, None), ("S", None, None, None, 36.1, -115.2, None)]
    return (spark.createDataFrame(reviews + reviews[:40], schemas.REVIEW),
            spark.createDataFrame([listing(k, p) for k, p in LISTINGS.items()] * 2, schemas.BUSINESS),
            spark.createDataFrame(stations, schemas.WEATHER_STATION),
            spark.createDataFrame(weather, "station_id string, date date, max_temp_c double, precipitation_mm double"))


def test_features_use_earlier_days_only(tables):
    review, business, stations, weather = tables
    rows = {r.review_id: r for r in review.collect() if r.stars is not None and r.date != "no day" and r.business_id in LISTINGS}
    days = {(w.station_id, w.date): w for w in weather.collect()}
    found = {r.review_id: r for r in review_features(*tables).collect()}
    assert sorted(found) == sorted(rows) and len(rows) > 200
    for key, r in rows.items():
        date = dt.date.fromisoformat(r.date)

        def record(name):
            stars = [x.stars for x in rows.values() if x[name] == r[name] and x.date < r.date]
            return len(stars), sum(stars) / len(stars) if stars else None
        station = {"hot": "N", "b2": "S"}.get(r.business_id)
        today = days.get((station, date))
        before = [days.get((station, date - dt.timedelta(n))) for n in range(1, 8)]
        assert tuple(found[key]) == (
            key, date, r.stars, *record("business_id"), *(record("user_id") if r.user_id else (None, None)),
            today and today.max_temp_c, today and today.precipitation_mm,
            sum(w is not None and w.precipitation_mm > 0 for w in before) if station else None)
    early = review_features(review.where(F.col("date") <= str(day(9))), *tables[1:]).collect()
    assert early and all(found[r.review_id] == r for r in early)


def test_spans_match_a_look_at_every_day(spark):
    rng = random.Random(2)
    history = [(f"s{k}", f"ST{rng.randrange(25):02}", round(rng.gauss(39.5, 1.5), 1), round(rng.gauss(-119.5, 1.5), 1),
                day(a := rng.randrange(60)), None if rng.random() < 0.1 else day(a + rng.randrange(-3, 25))) for k in range(60)]
    history += [("t1", "ZZ", 39.0, -119.0, day(3), day(70)), ("t2", "AA", 39.0, -119.0, day(5), day(40))]  # one place
    places = {f"b{k}": (rng.gauss(39.5, 1), rng.gauss(-119.5, 1)) for k in range(12)} | {"same": (39.0, -119.0), "nowhere": (None, 1.0)}
    business = spark.createDataFrame([listing(k, p) for k, p in places.items()] * 2, schemas.BUSINESS)
    stations = spark.createDataFrame(history, schemas.STATION_HISTORY).repartition(4)
    found = {}
    for r in listing_station_spans(business, stations).collect():
        for n in range(-5, 101):
            if r.valid_from <= day(n) and (r.valid_to is None or day(n) <= r.valid_to):
                assert (r.business_id, n) not in found
                found[r.business_id, n] = (r.station_id, round(r.distance_km, 9))
        assert r.valid_to is None or r.valid_from <= r.valid_to
    expected, runs = {}, 0
    for key, place in places.items():
        last = None
        for n in range(-5, 101) if None not in place else ():
            serving = [(station_spans._distance(*place, s[2], s[3]), s[1]) for s in history
                       if s[4] <= day(n) and (s[5] is None or day(n) <= s[5])]
            best = min(serving, default=None)
            if best:
                expected[key, n] = (best[1], round(best[0], 9))
            runs += best is not None and best != last
            last = best
    assert found == expected
    assert listing_station_spans(business, stations).count() == runs
    assert listing_station_spans(business, stations.limit(0)).count() == 0


def test_spans_of_a_crowded_town_with_many_stations(spark):
    rng = random.Random(3)
    history = [(f"s{k}", f"ST{k:04}", round(rng.gauss(39.5, 2), 2), round(rng.gauss(-119.5, 2), 2), day(a := rng.randrange(3000)),
                None if rng.random() < 0.3 else day(a + rng.randrange(900))) for k in range(700)]
    places = {f"b{k:04}": (39.52 + rng.random() / 20, -119.85 + rng.random() / 20) for k in range(station_spans.GROUP + 500)}
    business = spark.createDataFrame([listing(k, p) for k, p in places.items()], schemas.BUSINESS)
    spans = listing_station_spans(business, spark.createDataFrame(history, schemas.STATION_HISTORY)).collect()
    assert {r.business_id for r in spans} == set(places)
    for n in range(0, 3900, 300):
        found = {r.business_id: r.station_id for r in spans
                 if r.valid_from <= day(n) and (r.valid_to is None or day(n) <= r.valid_to)}
        serving = [s for s in history if s[4] <= day(n) and (s[5] is None or day(n) <= s[5])]
        for key in list(places)[::50]:
            best = min(((station_spans._distance(*places[key], s[2], s[3]), s[1]) for s in serving), default=(0, None))
            assert found.get(key) == best[1]
