"""Which weather station was nearest to each listing, day by day.

Stations open, close and move, so a listing's nearest one changes. Comparing every
listing with every station of a large register would take far too long. So the map is cut
into squares first, of a degree and then of a tenth. A station can only matter to a square
if it is at most a square's width farther away than another one on some day of its service.
What is left is a short list for each square. Each listing there goes through the list from
the nearest station on until every day has one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import EARTH_RADIUS_KM
from skyledger.plans.listings import located

_CANDIDATE = "row long, column long, station_id string, latitude double, longitude double, opened date, closed date"
_NAMES = [field.split()[0] for field in _CANDIDATE.split(", ")]
_SPANS = pa.schema([("business_id", pa.string()), ("valid_from", pa.date32()), ("valid_to", pa.date32()),
                    ("station_id", pa.string()), ("distance_km", pa.float64())])
_NEVER = 1 << 40  # a day after all others
FINER = 10  # small squares along a degree
GROUP = 1000  # listings of one square that are swept together, on average at most


def _square(small: Column) -> Column:
    """The whole degree that a small square's row or column lies in. There are 64,800 such squares on earth."""
    return F.floor(small / FINER).cast("long")


def _distance(lat1, lon1, lat2, lon2) -> np.ndarray:
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(1, a)))


def could_be_nearest(stations: pd.DataFrame, row: int, column: int, finer: int = 1) -> np.ndarray:
    """Positions of the stations that may be nearest to a place in the square on some day.

    Rows and columns count squares of a degree, or of its ``finer``-th part.

    Any place is within ``reach`` of the centre. So a station is out if on each day that it served,
    another one was nearer to the centre by more than twice that.
    """
    middle = (row + 0.5) / finer, (column + 0.5) / finer
    reach = 1.01 * max(_distance(*middle, lat / finer, column / finer) for lat in (row, row + 1))
    away = _distance(*middle, stations.latitude.to_numpy(), stations.longitude.to_numpy())
    opened = stations.opened.to_numpy().astype("datetime64[D]")
    closed = stations.closed.fillna(pd.Timestamp(2262, 1, 1)).to_numpy().astype("datetime64[D]")
    # Between two neighbouring changes the same stations serve all the time.
    changes = np.unique(np.concatenate([opened, closed + 1]))
    first, after = np.searchsorted(changes, opened), np.searchsorted(changes, closed + 1)
    served = np.zeros(len(changes) + 1, np.int64)
    np.add.at(served, first, 1)
    np.add.at(served, after, -1)
    nearest = np.where(np.cumsum(served[:-1]) > 0, np.inf, -np.inf)
    kept, open_ = [], int((nearest == np.inf).sum())
    for k in np.argsort(away, kind="stable"):
        if not open_ and away[k] > nearest.max() + 2 * reach:
            break
        own = nearest[first[k]: after[k]]
        if own.max() + 2 * reach >= away[k]:
            kept.append(k)
        open_ -= int((own == np.inf).sum())
        np.minimum(own, away[k], out=own)
    return np.array(kept, np.int64)


def candidates(history: DataFrame, squares: DataFrame, tasks: int) -> DataFrame:
    """For every small square (row, column), all stations that may be nearest somewhere in it on some day.

    Each task thins out its own stations first, so that few come together for a degree.
    """
    squares = squares.select(_square(F.col("row")).alias("south"), _square(F.col("column")).alias("west"), "row", "column")
    degrees = [tuple(r) for r in squares.select("south", "west").distinct().collect()]

    def dated(stations: pd.DataFrame) -> pd.DataFrame:
        return stations.assign(opened=pd.to_datetime(stations.opened), closed=pd.to_datetime(stations.closed))

    def thin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for stations in batches:
            dates = dated(stations)
            for row, column in degrees if len(stations) else ():
                yield stations.iloc[could_be_nearest(dates, row, column)].assign(row=row, column=column)[_NAMES]

    def divide(stations: pd.DataFrame, small: pd.DataFrame) -> pd.DataFrame:
        if not len(stations) or not len(small):
            return pd.DataFrame(columns=_NAMES)
        dates = dated(stations)
        kept = could_be_nearest(dates, int(stations.row.iloc[0]), int(stations.column.iloc[0]))
        stations, dates = stations.iloc[kept], dates.iloc[kept]
        return pd.concat([stations.iloc[could_be_nearest(dates, row, column, FINER)].assign(row=row, column=column)
                          for row, column in zip(small.row, small.column)])[_NAMES]

    served = history.where(F.col("closed").isNull() | (F.col("closed") >= F.col("opened")))
    rows = served.select("station_id", "latitude", "longitude", "opened", "closed").distinct().repartition(tasks)
    near = rows.mapInPandas(thin, _CANDIDATE).repartition(tasks, "row", "column")
    return (near.groupBy("row", "column").cogroup(squares.repartition(tasks, "south", "west").groupBy("south", "west"))
            .applyInPandas(divide, _CANDIDATE))


def sweep(listings: pa.Table, stations: pa.Table) -> pa.Table:
    """Spans of days with the same nearest station, for each of the listings.

    Stations take the days that are still free, the nearest one first. So a listing is
    done as soon as all days of service are taken, usually after a few dozen stations.
    """
    if not stations.num_rows:
        return _SPANS.empty_table()
    stations = stations.sort_by("station_id")  # equally near ones then come in this order
    code = np.unique(stations["station_id"].to_numpy(), return_inverse=True)[1]
    places, place = np.unique(np.stack([stations["latitude"], stations["longitude"]], 1), axis=0, return_inverse=True)
    opened = stations["opened"].cast(pa.int32()).to_numpy().astype(np.int64)
    gone = pc.fill_null(stations["closed"].cast(pa.int32()).cast(pa.int64()), _NEVER - 1).to_numpy() + 1
    # Between two neighbouring changes the same stations serve all the time.
    changes = np.unique(np.concatenate([opened, gone[gone < _NEVER]]))
    first, after = np.searchsorted(changes, opened), np.searchsorted(changes, gone)
    serving = np.zeros(len(changes) + 1, np.int64)
    np.add.at(serving, first, 1)
    np.add.at(serving, after, -1)
    served = np.count_nonzero(np.cumsum(serving))
    found = []
    for k, (lat, lon) in enumerate(zip(listings["latitude"].to_numpy(), listings["longitude"].to_numpy())):
        away = _distance(lat, lon, *places.T)[place.reshape(-1)]
        best, free = np.full(len(changes), -1), served
        for s in np.argsort(away, kind="stable"):
            days = best[first[s]: after[s]]
            open_ = days < 0
            free -= np.count_nonzero(open_)
            days[open_] = s
            if not free:
                break
        station, km = np.where(best < 0, -1, code[best]), np.where(best < 0, -1, away[best])
        start = np.flatnonzero(np.append(True, (station[1:] != station[:-1]) | (km[1:] != km[:-1])))
        until = np.append(changes[start[1:]], _NEVER) - 1
        taken = best[start] >= 0
        start, until = start[taken], until[taken]
        found.append((np.full(len(start), k), changes[start], until, best[start], km[start]))
    owner, since, until, s, km = (np.concatenate(x) for x in zip(*found))
    return pa.table([listings["business_id"].take(pa.array(owner)), pa.array(since.astype(np.int32)).cast(pa.date32()),
                     pa.array(until, mask=until == _NEVER - 1).cast(pa.int32()).cast(pa.date32()),
                     stations["station_id"].take(pa.array(s)), pa.array(km)], schema=_SPANS)


def listing_station_spans(business: DataFrame, history: DataFrame) -> DataFrame:
    """Per located listing and longest run of days with one nearest station: its days, station and distance.

    A station serves from ``opened`` to ``closed``, both included, or without end; one that closed
    before it opened never does. Ties go to the smaller station_id. ``valid_to`` is null if the
    span never ends. Days on which no station served have no row.
    """
    tasks = int(business.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listings = located(business).select(
        "business_id", "latitude", "longitude", *(F.floor(F.col(at) * FINER).cast("long").alias(name)
                                                  for at, name in (("latitude", "row"), ("longitude", "column"))))
    # The listings of a crowded square are dealt to many groups.
    squares = listings.groupBy("row", "column").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("groups"))
    dealt = listings.join(squares, ["row", "column"]).withColumn("part", F.pmod(F.xxhash64("business_id"), "groups"))
    near = candidates(history, squares, tasks).join(squares, ["row", "column"]).withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)))
    key = ["row", "column", "part"]
    return (dealt.select(*key, "business_id", "latitude", "longitude").repartition(tasks, *key).groupBy(*key)
            .cogroup(near.select(*key, *_NAMES[2:]).repartition(tasks, *key).groupBy(*key))
            .applyInArrow(sweep, "business_id string, valid_from date, valid_to date, station_id string, distance_km double"))
