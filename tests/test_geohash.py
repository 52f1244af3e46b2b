"""Map cells against a plain search by halves, also on dividing lines."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, duck
from tripworks.functions import geohash
from tripworks.jobs import lake


def by_halves(lon, lat, length):
    bits, ranges = [], [[-180.0, 180.0, lon], [-90.0, 90.0, lat]]
    for n in range(5 * length):
        side = ranges[n % 2]
        middle = (side[0] + side[1]) / 2
        bits.append(side[2] >= middle)
        side[0 if bits[-1] else 1] = middle
    return "".join(geohash.CHARACTERS[int("".join("01"[b] for b in bits[i:i + 5]), 2)] for i in range(0, len(bits), 5))


@pytest.mark.parametrize("length", [1, 2, 6, 7, 12])
def test_cells(spark, length):
    lines = [k * 360 / 2**15 - 180 for k in (0, 1, 2, 777, 12345, 2**14, 2**15 - 1)]
    edge = [math.nextafter(x, d) for x in lines for d in (-999, 999)] + lines + [180.0, 10.40744, -71.0712, -73.98]
    points = [(x, y / 2) for x in edge for y in (edge[0], x, -180, 180, 81.5, 115.29822) if abs(x) <= 180 and abs(y) <= 180]
    number = geohash.cell_number(F.col("x"), F.col("y"), length)
    rows = spark.createDataFrame(points, "x double, y double").select("x", "y", geohash.cell_text(number, length).alias("cell"))
    for r in rows.collect():
        assert r.cell == (None if r.x == r.y == 0 else by_halves(r.x, r.y, length)), (r.x, r.y)


def test_known_cells_and_missing_positions(spark):
    places = [(10.40744, 57.64911, "u4pruy"), (-71.0712, 41.4823, "drm7yx"), (0.0, 0.0, None), (None, 1.0, None),
              (1.0, float("nan"), None), (181.0, 1.0, None), (1.0, -90.1, None), (0.0, 1.0, by_halves(0.0, 1.0, 6))]
    cell = geohash.cell_text(geohash.cell_number(F.col("x"), F.col("y")))
    rows = spark.createDataFrame(places, "x double, y double, want string").select("want", cell.alias("cell"))
    assert all(r.want == r.cell for r in rows.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hotspots(spark, scale):
    root = data_dir(scale)
    want = {}
    for kind, columns in enumerate([("Start_Lon", "Start_Lat", "pickup_longitude", "pickup_latitude"),
                                    ("End_Lon", "End_Lat", "dropoff_longitude", "dropoff_latitude")]):
        a, b, c, d = columns
        for lon, lat in duck(root).execute(f"SELECT {a}, {b} FROM yellow_old_layout UNION ALL "
                                           f"SELECT {c}, {d} FROM yellow_mid_layout").fetchall():
            if lon is not None and lat is not None and abs(lon) <= 180 and abs(lat) <= 90 and (lon or lat):
                want.setdefault(by_halves(lon, lat, 6), [0, 0])[kind] += 1
    assert_same_rows(lake.legacy_trip_hotspots(spark, root).collect(), [(k, *v) for k, v in want.items()])
