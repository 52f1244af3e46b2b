"""Fares estimated for trips without one."""

from __future__ import annotations

from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripworks.functions.columns import duration_seconds
from tripworks.jobs import warehouse
from tripworks.plans import fares
from tripworks.sources.tables import read_table

SCHEMA = "start timestamp, end timestamp, PULocationID int, DOLocationID int, fare_amount double"


def test_learns_durations_and_zones(spark):
    start = datetime(2020, 1, 1, 10)
    rows = [(start, start + timedelta(minutes=m), z, 9, 5.0 + m + (z == 2) * 4) for m in range(0, 60, 2) for z in (1, 2, 3)] * 50
    rows += [(start, start, 1, 1, -3.0), (start, start, 1, 1, None), (start, None, 1, 1, 30.0)]
    model = fares.learn_fares(spark.createDataFrame(rows, SCHEMA), "start", "end")
    ask = lambda m, z: model.estimate(*(pd.Series([v]) for v in (m, z, 9)))[0]
    assert ask(10, 2) > ask(10, 1) + 1 and abs(ask(20, 99) - ask(10, 99) - 10) < 0.5
    assert ask(11, 1) == pytest.approx((ask(10, 1) + ask(12, 1)) / 2)
    for odd in (None, -5, 10**9, 0):
        assert 0 <= ask(odd, None) < 100


def test_no_fares(spark):
    model = fares.learn_fares(spark.createDataFrame([], SCHEMA), "start", "end")
    assert model.estimate(*(pd.Series([v]) for v in (5, 1, 1)))[0] == 0


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_estimates_agree_with_metered_fares(spark, scale):
    root = data_dir(scale)
    got = warehouse.for_hire_fare_estimates(spark, root)
    trips = read_table(spark, root, "hvfhv_trips").select(*got.columns[:-1])
    assert got.drop("estimated_fare").exceptAll(trips).isEmpty() and got.count() == trips.count()
    assert got.where(~(F.col("estimated_fare") >= 0) | ~(F.col("estimated_fare") < 1e6) | F.isnull("estimated_fare")).isEmpty()
    assert got.groupBy(*got.columns[:-1]).agg(F.count_distinct("estimated_fare").alias("n")).where("n > 1").isEmpty()
    band = lambda a, b: F.floor(duration_seconds(a, b) / 300).alias("band")
    yellow = read_table(spark, root, "yellow_trips").where("fare_amount > 0")
    want = yellow.groupBy(band("tpep_pickup_datetime", "tpep_dropoff_datetime")).agg(
        F.avg("fare_amount").alias("fare"), F.count("*").alias("n"))
    mean = got.groupBy(band("pickup_datetime", "dropoff_datetime")).agg(
        F.avg("estimated_fare").alias("estimate"), F.count("*").alias("m"))
    bands = want.join(mean, "band").where("band BETWEEN 1 AND 5 AND n >= 500 AND m >= 500").collect()
    assert len(bands) == (5 if scale == "sf0.1" else len(bands))
    assert all(abs(r.estimate / r.fare - 1) < 0.1 for r in bands), bands
