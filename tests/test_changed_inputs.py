"""Jobs follow their input: tables stored as folders, several data folders in
one session, months that lose their rows, other time zones."""

from __future__ import annotations

import os
import time
from datetime import date

from pyspark.sql import functions as F

from tripworks.functions.columns import base_code
from tripworks.jobs import lake, streams
from tripworks.plans.reports import on_day
from tripworks.sources.ingest import monthly_backfill
from tripworks.sources.tables import read_table
from tripworks.streaming.rides import decode


def test_streams_read_a_table_of_several_files(spark, sf0001, tmp_path):
    read_table(spark, sf0001, "ride_messages").repartition(3).write.parquet(str(tmp_path / "ride_messages.parquet"))
    rows = lambda root: sorted(map(tuple, streams.vendor_ride_counts(spark, root).collect()))
    assert rows(str(tmp_path)) == rows(sf0001)


def test_layouts_belong_to_their_trips(spark, sf0001, tmp_path):
    trips = read_table(spark, sf0001, "yellow_trips")
    path = str(tmp_path / "yellow_trips.parquet")
    trips.limit(100).write.parquet(path)
    total = lambda root: lake.partition_row_stats(spark, root).agg(F.sum("total_rows")).first()[0]
    assert (total(sf0001), total(str(tmp_path)), total(sf0001)) == (trips.count(), 100, trips.count())
    trips.limit(50).write.mode("append").parquet(path)
    assert total(str(tmp_path)) == 150


def test_an_emptied_month_is_cleared(spark, tmp_path):
    header = "dispatching_base_num,pickup_datetime,dropoff_datetime,PULocationID,DOLocationID,SR_Flag\n"
    landing, table = tmp_path / "landing", str(tmp_path / "lake")
    landing.mkdir()
    row = "B00001,2019-0{0}-02 10:00:00,2019-0{0}-02 11:00:00,1,2,\n"
    for month in (1, 2):
        (landing / f"fhv_tripdata_2019-0{month}.csv").write_text(header + row.format(month))
    assert monthly_backfill(spark, str(landing), "fhv", table).count() == 2
    (landing / "fhv_tripdata_2019-01.csv").write_text(header)
    assert [str(r.load_month) for r in monthly_backfill(spark, str(landing), "fhv", table).collect()] == ["2019-02"]


def test_days_do_not_depend_on_the_machine(spark, monkeypatch):
    trips = spark.sql("select timestamp'2020-01-15 00:00:00' t union all select timestamp'2020-01-14 23:00:00'")
    counts = []
    for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        counts.append(trips.where(on_day("t", date(2020, 1, 15))).count())
    monkeypatch.setenv("TZ", "UTC")
    time.tzset()
    assert counts == [1, 1, 1]


def test_only_whole_json_objects_are_valid(spark):
    """The broken values are made up for the test."""
    good = '{"vendorId":1,"passenger_count":1,"trip_distance":1.5,"payment_type":1,"total_amount":9.5}'
    bad = [good + " x", good + "," + good, good.replace('"', "'"), good.replace("9.5", '"NaN"'), good.replace("9.5", "NaN")]
    rows = [(v.encode(), i) for i, v in enumerate([good, f" {good}\n", *bad])]
    got = decode(spark.createDataFrame(rows, "value binary, offset int")).orderBy("offset").collect()
    assert [r.reject_reason is None for r in got] == [True, True] + [False] * len(bad)


def test_long_base_numbers(spark):
    numbers = [0, 7, 4095, 2**60, 2**64 + 1, 10**19 + 3, 12345678901234567890]
    got = spark.createDataFrame([(f"B{n}",) for n in numbers], "b string").select(base_code("b").alias("x")).collect()
    assert [r.x for r in got] == [("s/" if n % 7 == 0 else "a/" if n % 3 == 0 else "e/") + f"{n:03x}" for n in numbers]
