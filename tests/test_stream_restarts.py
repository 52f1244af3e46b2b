"""Streams over a topic that arrives in parts, with a stop and restart
between the parts."""

from __future__ import annotations

import tempfile

import pandas as pd
from pyspark.sql import functions as F

from tripworks.jobs.streams import enrich_with_latest
from tripworks.sources.tables import read_table
from tripworks.streaming import resends, rides, runner


def _arrive(spark, messages, folder, parts):
    for p in parts:
        (messages.where(F.pmod(F.col("partition"), F.lit(4)) == p)
         .write.mode("overwrite").parquet(f"{folder}/part={p}"))


def test_two_runs_deliver_each_message_once(spark, sf001):
    messages = read_table(spark, sf001, "ride_messages")
    work = tempfile.mkdtemp(prefix="arrivals-")
    landing = f"{work}/landing"
    _arrive(spark, messages, landing, [0, 1])
    stream = lambda: rides.valid_rides(runner.stream_folder(
        spark, f"{landing}/*", messages.schema, max_files_per_trigger=1))
    counts = lambda: stream().groupBy("vendorId").agg(F.count(F.lit(1)).alias("rides"))

    runner.append_table(stream(), "restart_rides", f"{work}/table", f"{work}/cp-table")
    runner.upsert_log(counts(), f"{work}/counts", f"{work}/cp-counts", keys=["vendorId"],
                      compact_every=3)
    first = spark.table("restart_rides").count()
    _arrive(spark, messages, landing, [2, 3])
    runner.append_table(stream(), "restart_rides", f"{work}/table", f"{work}/cp-table")
    runner.upsert_log(counts(), f"{work}/counts", f"{work}/cp-counts", keys=["vendorId"],
                      compact_every=3)

    want = rides.valid_rides(messages)
    got = spark.table("restart_rides")
    assert 0 < first < got.count()
    assert got.count() == want.count()
    assert got.select("partition", "offset").distinct().count() == got.count()
    assert got.exceptAll(want).count() == 0
    assert runner._snapshots(spark, f"{work}/counts"), "a snapshot should have been written"
    latest = {r["vendorId"]: r["rides"]
              for r in runner.latest_rows(spark, f"{work}/counts", ["vendorId"]).collect()}
    batch = {r["vendorId"]: r["rides"] for r in
             want.groupBy("vendorId").agg(F.count(F.lit(1)).alias("rides")).collect()}
    assert latest == batch


def test_expiring_windows_within_the_allowed_error(spark, sf001):
    """Messages arrive in 40 files, in table order. A message is certainly
    counted when its window ends after (the largest earlier timestamp minus
    one hour); every count lies between its certain and its full count."""
    messages = read_table(spark, sf001, "ride_messages").withColumn(
        "arrival", F.col("_metadata.row_index"))
    n = messages.count()
    work = tempfile.mkdtemp(prefix="arrivals-")
    chunks = 40
    chunked = messages.withColumn("chunk", (F.col("arrival") * chunks / n).cast("int"))
    chunked.coalesce(1).write.partitionBy("chunk").parquet(f"{work}/chunks")
    for i in range(chunks):
        spark.read.parquet(f"{work}/chunks/chunk={i}").drop("arrival").coalesce(1).write.parquet(
            f"{work}/landing/{i:03d}")
    schema = messages.drop("arrival").schema
    valid = rides.valid_rides(runner.stream_folder(spark, f"{work}/landing/*", schema,
                                                   max_files_per_trigger=1))
    counts = rides.window_counts(valid.withWatermark("timestamp", "1 hour"), "timestamp",
                                 "1 minute")
    runner.upsert_log(counts, f"{work}/counts", f"{work}/cp",
                      keys=["window_start", "vendorId"], compact_every=7)
    got = {(r["window_start"], r["vendorId"]): r["rides"]
           for r in runner.latest_rows(spark, f"{work}/counts",
                                       ["window_start", "vendorId"]).collect()}

    v = (rides.decode(messages).where(F.col("reject_reason").isNull())
         .select("arrival", "timestamp", "vendorId").toPandas())
    allm = (messages.select("arrival", "timestamp").toPandas()
            .sort_values("arrival").reset_index(drop=True))
    allm["before"] = allm["timestamp"].cummax().shift(1)
    v = v.merge(allm[["arrival", "before"]], on="arrival")
    v["start"] = v["timestamp"].dt.floor("min")
    v["certain"] = v["before"].isna() | (
        v["start"] + pd.Timedelta(minutes=1) > v["before"] - pd.Timedelta(hours=1))
    full = v.groupby(["start", "vendorId"]).size()
    certain = v[v["certain"]].groupby(["start", "vendorId"]).size()
    for (start, vendor), total in full.items():
        key = (start.to_pydatetime(), vendor)
        low = int(certain.get((start, vendor), 0))
        if low:
            assert low <= got[key] <= total
        elif key in got:
            assert got[key] <= total
    assert set(got) <= {(s.to_pydatetime(), vd) for s, vd in full.index}


def _land(spark, rows, folder, name):
    """One landing file of (offset, minute sent, key, value) messages, made up for the test."""
    frame = spark.createDataFrame(rows, "offset bigint, minute int, key string, value string").select(
        F.lit(0).alias("partition"), "offset",
        (F.lit("2020-01-01 12:00:00").cast("timestamp") + F.make_dt_interval(mins="minute")).alias("timestamp"),
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    frame.coalesce(1).write.parquet(f"{folder}/{name}")
    return frame.schema


def test_resends_go_and_late_first_sends_stay(spark, tmp_path):
    landing, area = str(tmp_path / "landing"), str(tmp_path / "area")
    batches = [
        [(0, 0, "a", "x"), (1, 1, "a", "x"), (2, 0, None, "x")],
        [(3, 600, "b", "late clock"), (4, 9, None, "x"), (5, 17, "a", "other")],
        [(6, 5, "c", "late first send"), (7, 18, None, "x"), (8, 10, "a", "x")],
        [(9, 60, "a", "x"), (10, -2, "a", "other"), (11, -700, "d", "very late")],
        [(12, 590, "b", "late clock"), (13, 611, "b", "late clock"), (14, None, "e", "no time")],
    ]

    def run():
        stream = runner.stream_folder(spark, f"{landing}/*", schema, max_files_per_trigger=1)
        stream = stream.select("*", F.col("_metadata.row_index").alias("row"))
        return sorted(r.offset for r in resends.drop_resends(stream, ["row"], 600, area).collect())

    for i, rows in enumerate(batches[:3]):
        schema = _land(spark, rows, landing, str(i))
    assert run() == [0, 2, 3, 5, 6]
    for i, rows in enumerate(batches[3:], 3):
        _land(spark, rows, landing, str(i))
    assert run() == run() == [0, 2, 3, 5, 6, 9, 10, 11, 14]


def test_early_rides_get_early_vendor_values(spark, tmp_path):
    landing = str(tmp_path / "landing")
    value = '{{"vendorId":1,"passenger_count":1,"trip_distance":1.5,"payment_type":1,"total_amount":{}}}'
    for i in range(3):
        schema = _land(spark, [(i, i, "1", value.format(i + 0.5))], landing, str(i))
    stream = runner.stream_folder(spark, f"{landing}/*", schema, max_files_per_trigger=1)
    got = enrich_with_latest(rides.valid_rides(stream), str(tmp_path / "area"))
    assert sorted((r.total_amount, r.vendor_last_total_amount) for r in got.collect()) == [
        (0.5, 0.5), (1.5, 1.5), (2.5, 2.5)]
