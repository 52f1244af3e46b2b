"""Streaming jobs: restarts, routing, expiry bounds, and streams equal batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import duck
from tripworks.jobs import reference_sql as R
from tripworks.jobs import streams
from tripworks.session import work_path
from tripworks.streaming import rides, runner
from tripworks.sources.tables import read_table


def test_restart_neither_repeats_nor_skips(spark, sf001):
    area = work_path(spark, "restart-test")
    topic = runner.stream_table(spark, sf001, "ride_messages")
    for _ in range(3):
        runner.append_files(topic, f"{area}/out", f"{area}/cp")
    out = spark.read.parquet(f"{area}/out")
    assert out.count() == read_table(spark, sf001, "ride_messages").count()
    assert out.select("partition", "offset").distinct().count() == out.count()


def test_branches_partition_the_valid_messages(spark, sf001):
    routed = streams.ride_amount_branch(spark, sf001)
    valid = rides.valid_rides(read_table(spark, sf001, "ride_messages"))
    assert routed.count() == valid.count()
    edge = routed.join(valid, ["partition", "offset"]).where(F.col("total_amount") == 40.0)
    assert edge.where(F.col("branch") != "high").count() == 0


def test_decode_plus_quarantine_is_the_input(spark, sf001):
    msgs = read_table(spark, sf001, "ride_messages")
    assert (rides.valid_rides(msgs).count() + rides.quarantine(msgs).count()) == msgs.count()


def test_expiring_counts_lie_within_bounds(spark, sf001):
    got = {(r["window_start"], r["vendorId"]): r["rides"]
           for r in streams.vendor_minute_counts_expiring(spark, sf001).collect()}
    full = {(r[0].replace(tzinfo=None), r[2]): r[3]
            for r in duck(sf001).execute(R.VENDOR_MINUTE_COUNTS).fetchall()}
    for key, n in got.items():
        assert 0 < n <= full[key]


def test_dedup_keeps_first_sends(spark, sf001):
    kept = streams.ride_stream_dedup(spark, sf001)
    msgs = read_table(spark, sf001, "ride_messages").withColumn(
        "arrival", F.col("_metadata.row_index"))
    firsts = msgs.groupBy("key", "value").agg(F.min("arrival").alias("arrival"))
    first_rows = msgs.join(firsts, ["key", "value", "arrival"], "left_semi")
    assert first_rows.join(kept, ["partition", "offset"], "left_anti").count() == 0
    resent = kept.join(first_rows, ["partition", "offset"], "left_anti").alias("r")
    close = resent.join(msgs.alias("m"), (F.col("r.key").eqNullSafe(F.col("m.key"))) &
                        (F.col("r.value") == F.col("m.value")) &
                        (F.col("m.offset") != F.col("r.offset")) &
                        (F.abs(F.unix_seconds("m.timestamp") - F.unix_seconds("r.timestamp"))
                         <= 600))
    assert close.count() == 0


def test_stream_sql_equals_batch_sql(spark, sf001):
    got = {r["payment_type"]: r["rides"] for r in streams.ride_stream_sql(spark, sf001).collect()}
    rides.valid_rides(read_table(spark, sf001, "ride_messages")).createOrReplaceTempView(
        "ride_stream")
    want = {r["payment_type"]: r["rides"] for r in spark.sql(streams.RIDE_STREAM_SQL).collect()}
    assert got == want


def test_table_enrichment_matches_a_batch_computation(spark, sf001):
    got = streams.ride_stream_table_enrich(spark, sf001)
    valid = rides.valid_rides(read_table(spark, sf001, "ride_messages"))
    want = rides.latest_valid_ride(valid).select(
        "vendorId", F.col("last_offset").alias("vendor_last_offset"),
        F.col("last_total_amount").alias("vendor_last_total_amount"))
    assert got.count() == valid.count()
    joined = got.join(want, "vendorId").where(
        (got["vendor_last_offset"] != want["vendor_last_offset"]) |
        ~got["vendor_last_total_amount"].eqNullSafe(want["vendor_last_total_amount"]))
    assert joined.count() == 0
