"""Physical layout: partition pruning, clustered files, broadcasts."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from tripworks.jobs import lake, reports
from tripworks.operators import layout


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_reads_only_its_partitions(spark, sf001):
    table = lake.feed_partitioned_table(spark, sf001)
    rows = layout.scan_date_range(table, "pickup_date", dt.date(2019, 6, 1), dt.date(2019, 6, 30))
    plan = _plan(rows.select("VendorID").distinct())
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    assert re.search(r"PartitionFilters: \[[^\]]*pickup_date#\d+ >= 2019-06-01", plan)
    assert re.search(r"PartitionFilters: \[[^\]]*pickup_date#\d+ <= 2019-06-30", plan)


def test_clustered_files_are_ordered_by_vendor(spark, sf001):
    table = lake.feed_clustered_table(spark, sf001)
    report = layout.file_order_report(table, "pickup_date", "VendorID")
    bad = report.where(F.col("unordered_file") | F.col("overlapping_files")).count()
    assert bad == 0


def test_vendor_filter_is_pushed_to_the_scan(spark, sf001):
    table = lake.feed_clustered_table(spark, sf001)
    plan = _plan(table.where(F.col("VendorID").isin(1)).select("VendorID"))
    assert "PushedFilters: [In(VendorID" in plan or "PushedFilters: [IsNotNull(VendorID)" in plan


def test_zone_joins_are_broadcast(spark, sf001):
    from tripworks.plans import core, staging
    from tripworks.sources.tables import read_table

    facts = core.fact_trips(staging.stage_green(read_table(spark, sf001, "green_trips")),
                            staging.stage_yellow(read_table(spark, sf001, "yellow_trips")),
                            staging.dim_zones(read_table(spark, sf001, "taxi_zones")))
    plan = _plan(facts)
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
    routes = _plan(reports.priciest_routes(spark, sf001))
    assert routes.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in routes


def test_revenue_report_scan_reads_only_used_columns(spark, sf001):
    df = reports.hourly_zone_revenue(spark, sf001)
    plan = _plan(df)
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp,PULocationID:int," \
           "total_amount:double>" in plan


def _trips_by_day(spark, path, table, rows=4000):
    """Trips of two days and of no day, made up for the test; the first day fills several files."""
    trips = spark.range(rows).select(
        F.when(F.col("id") % 50 != 0, F.timestamp_seconds(F.lit(1577836800) + F.col("id") % 90000)).alias("t"),
        F.when(F.col("id") % 7 != 0, F.col("id") % 5).cast("int").alias("vendor"), "id")
    layout.write_partitioned(spark, trips, path, "day", F.to_date("t"), ["vendor"], ["t"], table=table)
    return trips.withColumn("day", F.to_date("t"))


def _files(spark, table):
    return {r[0] for r in spark.table(table).select("_metadata.file_path").distinct().collect()}


def test_recluster_orders_touched_partitions_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layout, "MAX_RECORDS_PER_FILE", 300)
    trips = _trips_by_day(spark, str(tmp_path / "t"), "recluster_test")
    late = trips.where("day = '2020-01-01' OR day IS NULL").repartition(3)
    late = late.unionByName(spark.sql("SELECT timestamp'2020-03-01' t, 1 vendor, -1L id, date'2020-03-01' day"))
    late.write.mode("append").format("parquet").partitionBy("day").saveAsTable("recluster_test")
    want = sorted(r.id for r in trips.unionByName(late).collect())
    single = {f for f in _files(spark, "recluster_test") if "2020-03-01" in f}
    assert layout.recluster(spark, "recluster_test", "day", "vendor", str(tmp_path / "new"), ["t"]) == 2
    files = _files(spark, "recluster_test")
    assert single <= files and sum("/new/day=2020-01-01" in f for f in files) > 3
    assert sorted(r.id for r in spark.table("recluster_test").collect()) == want
    assert layout.recluster(spark, "recluster_test", "day", "vendor", str(tmp_path / "again"), ["t"]) == 0


def test_purge_leaves_the_named_table_without_old_rows(spark, tmp_path):
    trips = _trips_by_day(spark, str(tmp_path / "t"), "purge_test", rows=90000)
    for i, cutoff in enumerate((dt.datetime(2020, 1, 1, 6), dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 2, 12))):
        layout.purge_older_than(spark, "purge_test", "day", "t", cutoff, str(tmp_path / f"kept{i}"))
        want = trips.where(F.col("t") >= F.lit(f"{cutoff}").cast("timestamp"))
        assert sorted(r.id for r in spark.table("purge_test").collect()) == sorted(r.id for r in want.collect())


def test_external_table_over_several_places(spark, tmp_path):
    for i in range(4):
        spark.range(i, i + 1).write.parquet(str(tmp_path / f"p{i}"))
    ids = lambda *places: sorted(r.id for r in layout.external_table(
        spark, "places_test", *[str(tmp_path / p) for p in places]).collect())
    assert ids("p[01]") == [0, 1]
    assert ids("p0", "p3") == [0, 3]
    assert ids("p2") == [2]


def test_zone_ranges_are_pruned(spark, sf001):
    ids = spark.createDataFrame([(i,) for i in (-1, 0, 49, 50, 265, 299, 300, 999, None)], "i int")
    starts = ids.select(layout.range_start("i", 0, 300, 50)).collect()
    assert [r[0] for r in starts] == [None, 0, 0, 50, 250, 250, None, None, None]
    odd = ids.select(layout.range_start("i", -7, 60, 20)).collect()
    assert [r[0] for r in odd] == [-7, -7, 33, 33, None, None, None, None, None]
    table = lake.zone_range_partitions(spark, sf001)
    for asked, folders in (([10, 20], {"0"}), ([49, 50, 999], {"0", "50", layout.NULL_PARTITION})):
        rows = layout.scan_ids(table, "PULocationID", "range_start", asked, 0, 300, 50)
        read = {f.split("range_start=")[1].split("/")[0] for f in rows.select("_metadata.file_path").distinct().toPandas()["file_path"]}
        assert read <= folders and rows.count() == table.where(F.col("PULocationID").isin(asked)).count() > 0
        assert "range_start" in rows._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
