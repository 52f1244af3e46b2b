"""Lake-layout jobs: partitioned and clustered trip tables, pruned reads,
partition statistics, time-grain partitions, retention and reclustering.

Each job writes its tables under a fresh folder of the shared work area and
returns what a reader of the written table sees.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripworks.functions import geohash
from tripworks.functions.columns import file_month
from tripworks.operators import layout
from tripworks.plans import monthly
from tripworks.session import work_path
from tripworks.sources.tables import read_table, table_path, table_version

PICKUP = "tpep_pickup_datetime"

# Layouts already written in this process: (context, version of the trips,
# layout) -> catalog table. Jobs that only read a layout reuse it as long as the
# trips stay the same; the jobs that produce a layout always write a fresh one.
_layouts: dict[tuple[int, str, str], str] = {}


def _layout(spark: SparkSession, root: str, kind: str, cluster_by=()) -> DataFrame:
    """The yellow layout ``kind`` of ``root`` as a catalog table, written on
    first use. Reads go through the catalog, which prunes partitions."""
    key = (id(spark.sparkContext), table_version(spark, root, "yellow_trips"), kind)
    if key not in _layouts:
        return _write_layout(spark, root, kind, cluster_by)
    return spark.table(_layouts[key])


def _yellow(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "yellow_trips")


def write_yellow_by_day(spark: SparkSession, yellow: DataFrame, path: str,
                        cluster_by: Sequence[str] = (), table: str | None = None) -> T.StructType:
    """Writes yellow trips partitioned by pickup date (optionally ordered by
    ``cluster_by`` in each file, optionally as catalog table ``table``);
    returns the table's schema."""
    layout.write_partitioned(spark, yellow, path, "pickup_date", F.to_date(PICKUP),
                             cluster_by=cluster_by, tie_breaker=[PICKUP], table=table)
    return layout.with_column_schema(yellow.schema, "pickup_date", T.DateType())


def _write_layout(spark: SparkSession, root: str, kind: str, cluster_by=()) -> DataFrame:
    """Writes a fresh layout as catalog table ``yellow_tripdata_<kind>_<version>``
    and makes it the one later readers of the same trips use."""
    version = table_version(spark, root, "yellow_trips")
    table = f"yellow_tripdata_{kind}_{version}"
    write_yellow_by_day(spark, _yellow(spark, root), work_path(spark, table),
                        cluster_by=cluster_by, table=table)
    _layouts[(id(spark.sparkContext), version, kind)] = table
    return spark.table(table)


def feed_partitioned_table(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips written with one partition per pickup date, read back."""
    return _write_layout(spark, root, "partitioned")


def feed_clustered_table(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips partitioned by pickup date and ordered by vendor in every
    file, so vendor filters skip row groups; read back."""
    return _write_layout(spark, root, "clustered", cluster_by=["VendorID"])


def pruned_distinct_vendors(spark: SparkSession, root: str, first: date = date(2019, 6, 1),
                            last: date = date(2019, 6, 30)) -> DataFrame:
    """Distinct vendors among pickups in [first, last], reading only those
    date partitions of the partitioned table."""
    table = _layout(spark, root, "partitioned")
    return layout.scan_date_range(table, "pickup_date", first, last).select("VendorID").distinct()


def partition_row_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows per partition of the date-partitioned yellow table, largest first."""
    table = _layout(spark, root, "partitioned")
    counts = layout.partition_row_counts(table, "pickup_date")
    return (counts.select(F.lit("yellow_tripdata_partitioned").alias("table_name"),
                          F.date_format("pickup_date", "yyyyMMdd").alias("partition_id"),
                          "total_rows")
            .orderBy(F.col("total_rows").desc()))


def trips_in_period(spark: SparkSession, root: str, first: date = date(2019, 6, 1),
                    last: date = date(2020, 12, 31), vendors: Sequence[int] = (1,)) -> DataFrame:
    """Trips of the given vendors picked up in [first, last], read from the
    clustered table: date partitions are pruned, vendor row groups skipped."""
    table = _layout(spark, root, "clustered", cluster_by=["VendorID"])
    rows = layout.scan_date_range(table, "pickup_date", first, last).where(
        F.col("VendorID").isin(list(vendors)))
    return rows.agg(F.count(F.lit(1)).alias("trips"))


def base_trips_in_period(spark: SparkSession, root: str, first: date = date(2019, 1, 1),
                         last: date = date(2019, 2, 1),
                         bases: Sequence[str] = ("B10451", "B11000", "B15555")) -> DataFrame:
    """For-hire trips of the listed bases with dropoff dates in [first, last],
    from a table partitioned by dropoff date and ordered by base."""
    version = table_version(spark, root, "fhv_trips")
    key = (id(spark.sparkContext), version, "fhv")
    if key not in _layouts:
        name = f"fhv_tripdata_partitioned_{version}"
        layout.write_partitioned(spark, read_table(spark, root, "fhv_trips"), work_path(spark, name),
                                 "dropoff_date", F.to_date("dropoff_datetime"),
                                 cluster_by=["dispatching_base_num"], tie_breaker=["pickup_datetime"],
                                 table=name)
        _layouts[key] = name
    rows = layout.scan_date_range(spark.table(_layouts[key]), "dropoff_date", first, last).where(
        F.col("dispatching_base_num").isin(list(bases)))
    return rows.agg(F.count(F.lit(1)).alias("trips"))


def time_grain_partitions(spark: SparkSession, root: str, grain: str = "month") -> DataFrame:
    """Yellow trips partitioned by the pickup's hour, day, month or year id."""
    name = f"yellow_tripdata_by_{grain}"
    layout.write_partitioned(spark, _yellow(spark, root), work_path(spark, name), "partition_id",
                             layout.time_grain_id(PICKUP, grain), tie_breaker=[PICKUP],
                             table=name)
    return spark.table(name)


def retention_purge(spark: SparkSession, root: str, as_of: datetime = datetime(2021, 1, 1),
                    age: timedelta = timedelta(days=365)) -> DataFrame:
    """The yellow table, partitioned by pickup date, without trips picked up
    before ``as_of - age``: old partitions are dropped, one at most is rewritten."""
    path = work_path(spark, "yellow_tripdata_retention")
    table = f"yellow_tripdata_retention_{path[-12:]}"
    columns = write_yellow_by_day(spark, _yellow(spark, root), path, table=table).names[:-1]
    layout.purge_older_than(spark, table, "pickup_date", PICKUP, as_of - age, f"{path}-kept")
    return spark.table(table).select(*columns)


def recluster_partitions(spark: SparkSession, root: str, split_month: str = "2020-06") -> DataFrame:
    """Clustered yellow table of files up to ``split_month``, then the later
    files appended unordered, then reclustered; returns the table afterwards."""
    yellow = _yellow(spark, root)
    month = file_month("source_file")
    path = work_path(spark, "yellow_tripdata_recluster")
    table = f"yellow_tripdata_recluster_{path[-12:]}"
    write_yellow_by_day(spark, yellow.where(month <= split_month), path, cluster_by=["VendorID"], table=table)
    later = yellow.where(month > split_month).withColumn("pickup_date", F.to_date(PICKUP))
    later.write.mode("append").format("parquet").partitionBy("pickup_date").saveAsTable(table)
    layout.recluster(spark, table, "pickup_date", "VendorID", f"{path}-ordered", tie_breaker=[PICKUP])
    return spark.table(table)


def feed_external_table(spark: SparkSession, root: str,
                        name: str = "yellow_tripdata_external") -> DataFrame:
    """Names the yellow Parquet files as a table in place: first over an
    empty folder, then redefined over the real files; returns all rows."""
    yellow = _yellow(spark, root)
    empty = work_path(spark, "empty_landing")
    spark.createDataFrame([], yellow.schema).write.mode("overwrite").parquet(empty)
    layout.external_table(spark, name, empty, schema=yellow.schema)
    # A pattern, so that it also finds a table stored as several files of that name.
    return layout.external_table(spark, name, table_path(root, "yellow_trips*"))


def zone_range_partitions(spark: SparkSession, root: str, start: int = 0, end: int = 300, width: int = 50) -> DataFrame:
    """High-volume for-hire trips partitioned by ranges of ``width`` pickup zone
    ids; :func:`tripworks.operators.layout.scan_ids` reads only some of them."""
    path = work_path(spark, "hvfhv_by_zone_range")
    table = f"hvfhv_by_zone_range_{path[-12:]}"
    layout.write_partitioned(spark, read_table(spark, root, "hvfhv_trips"), path, "range_start",
                             layout.range_start("PULocationID", start, end, width),
                             cluster_by=["PULocationID"], tie_breaker=["pickup_datetime"], table=table)
    return spark.table(table)


def _summarized(spark: SparkSession, root: str, name: str, tie_breaker: str, columns: Sequence[str], summarize) -> DataFrame:
    """Monthly summaries of a feed's ``columns``, stored by load month. The newest
    month arrives after the others have been summarized, and is added alone."""
    path = work_path(spark, f"{name}-monthly")
    table = f"{name}_by_load_month_{path[-12:]}"
    layout.write_partitioned(spark, read_table(spark, root, name).select(*columns, "source_file"), path, monthly.MONTH,
                             file_month("source_file"), tie_breaker=[tie_breaker], table=table)
    trips = spark.table(table)
    months = sorted(m for m in layout.partition_values(trips, monthly.MONTH) if m is not None)
    for upto in months[-2:]:
        monthly.summarize_new_months(spark, trips, f"{path}-summaries", summarize, upto)
    return monthly.read_summaries(spark, f"{path}-summaries")


def revenue_restatement(spark: SparkSession, root: str) -> DataFrame:
    """How each pickup month's yellow revenue grew with every landing file."""
    summaries = _summarized(spark, root, "yellow_trips", PICKUP, [PICKUP, "total_amount"],
                            lambda trips: monthly.revenue_by_pickup_month(trips, PICKUP))
    return monthly.restated(summaries)


def distinct_bases_by_range(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct dispatching bases for every range of load months, from
    one stored sketch per month."""
    summaries = _summarized(spark, root, "fhv_trips", "pickup_datetime", ["pickup_datetime", "dispatching_base_num"],
                            monthly.distinct_sketch("dispatching_base_num"))
    return monthly.distinct_by_range(summaries, "approx_bases")


def legacy_trip_hotspots(spark: SparkSession, root: str, length: int = 6) -> DataFrame:
    """Pickups and dropoffs of the two historical yellow layouts per map cell."""
    ends = {"yellow_old_layout": ("Start_Lon", "Start_Lat", "End_Lon", "End_Lat"),
            "yellow_mid_layout": ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")}
    cells = None
    for table, (*pickup, lon, lat) in ends.items():
        cell = lambda *position: geohash.cell_number(*map(F.col, position), length)
        both = F.array(F.struct(cell(*pickup).alias("cell"), F.lit(1).alias("pickup")),
                       F.struct(cell(lon, lat).alias("cell"), F.lit(0).alias("pickup")))
        part = read_table(spark, root, table).select(F.inline(both))
        cells = part if cells is None else cells.unionByName(part)
    counts = cells.where("cell IS NOT NULL").groupBy("cell").agg(
        F.sum("pickup").alias("pickups"), F.sum(1 - F.col("pickup")).alias("dropoffs"))
    return counts.withColumn("cell", geohash.cell_text(F.col("cell"), length))
