"""Report jobs over a data folder: revenue, routes, rankings and counts."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tripworks.plans import reports
from tripworks.session import use_utc, work_path
from tripworks.sources.tables import read_table, table_path


def revenue_report(spark: SparkSession, green_path: str, yellow_path: str,
                   output_path: str) -> DataFrame:
    """Monthly revenue per pickup zone id and service from raw green and
    yellow Parquet, written to ``output_path`` as one Parquet file
    (overwriting), and read back.

    The aggregate is tiny (zones x months x services), so one final task
    writes it; the aggregation itself stays fully parallel.
    """
    green = spark.read.parquet(green_path)
    yellow = spark.read.parquet(yellow_path)
    report = reports.monthly_revenue(reports.common_trip_columns(green, yellow))
    report.repartition(1).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def monthly_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """The revenue report over the data folder's green and yellow trips,
    written as one Parquet file in a fresh work folder."""
    use_utc(spark)
    return revenue_report(spark, table_path(root, "green_trips"),
                          table_path(root, "yellow_trips"),
                          work_path(spark, "monthly_revenue_report"))


def hourly_zone_revenue(spark: SparkSession, root: str,
                        since: datetime = datetime(2020, 1, 1)) -> DataFrame:
    """Green revenue and trips per pickup hour and zone id since ``since``."""
    return reports.hourly_zone_revenue(read_table(spark, root, "green_trips"),
                                       "lpep_pickup_datetime", since)


def service_revenue_comparison(spark: SparkSession, root: str,
                               since: datetime = datetime(2020, 1, 1)) -> DataFrame:
    """Green and yellow hourly zone revenue side by side, in seed zones."""
    green = reports.hourly_zone_revenue(read_table(spark, root, "green_trips"),
                                        "lpep_pickup_datetime", since)
    yellow = reports.hourly_zone_revenue(read_table(spark, root, "yellow_trips"),
                                         "tpep_pickup_datetime", since)
    return reports.service_revenue_comparison(green, yellow,
                                              read_table(spark, root, "taxi_zones"))


def trips_on_day(spark: SparkSession, root: str, day: date = date(2021, 2, 15)) -> DataFrame:
    """High-volume trips picked up on ``day`` (a pushed-down time range)."""
    return reports.count_on_day(read_table(spark, root, "hvfhv_trips"), "pickup_datetime", day)


def largest_tip_trips(spark: SparkSession, root: str) -> DataFrame:
    """Pickup and dropoff times of every yellow trip with the largest tip."""
    return reports.largest_tip_trips(read_table(spark, root, "yellow_trips"))


def top_destinations(spark: SparkSession, root: str, origin: str = "Central Concourse",
                     day: date = date(2019, 1, 14)) -> DataFrame:
    """Dropoff zones by trips from the zone named ``origin`` on ``day``."""
    return reports.top_destinations(read_table(spark, root, "yellow_trips"),
                                    read_table(spark, root, "taxi_zones"), origin, day)


def priciest_routes(spark: SparkSession, root: str) -> DataFrame:
    """Mean yellow trip total per pickup and dropoff zone name pair."""
    return reports.priciest_routes(read_table(spark, root, "yellow_trips"),
                                   read_table(spark, root, "taxi_zones"))


def busiest_routes(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent high-volume zone name pairs."""
    return reports.busiest_routes(read_table(spark, root, "hvfhv_trips"),
                                  read_table(spark, root, "taxi_zones"), k)


def longest_trips(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` longest high-volume trips."""
    return reports.longest_trips(read_table(spark, root, "hvfhv_trips"), k)


def licensee_frequency(spark: SparkSession, root: str) -> DataFrame:
    """High-volume trips per licence number, most first."""
    return reports.frequency(read_table(spark, root, "hvfhv_trips"), "hvfhs_license_num")


def distinct_bases(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct dispatching-base texts of for-hire trips."""
    return reports.distinct_count(read_table(spark, root, "fhv_trips"),
                                  "dispatching_base_num", "distinct_bases")


def approx_distinct_bases(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct bases per load month."""
    return reports.approx_distinct_by_month(read_table(spark, root, "fhv_trips"),
                                            "dispatching_base_num", rsd)


def base_code_labels(spark: SparkSession, root: str) -> DataFrame:
    """The label of every distinct dispatching base number."""
    return reports.base_code_labels(read_table(spark, root, "fhv_trips"))
