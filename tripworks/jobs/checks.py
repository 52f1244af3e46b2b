"""Data-quality jobs over a data folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripworks.plans import quality, staging
from tripworks.sources.tables import read_table

# Accepted payment type codes of the staged trips.
ACCEPTED_PAYMENT_TYPES = (1, 2, 3, 4, 5, 6)

# The trip tables a profile covers, in report order.
PROFILED_TABLES = ("taxi_zones", "yellow_trips", "green_trips", "fhv_trips", "hvfhv_trips",
                   "yellow_old_layout", "yellow_mid_layout", "ride_messages")


def _staged(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {"green": staging.stage_green(read_table(spark, root, "green_trips")),
            "yellow": staging.stage_yellow(read_table(spark, root, "yellow_trips"))}


def duplicate_trip_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (vendor, pickup) keys of raw yellow trips: copies or collisions."""
    return quality.duplicate_keys(read_table(spark, root, "yellow_trips"),
                                  ["VendorID", "tpep_pickup_datetime"])


def null_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per metered landing file and how many lack a vendor."""
    return quality.null_key_counts({"yellow": read_table(spark, root, "yellow_trips"),
                                    "green": read_table(spark, root, "green_trips")}, "VendorID")


def unaccepted_payment_types(spark: SparkSession, root: str) -> DataFrame:
    """Staged payment codes outside 1 to 6, per service."""
    return quality.unaccepted_values(_staged(spark, root), "payment_type",
                                     ACCEPTED_PAYMENT_TYPES)


def orphan_zone_refs(spark: SparkSession, root: str) -> DataFrame:
    """Staged location ids with no zone in the seed, per service and role."""
    return quality.orphan_refs(_staged(spark, root),
                               {"pickup": "pickup_locationid", "dropoff": "dropoff_locationid"},
                               read_table(spark, root, "taxi_zones"), "LocationID")


def feed_freshness(spark: SparkSession, root: str, as_of: datetime = datetime(2021, 7, 1),
                   limit_hours: float = 6.0) -> DataFrame:
    """Each feed's newest pickup at or before ``as_of``, its age, and
    whether it is within ``limit_hours``."""
    frames = {
        "yellow": (read_table(spark, root, "yellow_trips"), "tpep_pickup_datetime"),
        "green": (read_table(spark, root, "green_trips"), "lpep_pickup_datetime"),
        "fhv": (read_table(spark, root, "fhv_trips"), "pickup_datetime"),
        "fhvhv": (read_table(spark, root, "hvfhv_trips"), "pickup_datetime"),
    }
    return quality.freshness(frames, as_of, limit_hours)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Columns, types, row and NULL counts of every trip table."""
    return quality.table_profile({t: read_table(spark, root, t) for t in PROFILED_TABLES})


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per landing file of every trip feed whose pickup falls before or
    after the file's month."""
    return quality.rows_outside_file_month({
        "yellow": (read_table(spark, root, "yellow_trips"), "tpep_pickup_datetime"),
        "green": (read_table(spark, root, "green_trips"), "lpep_pickup_datetime"),
        "fhv": (read_table(spark, root, "fhv_trips"), "pickup_datetime"),
        "fhvhv": (read_table(spark, root, "hvfhv_trips"), "pickup_datetime"),
    })


def fhv_zone_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per load month of the for-hire feed: rows, rows whose pickup and
    dropoff zones are both known (kept by the for-hire facts), and the share."""
    return quality.zone_coverage(read_table(spark, root, "fhv_trips"),
                                 read_table(spark, root, "taxi_zones"),
                                 {"pickup": "PULocationID", "dropoff": "DOLocationID"})
