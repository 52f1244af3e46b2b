"""Core models: trip facts, the for-hire facts, and the monthly revenue mart,
plus the warehouse build that materializes them and runs the data tests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.operators.layout import materialize
from tripworks.operators.relational import join_roles
from tripworks.plans.quality import DataTestFailure, ModelTests, raise_on_error, run_model_tests
from tripworks.plans.staging import (GREEN_FEED, YELLOW_FEED, dim_zones, first_trips, stage_fhv, stage_green,
                                     stage_yellow)

ZONE_ROLES = {"pickup": "pickup_locationid", "dropoff": "dropoff_locationid"}

# Mart sums: output suffix -> fact column.
MART_SUMS = {
    "fare": "fare_amount",
    "extra": "extra",
    "mta_tax": "mta_tax",
    "tip_amount": "tip_amount",
    "tolls_amount": "tolls_amount",
    "improvement_surcharge": "improvement_surcharge",
    "total_amount": "total_amount",
    "congestion_surcharge": "congestion_surcharge",
}


def known_zones(zones: DataFrame) -> DataFrame:
    """Zones of the dimension whose borough is known."""
    return zones.where(F.col("borough") != "Unknown")


def fact_trips(green_staged: DataFrame, yellow_staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged green and yellow trips with both ends in a known zone.

    The two feeds are tagged and unioned; each location id is inner-joined to
    the (broadcast) known zones, adding borough and zone names.
    """
    trips = (green_staged.withColumn("service_type", F.lit("Green"))
             .unionByName(yellow_staged.withColumn("service_type", F.lit("Yellow"))))
    joined = join_roles(trips, known_zones(zones), "locationid", ZONE_ROLES,
                        ["borough", "zone"], how="inner")
    staged_cols = green_staged.columns
    head = ["tripid", "vendorid", "service_type", "ratecodeid",
            "pickup_locationid", "pickup_borough", "pickup_zone",
            "dropoff_locationid", "dropoff_borough", "dropoff_zone"]
    rest = [c for c in staged_cols if c not in head]
    return joined.select(*head, *rest)


def fact_fhv_trips(fhv_staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged for-hire trips with both ends in a known zone; repeats stay."""
    joined = join_roles(fhv_staged, known_zones(zones), "locationid", ZONE_ROLES,
                        ["borough", "zone"], how="inner")
    return joined.select(
        "tripid", "dispatching_base_num", "pickup_locationid", "dropoff_locationid",
        "pickup_borough", "pickup_zone", "sr_flag", "dropoff_borough", "dropoff_zone",
        "pickup_datetime", "dropoff_datetime")


def monthly_zone_revenue(facts: DataFrame) -> DataFrame:
    """Monthly revenue per pickup zone name and service.

    Exact decimal sums of the money columns, a trip count and two means.
    Grouping by name merges ids that share a name. One shuffle, with
    map-side partial aggregation.
    """
    return facts.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        F.date_trunc("month", "pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    ).agg(
        *[F.sum(src).alias(f"revenue_monthly_{name}") for name, src in MART_SUMS.items()],
        F.count(F.lit(1)).alias("total_monthly_trips"),
        F.avg("passenger_count").cast("double").alias("avg_monthly_passenger_count"),
        F.avg("trip_distance").cast("double").alias("avg_monthly_trip_distance"),
    )


def daily_zone_trips(facts: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date, pickup zone and service: the daily
    grain under the monthly mart."""
    return facts.groupBy(
        F.to_date("pickup_datetime").alias("pickup_date"), "pickup_locationid", "pickup_zone",
        "service_type",
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount"))


def trip_tests(green_staged: DataFrame, yellow_staged: DataFrame, seed: DataFrame,
               mart: DataFrame) -> list[ModelTests]:
    """The declared tests of the staged trips and the revenue mart."""
    tests = []
    for model, frame, dropoff_sev in (("stg_green_tripdata", green_staged, "error"),
                                      ("stg_yellow_tripdata", yellow_staged, "warn")):
        tests.append(ModelTests(
            model=model, frame=frame, unique=["tripid"], not_null=["tripid"],
            relationships={"pickup_locationid": (seed, "LocationID"),
                           "dropoff_locationid": (seed, "LocationID")},
            accepted_values={"payment_type": [1, 2, 3, 4, 5, 6]},
            severity={"unique_tripid": "warn", "not_null_tripid": "warn",
                      "relationships_pickup_locationid": "warn",
                      "relationships_dropoff_locationid": dropoff_sev,
                      "accepted_values_payment_type": "warn"}))
    tests.append(ModelTests(model="dm_monthly_zone_revenue", frame=mart,
                            not_null=["revenue_monthly_total_amount"]))
    return tests


def trip_data_tests(spark: SparkSession, green_staged: DataFrame, yellow_staged: DataFrame,
                    seed: DataFrame, mart: DataFrame, custom=None) -> DataFrame:
    """Report of the declared trip tests (one row per test)."""
    return run_model_tests(spark, trip_tests(green_staged, yellow_staged, seed, mart), custom)


@dataclass
class Warehouse:
    """Tables of one warehouse build."""

    stg_green: DataFrame
    stg_yellow: DataFrame
    dim_zones: DataFrame
    fact_trips: DataFrame
    mart: DataFrame
    tests: DataFrame


def build_warehouse(spark: SparkSession, green_raw: DataFrame, yellow_raw: DataFrame,
                    seed: DataFrame, location: str, stop_on_error: bool = True,
                    custom_tests=None) -> Warehouse:
    """Raw feeds to the revenue mart, in dependency order.

    Staging models become views; ``dim_zones``, ``fact_trips`` and the mart
    ``dm_monthly_zone_revenue`` are written as tables under ``location``.
    The declared tests then run; with ``stop_on_error`` an error-severity
    failure raises :class:`~tripworks.plans.quality.DataTestFailure`.
    """
    # No model has the landing file's name, so it is not kept either.
    green_raw, yellow_raw = green_raw.drop("source_file"), yellow_raw.drop("source_file")
    stg_green = materialize(spark, stage_green(green_raw), "stg_green_tripdata", "view")
    stg_yellow = materialize(spark, stage_yellow(yellow_raw), "stg_yellow_tripdata", "view")
    # The facts and the staging tests both read the staged trips: keep the rows
    # behind them (memory, spilling to disk) for the build instead of deduplicating
    # twice. Spark finds them in the views' plans. They are kept as delivered: exact
    # decimals take more room, and only the facts need them.
    kept = [first_trips(green_raw, GREEN_FEED), first_trips(yellow_raw, YELLOW_FEED)]
    for trips in kept:
        trips.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        zones = materialize(spark, dim_zones(seed), "dim_zones", "table", location)
        facts = materialize(spark, fact_trips(stg_green, stg_yellow, zones), "fact_trips",
                            "table", location)
        mart = materialize(spark, monthly_zone_revenue(facts), "dm_monthly_zone_revenue",
                           "table", location)
        report = trip_data_tests(spark, stg_green, stg_yellow, seed, mart, custom_tests)
        report = spark.createDataFrame(report.collect(), report.schema)
    finally:
        for trips in kept:
            trips.unpersist()
    warehouse = Warehouse(stg_green, stg_yellow, zones, facts, mart, report)
    if stop_on_error:
        try:
            raise_on_error(report)
        except DataTestFailure as failure:
            failure.warehouse = warehouse
            raise
    return warehouse


def build_fhv_facts(spark: SparkSession, fhv_raw: DataFrame, seed: DataFrame,
                    location: str) -> DataFrame:
    """Staged for-hire view and the ``fact_fhv_trips`` table under ``location``."""
    staged = materialize(spark, stage_fhv(fhv_raw), "stg_fhv_tripdata", "view")
    zones = dim_zones(seed)
    return materialize(spark, fact_fhv_trips(staged, zones), "fact_fhv_trips", "table", location)


__all__ = ["fact_trips", "fact_fhv_trips", "monthly_zone_revenue", "daily_zone_trips",
           "build_warehouse", "build_fhv_facts", "trip_data_tests"]
