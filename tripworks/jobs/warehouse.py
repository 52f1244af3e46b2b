"""Warehouse jobs over a data folder: staging views, star-schema facts, the
monthly revenue mart and its data tests.

Each job takes a session and the data folder ``root`` holding the stored
tables, and returns a DataFrame. Tables a job writes go to a fresh folder
under the shared work area (see :mod:`tripworks.session`).
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.functions.columns import file_month, instant, register_sql_functions
from tripworks.operators.layout import incremental_append, materialize, parquet_settings
from tripworks.operators.relational import sql_over_view
from tripworks.plans import core, demand, fares, harmonize, releases, staging
from tripworks.plans.quality import DataTestFailure
from tripworks.schemas import FEED_TABLES, FEED_TIMES
from tripworks.session import work_path
from tripworks.sources.tables import read_table

log = logging.getLogger(__name__)


def dim_zones(spark: SparkSession, root: str) -> DataFrame:
    """Zone dimension with ``Boro Zone`` relabelled ``Green Zone``."""
    return staging.dim_zones(read_table(spark, root, "taxi_zones"))


def stage_green_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged green trips, stored as view ``stg_green_tripdata``."""
    return materialize(spark, staging.stage_green(read_table(spark, root, "green_trips")),
                       "stg_green_tripdata", "view")


def stage_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged yellow trips, stored as view ``stg_yellow_tripdata``."""
    return materialize(spark, staging.stage_yellow(read_table(spark, root, "yellow_trips")),
                       "stg_yellow_tripdata", "view")


def stage_fhv_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged for-hire trips, stored as view ``stg_fhv_tripdata``."""
    return materialize(spark, staging.stage_fhv(read_table(spark, root, "fhv_trips")),
                       "stg_fhv_tripdata", "view")


def _fact_plan(spark: SparkSession, root: str) -> DataFrame:
    """The trip facts as a plan: counts over it read only the columns they use."""
    return core.fact_trips(stage_green_trips(spark, root), stage_yellow_trips(spark, root), dim_zones(spark, root))


def fact_trips(spark: SparkSession, root: str) -> DataFrame:
    """Green and yellow trip facts in known zones, written as table ``fact_trips``."""
    return materialize(spark, _fact_plan(spark, root), "fact_trips", "table", work_path(spark, "fact_trips"))


def fact_fhv_trips(spark: SparkSession, root: str) -> DataFrame:
    """For-hire trip facts in known zones, written as table ``fact_fhv_trips``."""
    return core.build_fhv_facts(spark, read_table(spark, root, "fhv_trips"),
                                read_table(spark, root, "taxi_zones"),
                                work_path(spark, "fact_fhv_trips"))


def build(spark: SparkSession, root: str, stop_on_error: bool = True,
          custom_tests=None) -> core.Warehouse:
    """The whole warehouse build from the raw tables of ``root``.

    ``custom_tests`` adds tests written as queries: a mapping from test name
    to (failing rows, severity).
    """
    return core.build_warehouse(
        spark, read_table(spark, root, "green_trips"), read_table(spark, root, "yellow_trips"),
        read_table(spark, root, "taxi_zones"), work_path(spark, "warehouse"),
        stop_on_error=stop_on_error, custom_tests=custom_tests)


def monthly_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The revenue mart ``dm_monthly_zone_revenue`` after a full, tested build.

    The build writes the mart, then runs the data tests. An error-severity
    failure stops the build there: it is logged with the failing tests and
    nothing runs after it; the mart as written is returned.
    """
    try:
        return build(spark, root).mart
    except DataTestFailure as failure:
        log.warning("%s", failure)
        return failure.warehouse.mart


def trip_data_tests(spark: SparkSession, root: str, custom_tests=None) -> DataFrame:
    """Report of the declared data tests (one row per test), plus any
    ``custom_tests`` written as queries.

    The report is returned whatever the outcome; :func:`monthly_zone_revenue`
    is the build that stops on an error.
    """
    return build(spark, root, stop_on_error=False, custom_tests=custom_tests).tests


def fact_trips_in_range(spark: SparkSession, root: str,
                        lo: datetime = datetime(2019, 1, 1),
                        hi: datetime = datetime(2020, 12, 31)) -> DataFrame:
    """Trip facts whose pickup lies in [lo, hi] (both instants inclusive)."""
    facts = _fact_plan(spark, root)
    return facts.where(F.col("pickup_datetime").between(instant(lo), instant(hi))).agg(
        F.count(F.lit(1)).alias("trips"))


def zone_daily_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips and total revenue per pickup date, pickup zone and service."""
    return core.daily_zone_trips(_fact_plan(spark, root))


def rides_by_month(spark: SparkSession, root: str) -> DataFrame:
    """For-hire fact trips per calendar month number (years merge)."""
    facts = core.fact_fhv_trips(stage_fhv_trips(spark, root), dim_zones(spark, root))
    return (facts.groupBy(F.month("pickup_datetime").alias("month"))
            .agg(F.count("pickup_datetime").alias("rides"))
            .where(F.col("month").isNotNull())
            .orderBy("rides"))


def incremental_trip_load(spark: SparkSession, root: str, existing_files=("2019-01", "2020-06"),
                          batch_files=("2020-05", "2020-12")) -> DataFrame:
    """Appends a batch of staged yellow trips to an existing trip table by
    trip id, twice, and returns the table afterwards.

    The existing table is the staged yellow trips of the files in
    ``existing_files`` (inclusive month range of the landing file); the batch
    stages ``batch_files`` separately. The second load of the same batch adds
    nothing.
    """
    raw = read_table(spark, root, "yellow_trips")
    month = F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1)

    def files(lo: str, hi: str) -> DataFrame:
        return raw.where(month.between(lo, hi))

    def by_month(staged: DataFrame, path: str) -> DataFrame:
        # Trip ids are made from the vendor and the pickup time, so equal ids share a month.
        (staged.withColumn("pickup_month", F.date_format("pickup_datetime", "yyyy-MM"))
         .repartitionByRange("pickup_month", "pickup_datetime")
         .write.partitionBy("pickup_month").parquet(path))
        return spark.read.parquet(path)

    location = work_path(spark, "incremental_trip_load")
    parquet_settings(spark)
    trips = by_month(staging.stage_yellow(files(*existing_files)), f"{location}/trips")
    batch = by_month(staging.stage_yellow(files(*batch_files)), f"{location}/batch")
    for attempt in range(2):
        incremental_append(spark, batch, f"{location}/trips", "tripid", "pickup_month",
                           staging=f"{location}/incoming-{attempt}")
    return spark.read.schema(trips.schema).parquet(f"{location}/trips").drop("pickup_month")


def harmonize_yellow_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Current, middle and oldest yellow layouts in the current yellow
    columns, with ``layout`` and ``source_file``."""
    return harmonize.harmonize(read_table(spark, root, "yellow_trips"),
                               read_table(spark, root, "yellow_mid_layout"),
                               read_table(spark, root, "yellow_old_layout"))


# How yellow riders paid. The label is the registered function's, and any other
# statement can call it too.
PAYMENT_HISTORY = """
SELECT pickup_month, payment_label, trips,
       trips / sum(trips) OVER (PARTITION BY pickup_month) AS trip_share, total_amount, tip_amount
FROM (SELECT date_trunc('month', tpep_pickup_datetime) AS pickup_month,
             payment_type_description(payment_type) AS payment_label, count(*) AS trips,
             sum(CAST(total_amount AS DECIMAL(28, 9))) AS total_amount,
             sum(CAST(tip_amount AS DECIMAL(28, 9))) AS tip_amount
      FROM harmonized_yellow_trips GROUP BY 1, 2)
"""


def yellow_payment_history(spark: SparkSession, root: str) -> DataFrame:
    """Trips, their share of the month, revenue and tips per month and payment
    label, across the three yellow layouts."""
    register_sql_functions(spark)
    return sql_over_view(harmonize_yellow_layouts(spark, root), "harmonized_yellow_trips", PAYMENT_HISTORY)


def _mart(spark: SparkSession, root: str, upto: str | None = None) -> DataFrame:
    """The revenue mart from the metered trips of landing files up to a month."""
    files = lambda name: read_table(spark, root, name).where(file_month("source_file") <= upto if upto else F.lit(True))
    return core.monthly_zone_revenue(core.fact_trips(
        staging.stage_green(files("green_trips")), staging.stage_yellow(files("yellow_trips")), dim_zones(spark, root)))


def mart_release_diff(spark: SparkSession, root: str, published_upto: str = "2020-11",
                      published_schema: str = "published", candidate_schema: str = "candidate") -> DataFrame:
    """What a new build of the revenue mart would change: the mart of all trips,
    built in a schema of its own, against the one published from files up to
    ``published_upto``, which stays as it is."""
    versions = [materialize(spark, _mart(spark, root, upto), "dm_monthly_zone_revenue", "table",
                            work_path(spark, schema), schema=schema)
                for schema, upto in ((published_schema, published_upto), (candidate_schema, None))]
    sums = [f"revenue_monthly_{name}" for name in core.MART_SUMS]
    return releases.changed_rows(
        *versions, ["revenue_zone", "revenue_month", "service_type"], ["total_monthly_trips", *sums],
        {"trips": "total_monthly_trips", "total_amount": "revenue_monthly_total_amount"})


def dim_bases(spark: SparkSession, root: str) -> DataFrame:
    """Dispatching bases of both for-hire feeds, written as table ``dim_bases``;
    numbers that are not well formed go to table ``dim_bases_set_aside``."""
    texts = staging.base_texts(read_table(spark, root, "fhv_trips"), read_table(spark, root, "hvfhv_trips"))
    area = work_path(spark, "dim_bases")
    texts = materialize(spark, texts, "dim_bases_texts", "table", area)  # one row per spelling and licence
    materialize(spark, staging.malformed_bases(texts), "dim_bases_set_aside", "table", area)
    return materialize(spark, staging.dim_bases(texts), "dim_bases", "table", area)


def for_hire_fare_estimates(spark: SparkSession, root: str) -> DataFrame:
    """High-volume for-hire trips with the fare that a metered trip of the same
    duration and zones would have cost; written as table ``for_hire_fare_estimates``."""
    model = fares.learn_fares(read_table(spark, root, "yellow_trips"), "tpep_pickup_datetime", "tpep_dropoff_datetime")
    trips = read_table(spark, root, "hvfhv_trips").select(
        "hvfhs_license_num", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID")
    return materialize(spark, fares.estimate_fares(trips, model, "pickup_datetime", "dropoff_datetime"),
                       "for_hire_fare_estimates", "table", work_path(spark, "for_hire_fare_estimates"))


def fare_audit(spark: SparkSession, root: str, factor: float = 3, min_trips: int = 20) -> DataFrame:
    """Metered trips that cost more than ``factor`` times the usual fare of their
    route, on routes with at least ``min_trips`` trips."""
    facts = fact_trips(spark, root)
    usual = materialize(spark, demand.usual_fares(facts), "usual_fares", "table", work_path(spark, "fare_audit"))
    return demand.fares_above_usual(facts, usual, factor, min_trips)


def shareable_trips(spark: SparkSession, root: str, wait_seconds: int = 300) -> DataFrame:
    """Per route, how many pairs of metered trips could have shared a car."""
    return demand.shared_pairs(_fact_plan(spark, root), wait_seconds)


def peak_trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and date, the most trips under way at one moment, and when."""
    trips = None
    for feed, table in FEED_TABLES.items():
        pickup, dropoff = FEED_TIMES[feed]
        part = read_table(spark, root, table).select(
            F.lit(feed).alias("feed"), F.col(pickup).alias("pickup"), F.col(dropoff).alias("dropoff"))
        trips = part if trips is None else trips.unionByName(part)
    return demand.peaks_under_way(trips)
