"""Staging models: raw feeds to typed, deduplicated trips, and the zone dimension."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripworks.functions.columns import (key_text, payment_type_description, replace_text,
                                         surrogate_key)
from tripworks.operators.relational import first_per_key

MONEY = "decimal(38,9)"

# Money columns of the staged metered trips, in output order.
MONEY_COLUMNS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "improvement_surcharge", "total_amount")


@dataclass(frozen=True)
class MeteredFeed:
    """How one metered feed (green or yellow) maps onto the staged columns."""

    name: str
    pickup: str
    dropoff: str
    trip_type: int | None  # None: the feed's own trip_type column


GREEN_FEED = MeteredFeed("green", "lpep_pickup_datetime", "lpep_dropoff_datetime", None)
YELLOW_FEED = MeteredFeed("yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime", 1)


def dedup_order(raw: DataFrame, feed: MeteredFeed) -> list[str]:
    """Order that picks the kept row among rows sharing (vendor, pickup):
    dropoff time, pickup and dropoff zone, payment type, then every other feed
    column in feed order."""
    head = [feed.dropoff, "PULocationID", "DOLocationID", "payment_type"]
    rest = [c for c in raw.columns
            if c not in head and c not in ("VendorID", feed.pickup, "source_file")]
    return head + rest


def first_trips(raw: DataFrame, feed: MeteredFeed) -> DataFrame:
    """The raw trips that staging keeps: those with a vendor, one per vendor and
    pickup time, the first by :func:`dedup_order`."""
    return first_per_key(raw.where(F.col("VendorID").isNotNull()),
                         ["VendorID", feed.pickup], dedup_order(raw, feed))


def stage_metered(raw: DataFrame, feed: MeteredFeed) -> DataFrame:
    """Typed, deduplicated trips of a metered feed, with a trip id and payment label.

    Rows without a vendor are dropped; among rows sharing (vendor, pickup
    time) the first by :func:`dedup_order` is kept.
    """
    kept = first_trips(raw, feed)
    pickup_type = raw.schema[feed.pickup].dataType
    trip_type = F.col("trip_type") if feed.trip_type is None else F.lit(feed.trip_type)
    money = {c: F.col(c).cast(MONEY) for c in MONEY_COLUMNS}
    return kept.select(
        surrogate_key(key_text("VendorID"), key_text(feed.pickup, pickup_type)).alias("tripid"),
        F.col("VendorID").cast("int").alias("vendorid"),
        F.col("RatecodeID").cast("int").alias("ratecodeid"),
        F.col("PULocationID").cast("int").alias("pickup_locationid"),
        F.col("DOLocationID").cast("int").alias("dropoff_locationid"),
        F.col(feed.pickup).alias("pickup_datetime"),
        F.col(feed.dropoff).alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        F.col("trip_distance").cast(MONEY).alias("trip_distance"),
        trip_type.cast("int").alias("trip_type"),
        *[money[c].alias(c) for c in MONEY_COLUMNS],
        F.col("payment_type").cast("int").alias("payment_type"),
        payment_type_description(F.col("payment_type").cast("int")).alias("payment_type_description"),
        F.col("congestion_surcharge").cast(MONEY).alias("congestion_surcharge"),
    )


def stage_green(raw: DataFrame) -> DataFrame:
    return stage_metered(raw, GREEN_FEED)


def stage_yellow(raw: DataFrame) -> DataFrame:
    return stage_metered(raw, YELLOW_FEED)


def stage_fhv(raw: DataFrame) -> DataFrame:
    """Typed for-hire trips with a trip id from base and pickup time.

    No row is filtered or deduplicated, so trip ids can repeat.
    """
    pickup_type = raw.schema["pickup_datetime"].dataType
    return raw.select(
        surrogate_key(key_text("dispatching_base_num"),
                      key_text("pickup_datetime", pickup_type)).alias("tripid"),
        F.col("dispatching_base_num"),
        F.col("PULocationID").cast("int").alias("pickup_locationid"),
        F.col("DOLocationID").cast("int").alias("dropoff_locationid"),
        F.col("SR_Flag").cast("int").alias("sr_flag"),
        F.col("pickup_datetime"),
        F.col("dropoff_datetime"),
    )


def dim_zones(seed: DataFrame) -> DataFrame:
    """Zone dimension: the seed with the ``Boro Zone`` service label renamed."""
    return seed.select(
        F.col("LocationID").cast("int").alias("locationid"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        replace_text("service_zone", "Boro Zone", "Green Zone").alias("service_zone"),
    )


def base_texts(fhv: DataFrame, hvfhv: DataFrame) -> DataFrame:
    """Rows per feed, raw base text and licence of both for-hire feeds, with the
    ``base_num`` that the text stands for: without spaces around it, in upper case;
    NULL unless that is B and five digits."""
    raw = F.col("dispatching_base_num")
    both = fhv.select(F.lit("fhv").alias("feed"), raw, F.lit(None).cast("string").alias("hvfhs_license_num")).unionByName(
        hvfhv.select(F.lit("hvfhv").alias("feed"), raw, "hvfhs_license_num"))
    number = F.upper(F.trim(raw))
    return both.groupBy("feed", "dispatching_base_num", "hvfhs_license_num").agg(F.count(F.lit(1)).alias("trips")).withColumn(
        "base_num", F.when(number.rlike(r"\AB[0-9]{5}\z"), number))


def dim_bases(texts: DataFrame) -> DataFrame:
    """One row per base number of :func:`base_texts`: trips per feed, the number of
    spellings and the licences it drives under."""
    trips = lambda feed: F.coalesce(F.sum(F.when(F.col("feed") == feed, F.col("trips"))), F.lit(0)).alias(f"{feed}_trips")
    return texts.where("base_num IS NOT NULL").groupBy("base_num").agg(
        trips("fhv"), trips("hvfhv"), F.count_distinct("dispatching_base_num").alias("spellings"),
        F.sort_array(F.collect_set("hvfhs_license_num")).alias("license_nums"))


def malformed_bases(texts: DataFrame) -> DataFrame:
    """Texts that stand for no base, NULL included, with their feed and rows."""
    return texts.where("base_num IS NULL").groupBy("feed", "dispatching_base_num").agg(F.sum("trips").alias("trips"))
