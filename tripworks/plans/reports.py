"""Revenue and route reports over raw or modelled trips.

Route reports aggregate by location id first (map-side combined, at most one
row per id pair and task), and only then attach zone names from the small,
broadcast seed and merge ids that share a name. The per-row join happens on
the aggregate, not on the trips.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripworks.functions.columns import instant, base_code, duration_seconds, file_month
from tripworks.operators.relational import checked_broadcast, rows_at_max, top_k, union_common

# Revenue report sums: output suffix -> feed column.
REPORT_SUMS = {
    "fare": "fare_amount",
    "extra": "extra",
    "mta_tax": "mta_tax",
    "tip_amount": "tip_amount",
    "tolls_amount": "tolls_amount",
    "improvement_surcharge": "improvement_surcharge",
    "total_amount": "total_amount",
    "congestion_surcharge": "congestion_surcharge",
}


def common_trip_columns(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Both metered feeds with plain pickup/dropoff names, the columns they
    share, and ``service_type`` ``green`` or ``yellow``."""
    g = green.withColumnsRenamed({"lpep_pickup_datetime": "pickup_datetime",
                                  "lpep_dropoff_datetime": "dropoff_datetime"})
    y = yellow.withColumnsRenamed({"tpep_pickup_datetime": "pickup_datetime",
                                   "tpep_dropoff_datetime": "dropoff_datetime"})
    return union_common({"green": g, "yellow": y}, "service_type")


def monthly_revenue(trips: DataFrame) -> DataFrame:
    """Monthly revenue per pickup zone id and service over raw rows."""
    return trips.groupBy(
        F.col("PULocationID").alias("revenue_zone"),
        F.date_trunc("month", "pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    ).agg(
        *[F.sum(src).alias(f"revenue_monthly_{name}") for name, src in REPORT_SUMS.items()],
        F.avg("passenger_count").alias("avg_monthly_passenger_count"),
        F.avg("trip_distance").alias("avg_monthly_trip_distance"),
    )


def hourly_zone_revenue(trips: DataFrame, pickup: str, since: datetime) -> DataFrame:
    """Revenue and trips per pickup hour and pickup zone id since ``since``."""
    return (trips.where(F.col(pickup) >= instant(since))
            .groupBy(F.date_trunc("hour", pickup).alias("hour"),
                     F.col("PULocationID").alias("zone"))
            .agg(F.sum("total_amount").alias("amount"),
                 F.count(F.lit(1)).alias("number_records")))


def service_revenue_comparison(green_hourly: DataFrame, yellow_hourly: DataFrame,
                               zones: DataFrame) -> DataFrame:
    """Both services' hourly revenue side by side, in zones of the seed.

    The two aggregates are already hash-partitioned by (hour, zone), so the
    full outer join adds no shuffle; the zone names come from the broadcast
    seed.
    """
    g = green_hourly.withColumnsRenamed({"amount": "green_amount",
                                         "number_records": "green_number_records"})
    y = yellow_hourly.withColumnsRenamed({"amount": "yellow_amount",
                                          "number_records": "yellow_number_records"})
    both = g.join(y, ["hour", "zone"], "full")
    names = checked_broadcast(zones.select(F.col("LocationID").alias("zone"),
                                           F.col("Zone").alias("zone_name")))
    return both.join(names, "zone", "inner").select(
        "hour", "zone", "zone_name", "green_amount", "green_number_records",
        "yellow_amount", "yellow_number_records")


def on_day(ts: str, day: date) -> Column:
    """``ts`` falls on the calendar ``day`` (a range, so it reaches the scan)."""
    start = datetime(day.year, day.month, day.day)
    return (F.col(ts) >= instant(start)) & (F.col(ts) < instant(start + timedelta(days=1)))


def count_on_day(trips: DataFrame, ts: str, day: date) -> DataFrame:
    return trips.where(on_day(ts, day)).agg(F.count(F.lit(1)).alias("trips"))


def largest_tip_trips(trips: DataFrame) -> DataFrame:
    return rows_at_max(trips, "tip_amount").select("tpep_pickup_datetime",
                                                   "tpep_dropoff_datetime")


def _zone_names(zones: DataFrame, role: str) -> DataFrame:
    return checked_broadcast(zones.select(F.col("LocationID").alias(f"{role}_id"),
                                          F.col("Zone").alias(f"{role}_zone")))


def route_totals(trips: DataFrame, zones: DataFrame, aggs: Mapping[str, Column],
                 merge: Mapping[str, Column]) -> DataFrame:
    """Aggregates per (pickup, dropoff) id pair, then names both ends (left
    join: unmatched ids name NULL) and merges pairs that share names.

    ``aggs`` are the per-id-pair aggregates; ``merge`` combines them per
    name pair.
    """
    per_ids = trips.groupBy(F.col("PULocationID").alias("pickup_id"),
                            F.col("DOLocationID").alias("dropoff_id")).agg(
        *[a.alias(n) for n, a in aggs.items()])
    named = (per_ids.join(_zone_names(zones, "pickup"), "pickup_id", "left")
             .join(_zone_names(zones, "dropoff"), "dropoff_id", "left"))
    return named.groupBy("pickup_zone", "dropoff_zone").agg(
        *[m.alias(n) for n, m in merge.items()])


def priciest_routes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean total per pickup and dropoff zone name pair, highest first."""
    out = route_totals(
        trips, zones,
        {"s": F.sum("total_amount"), "n": F.count("total_amount")},
        {"s": F.sum("s"), "n": F.sum("n")})
    return (out.select("pickup_zone", "dropoff_zone",
                       F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("avg_total_amount"))
            .orderBy(F.col("avg_total_amount").desc_nulls_last()))


def busiest_routes(trips: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent pickup and dropoff zone name pairs."""
    out = route_totals(trips, zones, {"frequency": F.count(F.lit(1))},
                       {"frequency": F.sum("frequency")})
    return top_k(out, [F.col("frequency").desc(), F.col("pickup_zone").asc_nulls_last(),
                       F.col("dropoff_zone").asc_nulls_last()], k)


def top_destinations(trips: DataFrame, zones: DataFrame, origin: str, day: date) -> DataFrame:
    """Dropoff zone names by trip count, for trips from the zone named
    ``origin`` picked up on ``day``; most trips first."""
    origin_ids = checked_broadcast(
        zones.where(F.col("Zone") == F.lit(origin)).select(F.col("LocationID").alias("pu")))
    picked = (trips.where(on_day("tpep_pickup_datetime", day))
              .join(origin_ids, F.col("PULocationID") == F.col("pu"), "left_semi"))
    per_id = picked.groupBy(F.col("DOLocationID").alias("dropoff_id")).agg(
        F.count(F.lit(1)).alias("trips"))
    named = per_id.join(_zone_names(zones, "dropoff"), "dropoff_id", "left")
    return (named.groupBy("dropoff_zone").agg(F.sum("trips").cast("bigint").alias("trips"))
            .orderBy(F.col("trips").desc()))


def longest_trips(trips: DataFrame, k: int = 5) -> DataFrame:
    """The k trips with the longest duration (ties by pickup, licence, base)."""
    timed = trips.where(F.col("pickup_datetime").isNotNull() &
                        F.col("dropoff_datetime").isNotNull()).withColumn(
        "duration_seconds", duration_seconds("pickup_datetime", "dropoff_datetime"))
    best = top_k(timed, [F.col("duration_seconds").desc(),
                         F.col("pickup_datetime").asc_nulls_last(),
                         F.col("hvfhs_license_num").asc_nulls_last(),
                         F.col("dispatching_base_num").asc_nulls_last()], k)
    return best.select("hvfhs_license_num", "pickup_datetime", "dropoff_datetime",
                       "duration_seconds")


def frequency(trips: DataFrame, col: str) -> DataFrame:
    """Rows per value of ``col`` (NULL a value), most first."""
    return (trips.groupBy(col).agg(F.count(F.lit(1)).alias("frequency"))
            .orderBy(F.col("frequency").desc()))


def distinct_count(trips: DataFrame, col: str, name: str) -> DataFrame:
    return trips.agg(F.count_distinct(col).alias(name))


def approx_distinct_by_month(trips: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``col`` values per load month."""
    return trips.groupBy(file_month("source_file").alias("month")).agg(
        F.approx_count_distinct(col, rsd).cast("bigint").alias("approx_bases"))


def base_code_labels(trips: DataFrame) -> DataFrame:
    bases = trips.select("dispatching_base_num").distinct()
    return bases.select("dispatching_base_num",
                        base_code("dispatching_base_num").alias("base_id"))
