"""Summaries kept per load month, so that a new month reads only its own trips.

Trips are stored partitioned by load month. Each month's summary is written
once, next to the earlier ones; questions about many months are answered from
the summaries alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripworks.operators.layout import partition_values

MONTH = "load_month"
MONEY = "decimal(28,9)"
#: Size of a distinct-count sketch: 2^14 registers keep its error well under 2 %.
SKETCH_BITS = 14


def summarized_months(spark: SparkSession, path: str) -> list[str]:
    """Load months whose summaries are stored at ``path``."""
    try:
        return partition_values(spark.read.parquet(path), MONTH)
    except AnalysisException:  # nothing is stored yet
        return []


def summarize_new_months(spark: SparkSession, trips: DataFrame, path: str,
                         summarize: Callable[[DataFrame], DataFrame], upto: str | None = None) -> list[str]:
    """Adds the summaries of the load months that ``path`` lacks, and returns them.

    ``trips`` is partitioned by ``load_month``; only new partitions are read.
    ``summarize`` turns trips into rows that keep their ``load_month``. Months
    after ``upto`` wait for a later call. Stored summaries never change.
    """
    done = set(summarized_months(spark, path))
    new = sorted(m for m in partition_values(trips, MONTH) if m not in done and (upto is None or m <= upto))
    if new:
        rows = summarize(trips.where(F.col(MONTH).isin(new)))
        rows.write.mode("append").partitionBy(MONTH).parquet(path)
    return new


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries, their month as text."""
    return spark.read.parquet(path).withColumn(MONTH, F.col(MONTH).cast("string"))


def revenue_by_pickup_month(trips: DataFrame, pickup: str, amount: str = "total_amount") -> DataFrame:
    """Trips and exact revenue per pickup and load month; NULL amounts count as 0."""
    return trips.groupBy(F.date_format(pickup, "yyyy-MM").alias("pickup_month"), MONTH).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.coalesce(F.col(amount).cast(MONEY), F.lit(0).cast(MONEY))).alias("total_amount"))


def restated(summaries: DataFrame) -> DataFrame:
    """Each pickup month's figures as they stood after every load month."""
    so_far = Window.partitionBy("pickup_month").orderBy(MONTH)
    return summaries.select(
        "pickup_month", MONTH, "trips", "total_amount", F.sum("trips").over(so_far).alias("trips_to_date"),
        F.sum("total_amount").over(so_far).cast("decimal(38,9)").alias("total_amount_to_date"))


def distinct_sketch(column: str) -> Callable[[DataFrame], DataFrame]:
    """One mergeable sketch per load month of the distinct non-NULL values."""
    return lambda trips: trips.groupBy(MONTH).agg(F.hll_sketch_agg(column, F.lit(SKETCH_BITS)).alias("sketch"))


def distinct_by_range(summaries: DataFrame, name: str) -> DataFrame:
    """Estimated distinct values over every range of load months, by merging the
    sketches of its months. One row per month goes in, one per range comes out."""
    earlier = summaries.withColumn("earlier", F.collect_list(MONTH).over(Window.orderBy(MONTH)))
    ranges = earlier.select(F.explode("earlier").alias("first_month"), F.col(MONTH).alias("last_month"), "sketch")
    # The sketches of a range: those of all months since its first.
    merged = F.hll_union_agg("sketch").over(Window.partitionBy("first_month").orderBy("last_month"))
    return ranges.select("first_month", "last_month", F.hll_sketch_estimate(merged).alias(name))
