"""Relational database tables through Spark's JDBC source and sink.

:func:`jdbc_load` replaces a table and appends the rows in batches of a
fixed size; :func:`jdbc_scan` reads a table back in parallel ranges of a
numeric column. The database, its URL and its driver come from the caller.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_load(df: DataFrame, url: str, table: str, batch_rows: int = 100_000,
              writers: int = 8, properties: Mapping[str, str] | None = None) -> None:
    """Replaces ``table`` with ``df``: the table is recreated, then each of
    ``writers`` tasks inserts its rows in batches of ``batch_rows``."""
    (df.repartition(writers).write.mode("overwrite")
     .option("batchsize", batch_rows)
     .option("truncate", False)
     .jdbc(url, table, properties=dict(properties or {})))


def jdbc_scan(spark: SparkSession, url: str, table: str, split_column: str,
              partitions: int = 8, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Reads ``table`` in ``partitions`` parallel ranges of ``split_column``.

    The range bounds come from one ``min``/``max`` query pushed to the
    database; rows outside them still land in the first or last range.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) b",
        properties=props).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=split_column, lowerBound=int(lo),
                           upperBound=int(hi) + 1, numPartitions=partitions, properties=props)


def trips_per_day(trips: DataFrame, pickup: str = "tpep_pickup_datetime") -> DataFrame:
    """Trips per pickup calendar date."""
    return trips.groupBy(F.to_date(pickup).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"))
