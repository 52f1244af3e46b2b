"""Loading monthly landing files into the lake.

:func:`monthly_backfill` loads any range of months in one Spark job: every
file is read under its feed's declared schema, tagged with the load month
from its file name, and written partitioned by that month with dynamic
partition overwrite, so loading a month replaces that month only and a rerun
leaves the same table.

:func:`route_by_feed` regroups a mixed landing folder into one Parquet
folder per feed, keeping each row's file name and leaving the sources as
they are.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripworks.functions.columns import file_month
from tripworks.operators.layout import parquet_settings, unsorted_partition_writes
from tripworks.schemas import FEEDS
from tripworks.sources.csv_feeds import csv_scan_typed, list_files

_NAME = re.compile(r"(?:^|/)(yellow|green|fhv|fhvhv)_tripdata_(\d{4}-\d{2})\.[^/]+$")


def feed_of(path: str) -> str | None:
    """The feed named by a landing file (the prefix before ``_tripdata_``)."""
    m = _NAME.search(path)
    return m.group(1) if m else None


def month_of(path: str) -> str | None:
    m = _NAME.search(path)
    return m.group(2) if m else None


def monthly_backfill(spark: SparkSession, landing: str, feed: str, lake: str,
                     first: str | None = None, last: str | None = None) -> DataFrame:
    """Loads the feed's landing files for months ``first``..``last``
    (``YYYY-MM``, inclusive; default all) into the lake table at ``lake``.

    Files are read under the declared schema; a file with another extension
    or a header that does not match is refused. Rows keep their file's
    month as ``load_month``, whatever their pickup time.
    """
    files = [f for f in list_files(spark, f"{landing.rstrip('/')}/{feed}_tripdata_*")
             if feed_of(f) == feed]
    chosen = [f for f in files
              if (first is None or month_of(f) >= first) and (last is None or month_of(f) <= last)]
    if not chosen:
        raise ValueError(f"no {feed} landing files in {landing} for {first}..{last}")
    rows = csv_scan_typed(spark, chosen, FEEDS[feed]).withColumn(
        "load_month", file_month(F.col("_metadata.file_name")))
    parquet_settings(spark)
    # A file holds one month, so each task writes the rows it reads straight to
    # their month's folder; a big file is read, and written, by several tasks.
    written = Observation()
    with unsorted_partition_writes(spark):
        (rows.observe(written, F.collect_set("load_month").alias("months"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_month").parquet(lake))
    # A file without rows replaces its month with nothing.
    for month in sorted({month_of(f) for f in chosen} - set(written.get["months"])):
        (rows.where("false").drop("load_month").write.mode("overwrite")
         .parquet(f"{lake.rstrip('/')}/load_month={month}"))
    return spark.read.parquet(lake)


def route_by_feed(spark: SparkSession, landing: str, dst: str,
                  feeds: Sequence[str] = tuple(FEEDS)) -> DataFrame:
    """Regroups a mixed landing folder into ``dst/<feed>``, one Parquet folder
    per feed with ``source_file`` on every row. Returns one row per landing
    file: feed, source_file and its row count."""
    files = list_files(spark, f"{landing.rstrip('/')}/*")
    counts = []
    for feed in feeds:
        mine = [f for f in files if feed_of(f) == feed]
        if not mine:
            continue
        rows = csv_scan_typed(spark, mine, FEEDS[feed]).withColumn(
            "source_file", F.col("_metadata.file_name"))
        parquet_settings(spark)
        rows.write.mode("overwrite").parquet(f"{dst.rstrip('/')}/{feed}")
        written = spark.read.parquet(f"{dst.rstrip('/')}/{feed}")
        counts.append(written.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(feed).alias("feed"), "source_file", "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
