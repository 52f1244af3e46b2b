"""Table layout: materialization, partitioned and clustered Parquet tables,
pruned reads, reclustering, retention and incremental loads.

Tables live in folders under a location the caller passes; catalog tables are
external tables over those folders. A job never overwrites a folder that its
own plan reads: rewritten partitions go to a new folder, and the catalog then
points them there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripworks.functions.columns import instant


# Rows per written file at most: a task splits its (sorted) output into
# consecutive files, so files stay ordered and bounded in size.
MAX_RECORDS_PER_FILE = 5_000_000


def parquet_settings(spark: SparkSession) -> None:
    """Write timestamps as microsecond INT64, whose statistics readers can
    use to skip row groups (INT96 has none)."""
    if spark.conf.get("spark.sql.parquet.outputTimestampType", None) != "TIMESTAMP_MICROS":
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


# Partition folders that a task keeps open at once where it need not sort its rows.
OPEN_FOLDERS = 32


@contextmanager
def unsorted_partition_writes(spark: SparkSession) -> Iterator[None]:
    """For partitioned writes whose tasks see few partition values each: they
    write rows as they come, where Spark would hold and sort a task's rows by
    folder first. It still sorts what goes beyond ``OPEN_FOLDERS`` folders."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(OPEN_FOLDERS))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def _path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}"


def materialize(spark: SparkSession, df: DataFrame, name: str, kind: str = "view",
                location: str | None = None, schema: str | None = None,
                fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Stores a model as a temporary ``view`` or as a ``table`` under
    ``location`` (an external catalog table), and returns it as stored.

    ``schema`` puts the table in that catalog database (created if missing),
    such as a development or production schema; ``fmt`` and ``options``
    choose the writer (a warehouse connector, for example). ``ephemeral``
    returns the DataFrame unchanged.
    """
    if kind == "ephemeral":
        return df
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind == "table":
        if location is None:
            raise ValueError("a table needs a location")
        parquet_settings(spark)
        qualified = name
        if schema:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
            qualified = f"{schema}.{name}"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        (df.write.format(fmt).options(**(options or {})).mode("overwrite")
         .option("path", _path(location, name)).saveAsTable(qualified))
        return spark.table(qualified)
    raise ValueError(f"unknown materialization {kind!r}")


def drop_definition(spark: SparkSession, name: str) -> None:
    """Forgets the catalog table or view of that name, if there is one. The files
    of external tables stay."""
    if spark.catalog.tableExists(name):
        kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {name}")


def external_table(spark: SparkSession, name: str, *locations: str, fmt: str = "parquet",
                   schema: T.StructType | None = None) -> DataFrame:
    """Names files in place as a table, replacing an earlier definition.

    A location is a file, a folder or a path pattern. Several locations, also in
    different stores, become one view over all of them, matched by column name.
    No data is copied: dropping or redefining the name leaves the files.
    ``schema`` is needed when the one location holds no files yet.
    """
    drop_definition(spark, name)
    if len(locations) == 1:
        spark.catalog.createTable(name, path=locations[0], source=fmt, schema=schema)
    else:
        columns = ", ".join(f"`{c}`" for c in spark.read.format(fmt).load(locations[0]).columns)
        parts = " UNION ALL ".join(f"SELECT {columns} FROM {fmt}.`{place}`" for place in locations)
        spark.sql(f"CREATE VIEW {name} AS {parts}")
    return spark.table(name)


def _range_layout(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Range-partitions rows by ``keys`` and sorts each task's rows by them.

    Range bounds come from a sample, so a hot partition value is split over
    several tasks instead of landing in one.
    """
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_partitioned(spark: SparkSession, df: DataFrame, path: str, part_col: str,
                      part_value: Column, cluster_by: Sequence[str] = (),
                      tie_breaker: Sequence[str] = (), mode: str = "overwrite",
                      table: str | None = None) -> None:
    """Writes ``df`` partitioned by ``part_col`` (computed as ``part_value``).

    With ``table``, the folder is registered as that external catalog table
    and the catalog tracks its partitions: a filtered read then lists only
    the matching partition folders instead of discovering all of them.

    With ``cluster_by``, rows are ordered by those columns (NULLs last)
    inside every file, so filters on them skip row groups by statistics.
    ``tie_breaker`` columns extend the range key so that a partition too big
    for one task is split over several, each writing its own sorted file.
    """
    parquet_settings(spark)
    out = df.withColumn(part_col, part_value)
    keys = [F.col(part_col).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in cluster_by] \
        + [F.col(c).asc_nulls_last() for c in tie_breaker]
    out = _range_layout(out, keys)
    writer = (out.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
              .partitionBy(part_col))
    if table is None:
        writer.parquet(path)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        writer.format("parquet").option("path", path).saveAsTable(table)


def with_column_schema(schema: T.StructType, name: str, dtype: T.DataType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(name, dtype, True)])


def scan_date_range(table: DataFrame, part_col: str, lo: date, hi: date) -> DataFrame:
    """Rows whose partition date lies in [lo, hi]; only those partitions are read."""
    return table.where(F.col(part_col).between(F.lit(lo), F.lit(hi)))


def partition_row_counts(table: DataFrame, part_col: str) -> DataFrame:
    """Rows per partition value. Only partition values and row counts are read."""
    return table.groupBy(part_col).agg(F.count(F.lit(1)).alias("total_rows"))


GRAIN_FORMATS = {"hour": "yyyyMMddHH", "day": "yyyyMMdd", "month": "yyyyMM", "year": "yyyy"}


def time_grain_id(ts: str | Column, grain: str) -> Column:
    """Partition id of a timestamp at a time grain (hour, day, month, year)."""
    if grain not in GRAIN_FORMATS:
        raise ValueError(f"grain must be one of {sorted(GRAIN_FORMATS)}")
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, GRAIN_FORMATS[grain])


def range_start(c: str | Column, start: int, end: int, width: int) -> Column:
    """Lowest id of the range that holds the id: ranges of ``width`` ids from
    ``start`` on. NULL for NULL ids and those outside [start, end)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when((col >= start) & (col < end), col - F.pmod(col - start, F.lit(width))).cast("int")


def scan_ids(table: DataFrame, column: str, part_col: str, ids: Sequence[int],
             start: int, end: int, width: int) -> DataFrame:
    """Rows with one of the ``ids`` in ``column``, read only from the
    :func:`range_start` partitions that can hold them."""
    inside = {i - (i - start) % width for i in ids if start <= i < end}
    part = F.col(part_col).isin(sorted(inside))
    if any(not start <= i < end for i in ids):
        part = part | F.col(part_col).isNull()
    return table.where(part & F.col(column).isin(list(ids)))


def file_order_report(table: DataFrame, part_col: str, key: str) -> DataFrame:
    """Per partition: whether its files are ordered by ``key``.

    A partition needs reclustering when one of its files is not internally
    ordered (NULLs last) or when two of its files overlap in key range. Only
    the key column and file metadata are read.
    """
    big = F.lit(2 ** 62).cast("bigint")
    k = F.coalesce(F.col(key).cast("bigint"), big)
    row = F.col("_metadata.row_index")
    # Per file and key only the first and last position: a file is ordered when
    # every key starts after the next smaller key has ended.
    spans = (table.select(part_col, F.col("_metadata.file_path").alias("file"), row.alias("row"), k.alias("k"))
             .groupBy(part_col, "file", "k").agg(F.min("row").alias("first"), F.max("row").alias("last")))
    before = F.lag("last").over(Window.partitionBy(part_col, "file").orderBy("k"))
    per_file = (spans.withColumn("before", before).groupBy(part_col, "file")
                .agg(F.min("k").alias("lo"), F.max("k").alias("hi"),
                     F.count_if(F.col("first") < F.col("before")).alias("descents")))
    wf = Window.partitionBy(part_col).orderBy("lo", "hi", "file").rowsBetween(
        Window.unboundedPreceding, -1)
    per_file = per_file.withColumn("prev_hi", F.max("hi").over(wf))
    return per_file.groupBy(part_col).agg(
        (F.sum("descents") > 0).alias("unordered_file"),
        F.max(F.col("prev_hi") > F.col("lo")).alias("overlapping_files"),
        F.count(F.lit(1)).alias("files"))


def _partition_spec(part_col: str, value: object) -> str:
    return f"PARTITION ({part_col} = {'NULL' if value is None else repr(str(value))})"


def move_partitions(spark: SparkSession, table: str, rows: DataFrame, part_col: str, path: str,
                    order: Sequence[str] = ()) -> None:
    """Replaces the partitions of catalog table ``table`` that ``rows`` holds.

    The rows are written once, under the new folder ``path``, ordered by ``order``
    (NULLs last). Then each partition is pointed at its new files: a reader sees
    all its old rows or all its new ones. The old files stay where they are.
    """
    parquet_settings(spark)
    keys = [F.col(c).asc_nulls_last() for c in (part_col, *order)]
    (_range_layout(rows.select(*spark.table(table).columns), keys).write
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(part_col).parquet(path))
    for value in partition_values(spark.read.parquet(path), part_col):
        folder = f"{part_col}={NULL_PARTITION if value is None else value}"
        spark.sql(f"ALTER TABLE {table} {_partition_spec(part_col, value)} SET LOCATION '{path}/{folder}'")
    spark.catalog.refreshTable(table)


# Folder name that Spark gives the partition of NULL values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_values(table: DataFrame, part_col: str) -> list:
    """The partition values of a table: one per partition, as the catalog holds them."""
    return [r[0] for r in table.select(part_col).distinct().collect()]


def recluster(spark: SparkSession, table: str, part_col: str, key: str, path: str,
              tie_breaker: Sequence[str] = ()) -> int:
    """Restores ``key`` order inside the partitions that lost it.

    Finds the partitions of catalog table ``table`` with an unordered file or
    overlapping files and moves just those, sorted, to ``path``; other partitions
    keep their files. Returns the number of partitions rewritten.
    """
    stored = spark.table(table)
    bad = file_order_report(stored, part_col, key).where("unordered_file OR overlapping_files")
    values = [r[0] for r in bad.select(part_col).collect()]
    if values:
        move_partitions(spark, table, stored.where(_in_partitions(part_col, values)), part_col, path,
                        [key, *tie_breaker])
    return len(values)


def _in_partitions(part_col: str, values: Sequence[object]) -> Column:
    """Filter on listed partition values, NULL included; only those are read."""
    known = F.col(part_col).isin([v for v in values if v is not None])
    return (known | F.col(part_col).isNull()) if None in values else known


def purge_older_than(spark: SparkSession, table: str, part_col: str, ts: str, cutoff: datetime, path: str) -> None:
    """Removes rows with ``ts`` before ``cutoff``, or without one, from catalog
    table ``table``, which is partitioned by the date of ``ts``.

    Partitions of earlier dates are dropped from the table. Only the day of the
    cutoff is rewritten, to ``path``, when the cutoff falls inside it.
    """
    day, stored = cutoff.date(), spark.table(table)
    expired = [v for v in partition_values(stored, part_col) if v is None or v < day]
    boundary = stored.where(F.col(part_col) == F.lit(day))
    if boundary.where(F.col(ts) < instant(cutoff)).count():
        kept = boundary.where(F.col(ts) >= instant(cutoff))
        if kept.count():
            move_partitions(spark, table, kept, part_col, path)
        else:
            expired.append(day)
    if expired:
        spark.sql(f"ALTER TABLE {table} DROP {', '.join(_partition_spec(part_col, v) for v in expired)}")


def incremental_append(spark: SparkSession, batch: DataFrame, path: str, key: str, part_col: str,
                       staging: str) -> int:
    """Appends the batch rows whose ``key`` is not yet in the table at ``path``.

    Existing files are never rewritten, and loading the same batch again adds
    nothing. The table is partitioned by ``part_col``, which follows from the
    key, so only partitions that the (stored) batch has too are compared. New
    rows go through ``staging``, so the append never races the read of the same
    table. Returns rows appended.
    """
    values = partition_values(batch, part_col)
    existing = spark.read.parquet(path).where(_in_partitions(part_col, values)).select(key)
    parquet_settings(spark)
    batch.join(existing, key, "left_anti").write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    n = staged.count()
    if n:
        staged.write.mode("append").partitionBy(part_col).parquet(path)
    return n
