"""Reading the stored tables of a data folder.

A data folder holds one Parquet file or folder per table, named
``<table>.parquet``. Reads are lazy: Catalyst prunes the columns a job uses
and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.session import use_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table of the data folder ``root``."""
    use_utc(spark)
    return spark.read.parquet(table_path(root, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whichever file system it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.getFileStatus(place).isDirectory()


def table_version(spark: SparkSession, root: str, name: str) -> str:
    """A short name for the files a table has now. It changes with their
    places, sizes and write times; no file is opened."""
    files = spark.read.format("binaryFile").load(table_path(root, name))
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return f"{int(files.agg(F.sum(mark)).first()[0] or 0) % 2**64:016x}"
