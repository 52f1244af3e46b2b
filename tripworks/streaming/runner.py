"""Running streaming queries: sources, sinks and checkpoints.

A stream reads a folder of Parquet files as they land. Queries run with the
``availableNow`` trigger: they process everything present, in as many
micro-batches as the source limits allow, and stop; a later run resumes from
the checkpoint. Each logical consumer keeps its own checkpoint folder.

Sinks are fault tolerant:

* :func:`append_files` uses Spark's file sink, whose commit log makes every
  micro-batch land exactly once, including after a replay;
* :func:`upsert_log` records each micro-batch's changed aggregate rows in a
  folder named by the batch id (a replayed batch overwrites its own folder),
  and :func:`latest_rows` reads the current value of every key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripworks.sources.tables import is_folder


# Files per micro-batch: a large backlog is worked off in bounded steps.
MAX_FILES_PER_TRIGGER = 1000


def stream_table(spark: SparkSession, folder: str, table: str,
                 max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """The table ``<table>.parquet`` of ``folder`` as a stream, whether it is
    one file or a folder of part files.

    The schema is taken from the files present, so it matches what the
    writers declared.
    """
    state_settings(spark)
    pattern = f"{table}.parquet"
    path = f"{folder.rstrip('/')}/{pattern}"
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return stream_folder(spark, path, schema, max_files_per_trigger)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_folder(spark: SparkSession, folder: str, schema,
                  max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """All Parquet files of ``folder`` as a stream, under ``schema``."""
    state_settings(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LOCAL_SESSION_MERGE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def state_settings(spark: SparkSession) -> None:
    """Settings for stateful streams, applied where the session left them
    unset:

    * state lives in RocksDB (local disk, checkpointed to the shared folder),
      so aggregation and dedup state can outgrow executor memory;
    * session windows are merged inside each input partition before the
      shuffle, so a busy key sends one partial session per partition rather
      than every event.
    """
    if spark.conf.get(STATE_STORE, None) is None:
        spark.conf.set(STATE_STORE, ROCKSDB)
    if spark.conf.get(LOCAL_SESSION_MERGE, None) is None:
        spark.conf.set(LOCAL_SESSION_MERGE, "true")


def kafka_topic(spark: SparkSession, servers: str, topic: str,
                starting_offsets: str = "earliest",
                max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A broker topic as a stream with the same envelope columns the ride
    transforms read (key, value, topic, partition, offset, timestamp).

    Needs Spark's Kafka connector on the classpath. A new checkpoint reads
    from ``starting_offsets``; an existing one resumes where it stopped.
    """
    state_settings(spark)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp")


def _finish(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def append_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Appends the stream to files at ``path`` (exactly once) and runs it
    over everything available."""
    w = (df.writeStream.format(fmt).option("path", path)
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True))
    if partition_by:
        w = w.partitionBy(*partition_by)
    return _finish(w.start())


def append_table(df: DataFrame, table: str, path: str, checkpoint: str) -> StreamingQuery:
    """Appends the stream to catalog table ``table`` stored at ``path``."""
    w = (df.writeStream.format("parquet").option("path", path)
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True))
    query = w.toTable(table)
    return _finish(query)


def run_batches(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                mode: str = "append") -> StreamingQuery:
    """Runs ``handler(batch, batch_id)`` for every micro-batch."""
    w = (df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .outputMode(mode).trigger(availableNow=True))
    return _finish(w.start())


# Micro-batches between snapshots of an upsert log.
COMPACT_EVERY = 100


def _snapshots(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the committed snapshots of the upsert log at ``path``
    (only partition values are read)."""
    try:
        snaps = spark.read.parquet(f"{path}-snapshots")
    except AnalysisException:
        return []
    return sorted(r["upto"] for r in snaps.select("upto").distinct().collect())


def upsert_log(df: DataFrame, path: str, checkpoint: str, keys: Sequence[str] = (),
               compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Runs an aggregating stream in update mode, recording each batch's
    changed rows under ``path/batch_id=<n>``. A replayed batch rewrites its
    own folder, so the log never holds a batch twice.

    With ``keys``, every ``compact_every`` batches the current row of every
    key is written as a snapshot (``<path>-snapshots/upto=<n>``), so reading
    the state needs only the newest snapshot and the batches after it.
    """
    spark = df.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        if keys and compact_every and (batch_id + 1) % compact_every == 0:
            current = latest_rows(spark, path, keys)
            current.write.mode("overwrite").parquet(f"{path}-snapshots/upto={batch_id}")

    return run_batches(df, write, checkpoint, mode="update")


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Current value of every key in an upsert log: its row from the latest
    batch that changed it (a ``max_by`` per key, combined map-side), read
    from the newest snapshot and the batch folders after it."""
    log = spark.read.parquet(path)
    columns = [c for c in log.columns if c != "batch_id"]
    snaps = _snapshots(spark, path)
    if snaps:
        upto = snaps[-1]
        snap = spark.read.parquet(f"{path}-snapshots/upto={upto}").select(
            *columns, F.lit(upto).cast(log.schema["batch_id"].dataType).alias("batch_id"))
        log = snap.unionByName(log.where(F.col("batch_id") > upto))
    values = [c for c in columns if c not in keys]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("__row"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"__row.{c}").alias(c)
                           for c in columns])
