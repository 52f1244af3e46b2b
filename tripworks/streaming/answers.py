"""Joining each event with the later events that answer it, over an unordered
stream: clicks with purchases, requests with replies.

Both kinds are kept in slots of the time an answer may take, filed by day. Every
micro-batch joins its own events with those of the slots they can reach, so no
pair depends on the order in which events arrive or how they are split into
files, and a batch reads only the days that it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.streaming.runner import run_batches

SIDES_SCHEMA = "id bigint, user bigint, ts timestamp, asks boolean, day date, batch_id bigint"
PAIRS_SCHEMA = "asked_id bigint, answer_id bigint, user bigint, asked_ts timestamp, answer_ts timestamp"


def _slot(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def _asked(events: DataFrame, seconds: int) -> DataFrame:
    return events.where("asks").select(F.col("id").alias("asked_id"), "user", F.col("ts").alias("asked_ts"),
                                       _slot(F.col("ts"), seconds).alias("slot"))


def _answers(events: DataFrame, seconds: int) -> DataFrame:
    """Answers with each slot in which they can find their question."""
    slot = _slot(F.col("ts"), seconds)
    return events.where("NOT asks").select(F.col("id").alias("answer_id"), "user", F.col("ts").alias("answer_ts"),
                                           F.explode(F.array(slot - 1, slot)).alias("slot"))


def _answered(seconds: int) -> Column:
    return F.col("answer_ts").between(F.col("asked_ts"), F.col("asked_ts") + F.make_dt_interval(secs=F.lit(seconds)))


def pair_answers(events: DataFrame, seconds: int, area: str) -> DataFrame:
    """Runs the stream ``events`` to its end and returns every pair of an event and
    an answer by the same user at most ``seconds`` later.

    ``events`` has ``id``, ``user``, ``ts`` and ``asks``: true for events to be
    answered, false for answers, NULL for others, which only show how far the
    stream has come. Events without a user or time pair with nothing. A batch that
    runs again overwrites its own folders, so no pair is kept twice.
    """
    spark = events.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        own = f"{area}/sides/batch_id={batch_id}"
        (batch.withColumn("day", F.to_date("ts")).repartitionByRange("day", "ts")
         .write.mode("overwrite").partitionBy("day").parquet(own))
        stored = spark.read.schema(SIDES_SCHEMA).parquet(f"{area}/sides").where("user IS NOT NULL AND asks IS NOT NULL")
        new = stored.where(F.col("batch_id") == batch_id)
        first, last = new.agg(F.date_sub(F.min("day"), seconds // 86400 + 1), F.date_add(F.max("day"), seconds // 86400 + 1)).first()
        old = stored.where((F.col("batch_id") < batch_id) & F.col("day").between(F.lit(first), F.lit(last)))
        pairs = _asked(new, seconds).join(_answers(new.union(old), seconds), ["user", "slot"]).union(
            _asked(old, seconds).join(_answers(new, seconds), ["user", "slot"]))
        pairs.where(_answered(seconds)).select(*(c.split()[0] for c in PAIRS_SCHEMA.split(", "))).write.mode(
            "overwrite").parquet(f"{area}/pairs/batch_id={batch_id}")

    # So that a stream without events has tables to read too.
    spark.createDataFrame([], SIDES_SCHEMA).drop("batch_id").write.partitionBy("day").parquet(f"{area}/sides/batch_id=-1")
    spark.createDataFrame([], PAIRS_SCHEMA).write.parquet(f"{area}/pairs/batch_id=-1")
    run_batches(events, write, f"{area}/checkpoint")
    return spark.read.schema(PAIRS_SCHEMA).parquet(f"{area}/pairs")


def unanswered(spark: SparkSession, area: str, seconds: int) -> DataFrame:
    """Events of a finished :func:`pair_answers` stream that nobody answered,
    though their ``seconds`` are over: they ended before its newest event."""
    sides = spark.read.schema(SIDES_SCHEMA).parquet(f"{area}/sides")
    newest = sides.agg(F.max("ts")).first()[0]
    over = sides.where(F.col("asks") & (F.col("ts") < F.lit(newest).cast("timestamp") - F.make_dt_interval(secs=F.lit(seconds))))
    asked = _asked(over.where("user IS NOT NULL"), seconds)
    answers = _answers(sides.where("user IS NOT NULL"), seconds).withColumnsRenamed({"user": "by", "slot": "near"})
    left = asked.join(answers, (F.col("user") == F.col("by")) & (F.col("slot") == F.col("near")) & _answered(seconds), "left_anti")
    # Without a user there is no answer; in the join, all of these would meet in one task.
    return left.union(_asked(over.where("user IS NULL"), seconds)).select("asked_id", "user", "asked_ts")
