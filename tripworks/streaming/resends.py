"""Dropping resent messages of a stream without losing late first sends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripworks.streaming.runner import run_batches

SENT_SCHEMA = "send string, slot bigint, first_sent timestamp, last_sent timestamp, day date, batch_id bigint"


def _send_id() -> Column:
    """Equal for equal key and value bytes; a NULL equals only a NULL."""
    digest = lambda c: F.coalesce(F.sha2(F.col(c), 256), F.lit("null"))
    return F.sha2(F.concat_ws("/", digest("key"), digest("value")).cast("binary"), 256)


def drop_resends(messages: DataFrame, arrival: Sequence[str], seconds: int, area: str) -> DataFrame:
    """Runs the stream ``messages`` to its end and returns those it kept.

    Of equal messages in one micro-batch only the first by ``arrival`` can stay.
    It is dropped when an equal message of an earlier batch was sent within
    ``seconds`` of it, before or after. A message without an equal one before it
    always stays, however late it comes, as no watermark is involved.

    Sends are remembered in slots of ``seconds``, each with its first and last
    time, filed by day; a batch reads only the days that its messages reach. A
    batch that runs again overwrites its own folders, so nothing is kept twice.
    """
    spark = messages.sparkSession
    columns = [c for c in messages.columns if c not in arrival]
    slot = F.floor(F.unix_micros("timestamp") / F.lit(seconds * 1_000_000))
    span = F.expr(f"INTERVAL {seconds} SECONDS")

    def write(batch: DataFrame, batch_id: int) -> None:
        sends = batch.withColumn("send", _send_id())
        kept = sends.groupBy("send").agg(
            F.min_by(F.struct(*columns), F.struct(*arrival)).alias("m")).select("send", "m.*")
        if batch_id > 0:
            first, last = batch.agg(F.to_date(F.min("timestamp") - span), F.to_date(F.max("timestamp") + span)).first()
            sent = (spark.read.schema(SENT_SCHEMA).parquet(f"{area}/sent")
                    .where((F.col("batch_id") < batch_id) & F.col("day").between(F.lit(first), F.lit(last))))
            near = kept.select("send", "timestamp", F.explode(F.array(slot - 1, slot, slot + 1)).alias("slot"))
            resent = (near.join(sent, ["send", "slot"])
                      .where((F.col("first_sent") <= F.col("timestamp") + span) &
                             (F.col("last_sent") >= F.col("timestamp") - span)).select("send"))
            kept = kept.join(resent, "send", "left_anti")
        kept.select(*columns).write.mode("overwrite").parquet(f"{area}/kept/batch_id={batch_id}")
        (sends.groupBy("send", slot.alias("slot"))
         .agg(F.min("timestamp").alias("first_sent"), F.max("timestamp").alias("last_sent"))
         .withColumn("day", F.to_date("first_sent"))
         .write.mode("overwrite").partitionBy("day").parquet(f"{area}/sent/batch_id={batch_id}"))

    run_batches(messages, write, f"{area}/checkpoint")
    return spark.read.parquet(f"{area}/kept").select(*columns)
