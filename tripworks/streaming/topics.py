"""Publishing messages to a topic.

A topic here is any sink Spark writes with ``DataFrameWriter``: the Kafka
format when its connector is on the classpath, or a Parquet folder. A
message's topic partition is a hash of its key, so one key's messages share
a partition, and each partition keeps the order given by ``order``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def publish(messages: DataFrame, order: Sequence[str | Column], partitions: int,
            path: str | None = None, fmt: str = "parquet",
            options: Mapping[str, str] | None = None) -> None:
    """Writes ``key``/``value`` messages, keyed and ordered, to a topic.

    With ``fmt="kafka"`` pass the broker and topic in ``options``; otherwise
    the topic is the folder ``path`` with one file group per partition.
    """
    part = F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition")
    tagged = messages.select("key", "value", part, *order)
    if fmt == "kafka":
        # One writer per topic partition keeps each key's messages in order.
        out = tagged.repartition(partitions, "partition").sortWithinPartitions(*order)
        out.select("key", "value", "partition").write.format(fmt).options(
            **(options or {})).save()
        return
    # Files: range bounds on (partition, order) split a hot key's run over
    # several tasks, each writing a contiguous, ordered piece of it.
    out = tagged.repartitionByRange("partition", *order).sortWithinPartitions("partition", *order)
    (out.select("key", "value", "partition").write.format(fmt).options(**(options or {}))
     .mode("overwrite").save(path))
