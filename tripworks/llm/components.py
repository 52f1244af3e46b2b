"""Tables kept in the shared folder, and connected components over them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.session import work_path


def stored(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """The table written to the shared folder and read again, so that lost
    executors never mean computing it anew."""
    path = work_path(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Sends Python at most so many rows at once, for jobs that run meanwhile:
    whole texts take much memory on both sides."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def _contracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of one partition as stars around the smallest node of each group."""
    above: dict = {}

    def root(x):
        while above.setdefault(x, x) != x:
            above[x] = x = above[above[x]]
        return x

    for batch in batches:
        for a, b in zip(batch["a"], batch["b"]):
            a, b = root(a), root(b)
            if a != b:
                above[max(a, b)] = min(a, b)
    pairs = [(x, root(x)) for x in above]
    yield pd.DataFrame([p for p in pairs if p[0] != p[1]], columns=["a", "b"], dtype=object)


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(`node`, `root`) for each linked node that is not the smallest of its
    component; `links` has the node columns `a` and `b`.

    Each partition first contracts its links. Then every node hands its
    neighbours its smallest one until only stars are left, which takes a
    number of rounds that grows with the logarithm of the longest path.
    """
    schema = f"a {links.schema['a'].dataType.simpleString()}, b {links.schema['a'].dataType.simpleString()}"
    edges = stored(spark, links.select("a", "b").mapInPandas(_contracted, schema), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(
            "a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))
        )).alias("edge")).select("edge.*").where("a > b").distinct()
        edges = stored(spark, smaller, "links")
