"""Packs tokenised documents into sequences of a fixed length, best fit first.

Documents and gaps are kept in order of size. In each round the longest
documents left meet the smallest gaps that hold them; where many of one length
want the same gaps, their ranks decide who gets which, and the gaps shrink
accordingly. Documents of one length are interchangeable, and so are gaps of
one size, so a round settles all of them at once: sweeps run over at most
`capacity` lengths, however many documents there are, and Spark matches the
documents to their places by length and rank.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripworks.llm.byte_pairs import read_ranks
from tripworks.llm.chunks import PATTERN, CachedEncoder
from tripworks.session import work_path
from tripworks.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
CAPACITY, END_ID = 2048, 0
#: Groups into which the documents of one length are dealt to find their ranks.
DEALT = 256


def _encoder(path: str) -> CachedEncoder:
    library = tiktoken.Encoding(
        "byte_pairs", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    return CachedEncoder(lambda text: array("I", library.encode_ordinary(text)).tobytes(), limit=200_000)


def token_ids(text: Column, path: str) -> Column:
    """Ids of each whole text and the end id, as little-endian 32-bit integers."""
    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # Made for each task, so that no worker holds its memory afterwards.
        encode, end = _encoder(path), END_ID.to_bytes(4, "little")
        for texts in batches:
            yield pd.Series([encode(t) + end for t in texts], dtype=object)

    return ids(text)


def cut_pieces(documents: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of `ids`: `piece`, `start`, `length` and the piece's
    own `ids`. Only documents over `capacity` are cut; all their pieces but
    the first are full."""
    size = F.octet_length("ids") / 4
    first = (size.cast("long") - 1) % capacity + 1
    cut = documents.withColumn("first", first).withColumn("piece", F.explode(
        F.sequence(F.lit(0), ((size.cast("long") - F.col("first")) / capacity).cast("int"))))
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("first") + (F.col("piece") - 1) * capacity)
    length = F.when(F.col("piece") == 0, F.col("first")).otherwise(capacity)
    placed = cut.withColumns({"start": start.cast("long"), "length": length.cast("long")})
    return placed.withColumn("ids", F.substring(
        "ids", (4 * F.col("start") + 1).cast("int"), (4 * F.col("length")).cast("int"))).drop("first")


def plan_places(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Places for `counts[length]` pieces of each length, as runs
    (length, first rank, pieces, first sequence, pieces per sequence, offset):
    the run's pieces fill its sequences in order of rank."""
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, sequences), by gap
    runs, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, (length, -1, -1))
            if at < len(gaps):
                gap, sequence, n = gaps.pop(at)
            else:
                gap, sequence, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            each = gap // length
            full, rest = divmod(min(left, n * each), each)
            runs.append((length, rank, full * each + rest, sequence, each, capacity - gap))
            rank, left = rank + full * each + rest, left - full * each - rest
            for size, first, many in ((gap - each * length, sequence, full),
                                      (gap - rest * length, sequence + full, int(rest > 0)),
                                      (gap, sequence + full + (rest > 0), n - full - (rest > 0))):
                if size and many:
                    insort(gaps, (size, first, many))
    return runs


def pack_pieces(spark: SparkSession, pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds `sequence_id` and `offset` to pieces with a `length` of 1 to
    `capacity`. Sequences have no gaps before their end."""
    # Written once: ranks must come from the same rows as the counts.
    path = work_path(spark, "packing")
    dealt = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(DEALT)).cast("int")
    columns = pieces.columns
    pieces.withColumns({"dealt": dealt, "row": F.monotonically_increasing_id()}).write.parquet(path)
    written = spark.read.parquet(path)
    pieces = written.drop("ids")
    groups = pieces.groupBy("length", "dealt").agg(F.count("*").alias("rows"))
    # At most capacity x DEALT rows from here to the plan.
    before = Window.partitionBy("length").orderBy("dealt").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("length", "dealt", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = spark.createDataFrame(
        plan_places(counts, capacity),
        "length long, from_rank long, pieces long, from_sequence long, each long, from_offset long")
    within = Window.partitionBy("length", "dealt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(within)).join(groups, ["length", "dealt"]).withColumn(
        "rank", F.col("rank") - 1 + F.col("before"))
    step = F.col("rank") - F.col("from_rank")
    placed = ranked.join(runs, "length").where(step.between(0, F.col("pieces") - 1)).select(
        *(pieces[c] for c in pieces.columns if c != "dealt"),
        (F.col("from_sequence") + F.floor(step / F.col("each"))).alias("sequence_id"),
        (F.col("from_offset") + step % F.col("each") * pieces["length"]).alias("offset"))
    if "ids" in columns:  # most of the data: they travel only once
        placed = written.join(placed.select("row", "sequence_id", "offset"), "row")
    return placed.select(*columns, "sequence_id", "offset")


def packed_documents(spark: SparkSession, documents: DataFrame, folder: str | None = None,
                     keep_ids: bool = True) -> DataFrame:
    """Every document's pieces with their place in a sequence and, if wanted,
    their `ids`. A null text counts as empty: a lone end id. `folder` holds
    the rank file (default: TOKENIZER_DIR)."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    pieces = cut_pieces(documents.select("doc_id", token_ids(F.col("text"), path).alias("ids"))).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), *["ids"] * keep_ids)
    return pack_pieces(spark, pieces)


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return packed_documents(spark, read_table(spark, root, "documents"), keep_ids=False)
