"""Fills training windows exactly with mixes of document lengths.

Only the number of documents of each length matters for the plan. Every mix of
up to three lengths that fills a window is listed, and non-negative least
squares finds how often to use each one so that together they use up the counts.
The rounded numbers are taken as far as documents last; greedy mixes of more
parts fill further windows. What then remains is laid end to end and cut at the
windows' edges. The last tokens go to windows whose sizes are powers of two, so
no window needs padding. Spark then finds each document its place by its length
and its rank among documents of that length.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripworks.llm.chunks import Remembered
from tripworks.llm.components import small_batches, stored
from tripworks.llm.packing import cut_pieces
from tripworks.operators.relational import checked_broadcast
from tripworks.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY, END_ID = 2048, 1
#: Steps towards the least squares.
STEPS = 100
#: About this many documents of one length are ranked together.
RANKED = 100_000


#: Text of these characters is split as below after lower-casing. All other words
#: are left to the whole tokenizer, which also normalises.
PLAIN = re.compile("[\t-\r -~À-ÿ]*")
PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\t-\r a-zß-öø-ÿ0-9]+")
#: Byte-level vocabularies write bytes that are no visible character of Latin-1 as
#: the characters from U+0100 on.
HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 255 and b != 173)]
VISIBLE = {b: 256 + i for i, b in enumerate(HIDDEN)}


class WordEncoder:
    """Encodes text word by word. The tokenizer drops white space and never joins
    what it separates, so words and their parts are encoded once and remembered."""

    def __init__(self, path: str, limit: int = 250_000) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names are ordinary text here
        self.words, self.parts = Remembered(self._word, limit), Remembered(self._part, limit)
        self.model = self.tokenizer.model

    def _part(self, part: str) -> bytes:
        written = part.encode().decode("latin-1").translate(VISIBLE)
        return array("I", [token.id for token in self.model.tokenize(written)]).tobytes()

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, PARTS.findall(text.lower())))

    def _word(self, word: str) -> bytes:
        if PLAIN.fullmatch(word):
            return self._plain(word)
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def __call__(self, text: str | None) -> bytes:
        if not text or PLAIN.fullmatch(text):
            return self._plain(text or "")
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def word_encoder(path: str) -> WordEncoder:
    """One for all tasks of a worker: making them anew would scatter its memory."""
    return WordEncoder(path)


def word_ids(text: Column, path: str, end_id: int = END_ID) -> Column:
    """Ids of each whole text and the end id, as little-endian 32-bit integers."""
    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode, end = word_encoder(path), end_id.to_bytes(4, "little")
        for texts in batches:
            yield pd.Series([encode(t) + end for t in texts], dtype=object)

    return ids(text)


def window_mixes(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of three `lengths`, in falling order, that add up to `capacity`; 0
    stands for a part that is not there."""
    has = np.zeros(capacity + 1, bool)
    has[lengths] = has[0] = True
    first, second = np.meshgrid(np.flatnonzero(has), np.flatnonzero(has), indexing="ij")
    third = capacity - first - second
    fits = (first >= second) & (second >= third) & (third >= 0)
    first, second, third = first[fits], second[fits], third[fits]
    return np.column_stack([first, second, third])[has[third]]


def repeat_counts(mixes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to use each mix, by non-negative least squares against the
    `counts` of each length. Each step multiplies by the ratio of the two sides of
    the normal equations, which never raises the error or makes a number negative."""
    parts = np.ascontiguousarray(mixes.T)
    wanted = counts.astype(float)
    wanted[0] = 0
    across = lambda by_length: sum(by_length[part] for part in parts)
    aim = across(wanted)
    used = aim / max(1, len(mixes))
    for _ in range(STEPS):
        reached = sum(np.bincount(part, used, len(wanted)) for part in parts)
        reached[0] = 0
        used *= aim / np.maximum(across(reached), 1e-9)
    return used


def whole_numbers(used: np.ndarray) -> np.ndarray:
    """Rounded so that running totals stay right, however small the numbers."""
    return np.diff(np.floor(np.cumsum(used) + 0.5), prepend=0).astype(np.int64)


class Plan(NamedTuple):
    """Runs of documents of one length: from which rank on, at which position the
    first one lies and how far apart they are. Window n starts at position n times
    the capacity; `tail` holds the starts of the smaller windows at the end."""

    length: np.ndarray
    rank: np.ndarray
    at: np.ndarray
    apart: np.ndarray
    tail: list[int]


def plan_windows(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Places for `counts[length]` pieces of each length up to `capacity`."""
    left = np.zeros(capacity + 1, np.int64)
    left[list(counts)] = list(counts.values())
    taken, runs, windows = np.zeros_like(left), [], 0

    def use(parts: list[int], times: int) -> None:
        nonlocal windows
        offset = 0
        for length in parts:
            runs.append((length, taken[length], windows * capacity + offset, capacity))
            taken[length] += times
            left[length] -= times
            offset += length
        windows += times

    def possible(parts: list[int]) -> int:
        return min(int(left[length]) // n for length, n in Counter(parts).items())

    mixes = window_mixes(np.flatnonzero(left), capacity)
    wanted = whole_numbers(repeat_counts(mixes, left))
    for i in sorted(np.flatnonzero(wanted), key=lambda i: -wanted[i]):
        parts = [int(p) for p in mixes[i] if p]
        times = min(int(wanted[i]), possible(parts))
        if times:
            use(parts, times)

    rest = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            parts, gap, free = [longest], capacity - longest, left.copy()
            free[longest] -= 1
            while gap and free[:gap + 1].any():
                length = int(np.flatnonzero(free[:gap + 1])[-1])
                n = min(gap // length, int(free[length]))
                parts += [length] * n
                free[length] -= n
                gap -= n * length
            if gap:
                rest.append((longest, int(left[longest])))
                left[longest] = 0
            else:
                use(parts, possible(parts))

    at = windows * capacity
    for length, n in rest:
        runs.append((length, taken[length], at, length))
        at += length * n
    tail, end = [], at
    at -= at % capacity
    while at < end:
        tail.append(at)
        at += 1 << ((end - at).bit_length() - 1)
    runs.sort()
    return Plan(*np.array(runs, np.int64).reshape(-1, 4).T, tail)


def _ranked(spark: SparkSession, pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Adds `rank`, from 0 on among the pieces of one length. `row` tells pieces apart."""
    parts = spark.createDataFrame([(n, -(-c // RANKED)) for n, c in counts.items()], "length long, parts int")
    dealt = pieces.join(F.broadcast(parts), "length").withColumn(  # at most one row per length
        "part", F.pmod(F.xxhash64("row"), F.col("parts")).cast("int")).drop("parts")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    groups = dealt.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("row"))
    return dealt.withColumn("rank", within - 1).join(groups, ["length", "part"]).withColumn(
        "rank", F.col("rank") + F.col("before")).drop("part", "before")


def _placed(ranked: DataFrame, plan: Plan, capacity: int) -> DataFrame:
    """Pieces by their place: `sequence_id`, `offset`, their own `length` and how
    many ids of the piece lie before (`skipped`)."""
    def find(length: pd.Series, rank: pd.Series) -> pd.Series:
        # Runs are in order of length and rank.
        run = np.searchsorted(plan.length * 2**48 + plan.rank, length * 2**48 + rank, "right") - 1
        return pd.Series(plan.at[run] + (rank.to_numpy() - plan.rank[run]) * plan.apart[run])

    tail = F.array(*map(F.lit, plan.tail)).cast("array<long>")
    end = F.col("at") + F.col("length")
    edges = F.concat(F.array((F.floor(F.col("at") / capacity) + 1) * capacity), tail)
    inside = F.array_sort(F.array_distinct(F.filter(edges, lambda e: (e > F.col("at")) & (e < end))))
    found = ranked.withColumn("at", F.pandas_udf(find, "long")("length", "rank")).withColumn("ends", F.concat(inside, F.array(end)))
    cut = found.select("*", F.posexplode("ends").alias("n", "to"))
    cut = cut.withColumn("from", F.when(F.col("n") == 0, F.col("at")).otherwise(F.expr("ends[n - 1]")))
    small = F.size(F.filter(tail, lambda s: s <= F.col("from")))
    window = F.when(small > 0, F.lit(plan.tail[0] // capacity if plan.tail else 0) + small - 1).otherwise(
        F.floor(F.col("from") / capacity))
    start = F.when(small > 0, F.try_element_at(tail, small)).otherwise(F.floor(F.col("from") / capacity) * capacity)
    return cut.withColumns({
        "sequence_id": window.cast("long"), "offset": F.col("from") - start, "skipped": F.col("from") - F.col("at"),
        "whole": F.size("ends") == 1, "length": F.col("to") - F.col("from")}).drop("at", "ends", "n", "to", "from", "rank")


def fill_windows(spark: SparkSession, documents: DataFrame, folder: str | None = None,
                 capacity: int = CAPACITY, keep_ids: bool = True) -> DataFrame:
    """Every document in pieces, each with its `start` in the document, `length`,
    `ids_crc32`, the document's length `doc_tokens`, and its place: `sequence_id`
    and `offset`; with `keep_ids` also its `ids`.

    A sequence has at most `capacity` ids and no gaps. All are full but a few at
    the end, whose lengths are powers of two. A null text counts as empty: a lone
    end id. Repeated rows are packed as often as they occur, other columns play
    no part, and no documents give no pieces. `folder` holds the tokenizer's file
    (default: TOKENIZER_DIR)."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encoded = documents.select("doc_id", word_ids(F.col("text"), path).alias("ids"))
    whole = encoded.withColumn("doc_tokens", (F.octet_length("ids") / 4).cast("long"))
    with small_batches(spark, 500):
        pieces = stored(spark, cut_pieces(whole, capacity).select(
            "doc_id", "start", "length", "doc_tokens", F.crc32("ids").alias("ids_crc32"), "ids",
            F.monotonically_increasing_id().alias("row")), "tokens")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row per length
    plan = plan_windows(counts, capacity)
    placed = stored(spark, _placed(_ranked(spark, pieces.drop("ids"), counts), plan, capacity), "places")
    # Ids travel only where they are asked for, or needed for a new checksum.
    cut = (placed if keep_ids else checked_broadcast(placed.where("NOT whole"))).join(pieces.select("row", "ids"), "row")
    cut = cut.withColumn("ids", F.substring("ids", (4 * F.col("skipped") + 1).cast("int"), (4 * F.col("length")).cast("int")))
    cut = cut.withColumn("ids_crc32", F.crc32("ids"))
    columns = ["doc_id", (F.col("start") + F.col("skipped")).alias("start"), "length", "ids_crc32", "doc_tokens",
               "sequence_id", "offset"]
    return cut.select(*columns, "ids") if keep_ids else placed.where("whole").select(*columns).union(cut.select(*columns))


def document_windows(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in training windows."""
    return fill_windows(spark, read_table(spark, root, "documents"), keep_ids=False)
