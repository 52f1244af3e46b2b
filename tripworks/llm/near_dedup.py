"""Near-duplicate documents by SetSketch registers.

A document is the set of its five-word shingles. Its sketch keeps, for each of
128 hash functions, the smallest value on an exponentially spaced scale, so
sketches of parts merge by maximum and equal registers tell of similar sets.
Documents that share a band of four registers are compared: a likelihood
estimate from all registers picks the pairs worth checking and the full sets
decide. Groups of copies never turn into all their pairs: a pair is looked at
only while nothing else joins its two documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tripworks.llm.components import components, stored
from tripworks.sources.tables import read_table

WORDS, SIMILARITY = 5, 0.75
BANDS, ROWS = 32, 4
REGISTERS = BANDS * ROWS
#: Scale of the registers: value v stands for minima around BASE ** -v / RATE.
BASE, RATE, TOP = 1.001, 20.0, 65535
#: Pairs whose estimate lies four standard errors under the threshold are left out.
LEAST_ESTIMATE = SIMILARITY - 4 * (SIMILARITY * (1 - SIMILARITY) / REGISTERS) ** 0.5
#: Documents of one band compared in one piece, and those that stand in every piece.
PIECE, SHARED = 2048, 64
#: Bands that form the first groups, and members that a document meets first.
FIRST_BANDS, FEW = 6, 48

_chance = np.random.default_rng(20)
_FACTORS = (_chance.integers(0, 2**32, REGISTERS, dtype=np.uint64) | 1).astype(np.uint32)
_SHIFTS = _chance.integers(0, 2**32, REGISTERS, dtype=np.uint64).astype(np.uint32)
_PLACES = _chance.integers(0, 2**64, WORDS, dtype=np.uint64) | np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles; of the whole
    sequence where there are fewer words, and none without a word."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(WORDS, len(words))
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        total += hashes[i:i + len(total)] * _PLACES[i]
    total ^= total >> np.uint64(31)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(total ^ (total >> np.uint64(29)))


def sketch(items: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of hashes."""
    low = (items >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 2**32 - 1, dtype=np.uint32)
    for i in range(0, len(low), 1024):
        np.minimum(least, (low[i:i + 1024, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    minimum = -np.log1p(-(least + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(minimum) / np.log(BASE)), 0, TOP).astype(np.uint16)


def estimates(registers: np.ndarray, sizes: np.ndarray, one: np.ndarray, size: int) -> np.ndarray:
    """Likeliest similarity of one set to many, given the set sizes and how
    many registers are equal, larger and smaller."""
    equal = (registers == one).sum(axis=1)
    larger = (registers > one).sum(axis=1)
    u = sizes / (sizes + size)
    v = 1 - u
    a = u * u * (REGISTERS - larger) + v * v * (equal + larger)
    uv = u * v
    return (a - np.sqrt(np.maximum(a * a - 4 * REGISTERS * uv * uv * equal, 0))) / (2 * REGISTERS * uv)


def _features(text: Column) -> Column:
    @F.pandas_udf("struct<n_shingles long, digest binary, registers binary>")
    def compute(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            items = shingles(text)
            rows.append((len(items), blake2b(items.tobytes(), digest_size=16).digest(),
                         sketch(items).tobytes()) if len(items) else (0, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "registers"])

    return compute(text)


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= 100 * SIMILARITY * (len(a) + len(b) - both)


def _links(batches: Iterator[pd.DataFrame], crossing: bool) -> Iterator[pd.DataFrame]:
    """Links within each piece of a band, confirmed on the full sets: enough of
    them to join all members that belong together. `root` names groups known
    before; with `crossing`, pairs that share an earlier band are left to it."""
    for piece in _pieces(batches):
        registers = np.frombuffer(b"".join(piece["registers"]), dtype=np.uint16).reshape(-1, REGISTERS)
        sizes, band = piece["n_shingles"].to_numpy(dtype=float), piece["band"].iloc[0]
        nodes, items = piece["digest"].to_numpy(), [np.frombuffer(x, dtype=np.uint64) for x in piece["items"]]
        group, parts = pd.factorize(piece["root"])[0].copy(), piece["part"].to_numpy()
        two_parts = piece["first_part"].iloc[0] != piece["last_part"].iloc[0]
        links = []
        for i in range(1, len(piece)):
            # A few members first: they mostly settle the group, and with it the rest.
            for those in (np.arange(min(i, FEW)), np.arange(FEW, i)):
                those = those[group[those] != group[i]]
                if two_parts:
                    those = those[parts[those] != parts[i]]
                if not len(those):
                    continue
                some = registers[those]
                likely = estimates(some, sizes[those], registers[i], sizes[i])
                possible = (likely >= LEAST_ESTIMATE) & (
                    np.minimum(sizes[those], sizes[i]) >= SIMILARITY * np.maximum(sizes[those], sizes[i]))
                if crossing and band:
                    possible &= ~(some == registers[i]).reshape(-1, BANDS, ROWS)[:, :band].all(axis=2).any(axis=1)
                for j in those[possible][np.argsort(-likely[possible])]:
                    if group[i] != group[j] and _similar(items[i], items[j]):
                        links.append((max(nodes[i], nodes[j]), min(nodes[i], nodes[j])))
                        group[group == group[i]] = group[j]
        yield pd.DataFrame(links, columns=["a", "b"], dtype=object)


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of equal (band, key, first_part, last_part), which come sorted."""
    held, columns = None, ["band", "key", "first_part", "last_part"]
    for batch in batches:
        batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
        starts = np.flatnonzero((batch[columns] != batch[columns].shift()).any(axis=1))
        for start, end in zip(starts, starts[1:]):
            if end - start > 1:
                yield batch.iloc[start:end]
        held = batch.iloc[starts[-1]:] if len(starts) else None
    if held is not None and len(held) > 1:
        yield held


def _confirmed_links(members: DataFrame, crossing: bool) -> DataFrame:
    """Links between distinct sets. Bands with many members are cut into parts:
    at first each part meets a few members of all, and `crossing` links take
    every two parts."""
    many = F.ceil(F.col("members") / PIECE)
    place = F.xxhash64("digest", "band")
    part = F.pmod(place, many)
    if crossing:
        rows = members.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), many - 1)))
        rows = rows.withColumns({"first_part": F.least("part", "other"), "last_part": F.greatest("part", "other")})
    else:
        shared = F.pmod(F.shiftright(place, 20), F.col("members")) < SHARED
        rows = members.withColumn("part", F.explode(
            F.when((many > 1) & shared, F.sequence(F.lit(0), many - 1)).otherwise(F.array(part))))
        rows = rows.withColumns({"first_part": F.col("part"), "last_part": F.col("part")})
    columns = ["band", "key", "first_part", "last_part"]
    return rows.repartition(*columns).sortWithinPartitions(*columns, "digest").mapInPandas(
        lambda batches: _links(batches, crossing), "a binary, b binary")


def near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """`doc_id`, `text_hash`, `n_shingles`, `digest` of the shingle set,
    `component_id` (smallest doc_id of the group) and `kept` for each document.

    Documents without a word stand alone. Repeated rows belong together; where
    no member of a group has a doc_id, its component_id is null and it is kept.
    """
    text_hash = F.xxhash64("text")
    features = stored(spark, documents.select("doc_id", text_hash.alias("text_hash"), _features(F.col("text")).alias(
        "f")).select("doc_id", "text_hash", "f.*"), "sketches")
    distinct = features.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.min(F.struct("doc_id", "text_hash")).alias("row"),
        F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"))
    distinct = stored(spark, distinct, "distinct-sets")
    banded = distinct.select("digest", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"), "registers").select(
        "digest", "band", F.xxhash64(F.substring("registers", F.col("band") * 2 * ROWS + 1, F.lit(2 * ROWS))).alias("key"))
    shared = banded.groupBy("band", "key").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(spark, banded.join(shared, ["band", "key"]), "band-members")
    sets = stored(spark, _candidate_sets(documents, distinct, members), "shingle-sets")
    # A few bands join most groups; all of them then show what is still apart.
    some = members.where(F.col("band") < FIRST_BANDS).withColumn("root", F.col("digest"))
    first = stored(spark, _confirmed_links(some.join(sets, "digest"), crossing=False), "links")
    grouped = members.join(components(spark, first).withColumnRenamed("node", "digest"), "digest", "left").withColumn(
        "root", F.coalesce("root", "digest"))
    split = grouped.groupBy("band", "key").agg(F.min("root").alias("least"), F.max("root").alias("most")).where(
        "least < most").select("band", "key")
    apart = stored(spark, grouped.join(split, ["band", "key"]), "split-bands")
    links = first.union(stored(spark, _confirmed_links(apart.join(sets, "digest"), crossing=True), "links"))
    roots = components(spark, links).withColumnRenamed("node", "digest")
    classes = distinct.select("digest", "doc_id").join(roots, "digest", "left").withColumn(
        "root", F.coalesce("root", "digest"))
    smallest = classes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    classes = classes.join(smallest, "root").select("digest", "component_id")
    return features.drop("registers").join(classes, "digest", "left").withColumn(
        "component_id", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def _candidate_sets(documents: DataFrame, distinct: DataFrame, members: DataFrame) -> DataFrame:
    """Full shingle sets of the documents that share a band with another."""
    rows = distinct.join(members.select("digest").distinct(), "digest").select(
        "digest", "n_shingles", "registers", F.col("row.doc_id").alias("id"), F.col("row.text_hash").alias("hash"))

    @F.pandas_udf("binary")
    def items(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(t).tobytes() for t in texts], dtype=object)

    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    return texts.join(rows, same).select(
        "digest", "n_shingles", "registers", items("text").alias("items")).dropDuplicates(["digest"])


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(spark, read_table(spark, root, "documents")).select(
        "doc_id", "n_shingles", "component_id", "kept")


def without_near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest doc_id; one row
    of several that repeat it. Documents without a word all stay."""
    groups = near_duplicates(spark, documents).where("kept")
    one = groups.where("n_shingles > 0").groupBy("component_id", "doc_id").agg(F.min("text_hash").alias("text_hash"))
    kept = one.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    # Whole rows travel as one column, whatever their own columns are called.
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    worded = F.coalesce(F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]")), F.lit(False))
    chosen = texts.where(worded).join(kept, same, "left_semi")
    single = chosen.groupBy("doc_id", "text_hash").count().where("count > 1").limit(1).count() == 0
    if not single:
        chosen = chosen.dropDuplicates(["doc_id", "text_hash"])
    return chosen.union(texts.where(~worded)).select("row.*")
