"""Removes passages that occur more than once in a corpus.

A passage is a window of 35 consecutive words. A window on two places is
repeated; repeated windows that follow each other in a document are one span,
and its coordinates say which words of which document go.

Windows are never shuffled one by one. Each is filed under the smallest of its
ten-word seeds, which depends on its words alone, so equal windows meet;
neighbouring windows mostly share their seed and travel as one row. Windows
count as equal if the 64-bit hashes of their seeds and of all their words agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tripworks.llm.components import stored
from tripworks.sources.tables import read_table

WINDOW, SEED = 35, 10
#: Bytes of a window's hash.
HASH_BYTES = 8
#: Seeds with more than this share of a one-in-`SAMPLED` sample of documents'
#: rows are dealt to `DEALT` tasks. This steers the work, not the result.
HOT_SHARE, SAMPLED, DEALT = 1 / 5000, 50, 32

_FACTORS = [np.uint64(f | 1) for f in np.random.default_rng(40).integers(0, 2**64, 9, dtype=np.uint64)]
ROW = "doc_id long, text_hash long, seed long, part int, start int, windows binary"
SPAN = "doc_id long, text_hash long, start int, stop int, seed long, window long"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _hashes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all seeds and of all windows, from those of 1, 2, 4 ... words."""
    runs = {1: np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))}
    for i, size in enumerate((1, 2, 4, 8, 16)):
        runs[2 * size] = runs[size][:-size] * _FACTORS[i] + runs[size][size:]

    def joined(*sizes: int) -> np.ndarray:
        total, at, n = np.uint64(0), 0, len(words) - sum(sizes) + 1
        for i, size in enumerate(sizes):
            total = total * _FACTORS[5 + i] + runs[size][at:at + n]
            at += size
        return _mixed(total)

    return joined(8, 2), joined(32, 2, 1)


def _edges(batches: Iterator[pa.RecordBatch], hot: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per run of windows with one seed (schema `ROW`)."""
    reach = WINDOW - SEED + 1
    for batch in batches:
        texts, rows, found = batch.column("text").to_pylist(), [], []
        for row, text in enumerate(texts):
            words = (text or "").encode().split()
            if len(words) < WINDOW:
                continue
            seeds, windows = _hashes(words)
            place = np.lib.stride_tricks.sliding_window_view(seeds, reach).argmin(axis=1) + np.arange(len(windows))
            starts = np.flatnonzero(np.diff(place, prepend=-1))
            found.append((seeds[place[starts]].view(np.int64), starts.astype(np.int32),
                          np.diff(starts, append=len(windows)),
                          windows.view(np.uint8)))
            rows.append(np.full(len(starts), row))
        if not found:
            continue
        seed, start, size, data = (np.concatenate(x) for x in zip(*found))
        rows = np.concatenate(rows)
        hashes = batch.column("text_hash").to_numpy(zero_copy_only=False)[rows]
        part = np.where(np.isin(seed, hot), (rows + hashes) % DEALT + 1, 0).astype(np.int32)
        ends = np.concatenate([[0], np.cumsum(size * HASH_BYTES)]).astype(np.int32)
        payload = pa.Array.from_buffers(pa.binary(), len(seed), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(rows)), pa.array(hashes), pa.array(seed), pa.array(part),
             pa.array(start), payload], ["doc_id", "text_hash", "seed", "part", "start", "windows"])


def _whole_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows come sorted by part and seed; tables end between two seeds."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table]).combine_chunks()
        keys = table["seed"].to_numpy(), table["part"].to_numpy()
        change = np.flatnonzero((np.diff(keys[0]) != 0) | (np.diff(keys[1]) != 0)) if len(table) else []
        cut = int(change[-1]) + 1 if len(change) else 0
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut)
    if held is not None and len(held):
        yield held


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows (schema `SPAN`). For seeds dealt to several
    tasks, also one row for each different window with its `seed` and `window`:
    where it is, or without coordinates if it is repeated already."""
    for table in _whole_seeds(batches):
        seed, part = table["seed"].to_numpy(), table["part"].to_numpy()
        group = np.cumsum((np.diff(seed, prepend=seed[0]) != 0) | (np.diff(part, prepend=part[0]) != 0))
        # Most seeds stand on a single row and need no look at their windows.
        table = table.filter(pa.array((np.bincount(group)[group] > 1) | (part > 0)))
        if not len(table):
            continue
        table = table.combine_chunks()
        seed, part, start = (table[c].to_numpy() for c in ("seed", "part", "start"))
        group = np.cumsum((np.diff(seed, prepend=seed[0]) != 0) | (np.diff(part, prepend=part[0]) != 0))
        payload = table["windows"].to_pylist()
        size = np.fromiter(map(len, payload), dtype=np.int64) // HASH_BYTES
        window = np.frombuffer(b"".join(payload), dtype=np.int64)
        row = np.repeat(np.arange(len(size)), size)
        at = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        order = np.lexsort((window, group[row]))
        same = (np.diff(window[order]) == 0) & (np.diff(group[row][order]) == 0)
        again = np.zeros(len(row), dtype=bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        # Spans: repeated windows next to each other on one row.
        begins = again & ~np.concatenate([[False], again[:-1] & (row[1:] == row[:-1])])
        ends = again & ~np.concatenate([again[1:] & (row[1:] == row[:-1]), [False]])
        yield _spans(table, row[begins], at[begins], at[ends] + 1)
        one_each = order[np.concatenate([[True], ~same])]
        one_each = one_each[part[row[one_each]] > 0]
        if len(one_each):
            start = np.where(again[one_each], -1, at[one_each])
            yield _spans(table, row[one_each], start, start + 1, seed[row[one_each]], window[one_each])


def _spans(table: pa.Table, rows: np.ndarray, start: np.ndarray, stop: np.ndarray,
           seed: np.ndarray | None = None, window: np.ndarray | None = None) -> pa.RecordBatch:
    optional = [pa.nulls(len(rows), pa.int64()) if x is None else pa.array(x) for x in (seed, window)]
    origin = table.select(["doc_id", "text_hash"]).take(pa.array(rows)).combine_chunks()
    columns = [c.chunk(0) if c.num_chunks else pa.array([], pa.int64()) for c in origin.columns]
    return pa.RecordBatch.from_arrays(
        [*columns, pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32)), *optional],
        ["doc_id", "text_hash", "start", "stop", "seed", "window"])


def repeated_spans(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """`doc_id`, `text_hash` and `spans`: starts (from, to exclusive) of the
    windows whose words also start elsewhere. Documents without any are left out."""
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    edges = lambda rows, hot: rows.mapInArrow(lambda batches: _edges(batches, hot), ROW)
    sample = edges(texts.where(F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(SAMPLED)) == 0), np.empty(0, dtype=np.int64))
    counted = stored(spark, sample.groupBy("seed").count().where("count > 20"), "common-seeds")
    total = counted.agg(F.sum("count")).first()[0] or 0
    # At most 1 / HOT_SHARE seeds.
    hot = counted.where(F.col("count") > total * HOT_SHARE).select("seed").collect()
    hot = np.array([r.seed for r in hot], dtype=np.int64)
    filed = edges(texts, hot).repartition("seed", "part").sortWithinPartitions("part", "seed")
    paths = stored(spark, filed.mapInArrow(_paths, SPAN), "repeated-windows")
    spans = paths.where("seed is null")
    if len(hot):
        dealt = paths.where("seed is not null")
        again = dealt.groupBy("seed", "window").count().where("count > 1").select("seed", "window")
        spans = spans.union(dealt.where("start >= 0").join(again, ["seed", "window"]).select(paths.columns))
    return spans.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


#: A word with the white space after it, in UTF-8.
_SPACED = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def _as_written(text: bytes, gone: list[bool]) -> bytes:
    """The text without the words that are gone and the space after them."""
    out, at = [], 0
    for word, cut in zip(_SPACED.finditer(text), gone):
        if cut:
            out.append(text[at:word.start()])
            at = word.end()
    return b"".join([*out, text[at:]])


def _removed(text: Column, spans: Column, as_written: bool = False) -> Column:
    """Word counts and the words kept, joined by single spaces or `as_written`."""
    @F.pandas_udf("struct<n_words long, n_removed long, kept string>")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, found):
            words = (text or "").encode().split()
            covered = np.zeros(len(words) + 1, dtype=np.int64)
            for span in spans if spans is not None else ():
                covered[span["start"]] += 1
                covered[span["stop"] + WINDOW - 1] -= 1
            covered = np.cumsum(covered)[:-1] > 0
            kept = [w for w, gone in zip(words, covered.tolist()) if not gone] if covered.any() else words
            left = _as_written((text or "").encode(), covered.tolist()) if as_written else b" ".join(kept)
            rows.append((len(words), len(words) - len(kept), left.decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return cut(text, spans)


def without_repeats(spark: SparkSession, documents: DataFrame, as_written: bool = False) -> DataFrame:
    """Each document as `row`, and `passages`: `n_words`, `n_removed` and `kept`,
    the words left over, joined by single spaces or `as_written`. Every place of a
    repeated passage goes, the first one included; repeated rows count as repeats.
    Null and empty texts have no words."""
    spans = repeated_spans(spark, documents).select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "spans")
    rows = documents.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("row.text") == F.col("hash"))
    return rows.join(spans, same, "left").select("row", _removed(F.col("row.text"), F.col("spans"), as_written).alias("passages"))


def with_unique_text(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Documents with repeated passages cut out of `text`, which otherwise keeps
    its lines and spaces; documents with nothing left go. `n_chars` follows the
    new text."""
    found = without_repeats(spark, documents, as_written=True).where(
        "passages.n_removed = 0 or passages.n_removed < passages.n_words")
    cut = F.col("passages.n_removed") > 0
    changed = {"text": F.when(cut, F.col("passages.kept")).otherwise(F.col("row.text"))}
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        changed["n_chars"] = F.when(cut, F.length("passages.kept").cast(kind)).otherwise(F.col("row.n_chars"))
    return found.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in documents.columns))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words, removed words and a digest of the words kept for every document."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return without_repeats(spark, documents).select(
        "row.doc_id", "passages.n_words", "passages.n_removed", F.sha2("passages.kept", 256).alias("kept_sha256"))
