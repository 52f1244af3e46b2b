"""Byte-level BPE: exact encoding and decoding with a public rank file.

Merges are taken from a rank queue: the positions of a linked list wait in one
bucket per merge rank, a two-level bitmap finds the lowest rank in use, and
entries whose pair has changed are skipped. A pre-token of n bytes costs
O(n log n), however long it is.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import cache
from heapq import heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.llm.chunks import PATTERN, CachedEncoder, Remembered
from tripworks.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, which is also the id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairEncoder:
    """Encodes and decodes with one rank file of up to 2**16 ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(PATTERN).findall
        self.low = [0] * 256
        self.words = Remembered(lambda w: array("I", self.merge(w.encode())).tobytes(), limit=1_200_000)

    def merge(self, data: bytes) -> list[int]:
        """Ids of one pre-token.

        `buckets` holds, by rank, the positions whose token merges with the
        next one; bit r of `low[q]` says that rank 256 q + r has a bucket and
        bit q of `top` that `low[q]` has one. Each step takes the leftmost
        position of the lowest rank.
        """
        rank_of, low = self.ranks.get, self.low
        whole = rank_of(data)
        if whole is not None:
            return [whole]
        size = len(data)
        after, before = list(range(1, size + 2)), list(range(-1, size))
        pair = [rank_of(data[i:i + 2], -1) for i in range(size)]
        pair[-1] = -1
        buckets: dict[int, list[int]] = {}
        top = 0
        for i, rank in enumerate(pair):
            if rank in buckets:
                buckets[rank].append(i)
            elif rank >= 0:
                buckets[rank] = [i]
                low[rank >> 8] |= 1 << (rank & 255)
                top |= 1 << (rank >> 8)
        while top:
            q = (top & -top).bit_length() - 1
            word = low[q]
            rank = q << 8 | (word & -word).bit_length() - 1
            bucket = buckets[rank]
            i = heappop(bucket) if len(bucket) > 1 else bucket.pop()
            if not bucket:
                del buckets[rank]
                word &= word - 1
                low[q] = word
                if not word:
                    top &= top - 1
            if pair[i] != rank:
                continue
            # The next token joins this one; the pairs on both sides change.
            gone = after[i]
            pair[gone] = -1
            end = after[i] = after[gone]
            changed = []
            if end < size:
                before[end] = i
                pair[i] = new = rank_of(data[i:after[end]], -1)
                if new >= 0:
                    changed.append((new, i))
            else:
                pair[i] = -1
            left = before[i]
            if left >= 0:
                pair[left] = new = rank_of(data[left:end], -1)
                if new >= 0:
                    changed.append((new, left))
            for new, at in changed:
                if new in buckets:
                    heappush(buckets[new], at)
                else:
                    buckets[new] = [at]
                    low[new >> 8] |= 1 << (new & 255)
                    top |= 1 << (new >> 8)
        ids, i = [], 0
        while i < size:
            ids.append(rank_of(data[i:after[i]]))
            i = after[i]
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.words.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@cache
def _encoder(path: str) -> tuple[BytePairEncoder, CachedEncoder]:
    encoder = BytePairEncoder(read_ranks(path))
    return encoder, CachedEncoder(encoder.encode, limit=400_000)


def encode(text: Column, path: str) -> Column:
    """Ids of each whole text as binary, 4 bytes an id; empty for null. `path`
    is the rank file, in a place that every executor has."""
    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        cached = _encoder(path)[1]
        return pd.Series([cached(t) for t in texts], dtype=object)

    return ids(text)


def decode(ids: Column, path: str) -> Column:
    """The bytes that ids from `encode` stand for."""
    @F.pandas_udf("binary")
    def data(batch: pd.Series) -> pd.Series:
        encoder = _encoder(path)[0]
        return pd.Series([encoder.decode(b) for b in batch], dtype=object)

    return data(ids)


def document_token_digests(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every
    document. `folder` holds the rank file (default: TOKENIZER_DIR)."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    ids = read_table(spark, root, "documents").select("doc_id", encode(F.col("text"), path).alias("ids"))
    return ids.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(decode(F.col("ids"), path), 256).alias("decoded_sha256"))
