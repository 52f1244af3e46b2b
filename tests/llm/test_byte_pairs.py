"""Byte-pair encoding against the tiktoken library, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken

from tripworks.llm.byte_pairs import RANK_FILE, BytePairEncoder, document_token_digests, read_ranks
from tripworks.llm.chunks import PATTERN, CachedEncoder


@pytest.fixture(scope="module")
def both():
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return BytePairEncoder(ranks), tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def packed(ids):
    return b"".join(i.to_bytes(4, "little") for i in ids)


def test_same_ids_as_the_library(both):
    mine, library = both
    cached, chance = CachedEncoder(mine.encode, limit=50), random.Random(2)
    pieces = [" ", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "the", "tion", "über", "'s", "'", "12", "٣", "!?", "漢字", "é", "é",
              "😀", "<|endoftext|>", "\x00", "x"]
    for _ in range(20000):
        text = "".join(chance.choices(pieces, k=chance.randint(0, 12)))
        want = packed(library.encode_ordinary(text))
        assert mine.encode(text) == want and cached(text) == want, repr(text)
        assert mine.decode(want) == text.encode()


def test_very_long_pretokens(both):
    mine, library = both
    chance = random.Random(4)
    for text in ("a" * 100_000, "".join(chance.choices("abcdeöñ", k=50_000)), "ab" * 30_000):
        assert mine.encode(text) == packed(library.encode_ordinary(text))


def test_documents_with_nulls(spark, tmp_path, both):
    rows = [(1, None, 1), (2, "", 1), (3, "Die schöne  Stadt\n", 1), (3, "Die schöne  Stadt\n", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, ids int").write.parquet(str(tmp_path / "documents.parquet"))
    for r in document_token_digests(spark, str(tmp_path)).collect():
        text = dict((a, b) for a, b, _ in rows)[r.doc_id] or ""
        ids = packed(both[1].encode_ordinary(text))
        assert r.n_tokens == len(ids) // 4
        assert r.ids_sha256 == hashlib.sha256(ids).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
