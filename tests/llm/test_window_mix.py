"""Windows filled with whole documents, and every id in one place."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import combinations_with_replacement
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripworks.llm import window_mix


def ids_of(texts, end=1):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], window_mix.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return [[*e.ids, end] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def check_windows(pieces, documents, capacity):
    """`pieces` are rows of the result, `documents` (doc_id, ids)."""
    windows, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        windows[p.sequence_id].append((p.offset, p.length))
        texts[p.doc_id, p.doc_tokens].append((p.start, p.length, p.ids_crc32))
    full = 0
    for places in windows.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end and length > 0
            end += length
        assert end <= capacity and end.bit_count() == 1 or end == capacity
        full += end == capacity
    total = sum(len(ids) for _, ids in documents)
    assert full == total // capacity and len(windows) - full == (total % capacity).bit_count()
    copies = Counter((doc, tuple(ids)) for doc, ids in documents)
    assert set(texts) == {(doc, len(ids)) for doc, ids in copies}
    for (doc, ids), n in copies.items():
        cuts = sorted(texts[doc, len(ids)])
        assert sum(length for _, length, _ in cuts) == n * len(ids)
        for start, length, crc in cuts:
            assert crc == crc32(np.array(ids[start:start + length], "<u4").tobytes())


@pytest.mark.parametrize("keep_ids", [False, True])
@pytest.mark.parametrize("capacity", [16, 48, 2048])
def test_every_id_has_one_place(spark, monkeypatch, capacity, keep_ids):
    monkeypatch.setattr(window_mix, "RANKED", 20)
    chance = np.random.default_rng(8)
    words = ["Straße", "don't", "x1y22", "<|endoftext|>", "naïve\n", "\t", "...", "éa", "́", "中文字", "\x1c", " ", "\x85q"]
    texts = [" ".join(chance.choice(words, chance.integers(0, 30))) for _ in range(300)] + [None, "", "a" * 9000, "b c " * 3000]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(5, texts[5], "x", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length string, row int")
    got = window_mix.fill_windows(spark, documents, capacity=capacity, keep_ids=keep_ids).collect()
    check_windows(got, [(r[0], ids) for r, ids in zip(rows, ids_of([r[1] for r in rows]))], capacity)
    assert not keep_ids or all(crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in got)


def test_words_are_encoded_like_whole_texts():
    encode = window_mix.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], window_mix.TOKENIZER_FILE), limit=50)
    characters = [chr(c) for c in [*range(1, 0x180), 0x3a3, 0x301, 0x2019, 0x4e2d, 0xa0, 0x1f600]]
    texts = [a + b for a in characters for b in ["", "a1", "'É×"]] + ["it's L'été DON'T", "'llx  x'd1\n'S", "ΟΔΟΣ", "é e\u0301"]
    for text, ids in zip(texts, ids_of(texts)):
        assert np.frombuffer(encode(text), "<u4").tolist() == ids[:-1], text


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert window_mix.fill_windows(spark, empty).collect() == []


def test_mixes_and_their_numbers():
    mixes = window_mix.window_mixes(np.array([1, 2, 3, 5, 8]), 10)
    want = {tuple(sorted(c, reverse=True)) for c in combinations_with_replacement([0, 1, 2, 3, 5, 8], 3) if sum(c) == 10}
    assert sorted(map(tuple, mixes.tolist())) == sorted(want)
    # Counts that some numbers of mixes use up without a rest.
    chance = np.random.default_rng(2)
    mixes = window_mix.window_mixes(np.arange(1, 31), 30)
    counts = np.zeros(31)
    np.add.at(counts, mixes, chance.integers(0, 900, (len(mixes), 1)))
    counts[0] = 0
    used = window_mix.repeat_counts(mixes, counts)
    left = counts.copy()
    np.subtract.at(left, mixes, used[:, None])
    assert used.min() >= 0 and np.abs(left[1:]).sum() < 0.01 * counts.sum()
    assert abs(window_mix.whole_numbers(used).sum() - used.sum()) <= 1


def test_few_documents_are_cut():
    chance = np.random.default_rng(1)
    lengths = np.minimum(chance.lognormal(5.5, 1, 50_000).astype(int) + 1, 2048)
    counts = Counter(lengths.tolist())
    plan = window_mix.plan_windows(counts)
    laid_out = [(n, r) for n, r, apart in zip(plan.length, plan.rank, plan.apart) if apart != 2048]
    assert sum(counts[n] - r for n, r in laid_out) < 0.1 * len(lengths)
