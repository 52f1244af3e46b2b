"""Packing against its own rules, a plain best fit and the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

from tokenizers import Tokenizer

from tripworks.llm.packing import document_packing, plan_places


def best_fit(lengths, capacity):
    gaps, used = [], 0
    for n in sorted(lengths, reverse=True):
        at = bisect_left(gaps, n)
        gap = gaps.pop(at) if at < len(gaps) else capacity
        used += gap == capacity and at >= len(gaps)
        if gap > n:
            insort(gaps, gap - n)
    return used


def test_plan_is_a_best_fit():
    chance = random.Random(1)
    for _ in range(300):
        capacity = chance.choice([5, 16, 100])
        lengths = [min(capacity, int(chance.paretovariate(0.8))) for _ in range(chance.randint(0, 200))]
        filled, ranks = defaultdict(list), defaultdict(list)
        for length, rank, pieces, sequence, each, offset in plan_places(Counter(lengths), capacity):
            for i in range(pieces):
                ranks[length].append(rank + i)
                filled[sequence + i // each].append((offset + i % each * length, length))
        assert {n: len(r) for n, r in ranks.items()} == Counter(lengths)
        assert all(r == list(range(len(r))) for r in ranks.values())
        for places in filled.values():
            end = 0
            for offset, length in sorted(places):
                assert offset == end
                end += length
            assert end <= capacity
        assert len(filled) == best_fit(lengths, capacity)


def test_documents(spark, tmp_path):
    words = ["the", "Stadt", " ", "  ", "\n", "é", "don't", "<|endoftext|>", "12", "漢字"]
    chance = random.Random(2)
    texts = [None, "", "a", "a"] + ["".join(chance.choices(words, k=k)) for k in (10, 50, 900, 900, 3000, 9000)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(2, "a", 0), (None, "b", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, length int").write.parquet(str(tmp_path / "documents.parquet"))
    got = document_packing(spark, str(tmp_path)).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    want = Counter()
    for i, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        first = (len(ids) - 1) % 2048 + 1
        cuts = [0, *range(first, len(ids) + 1, 2048)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            want[i, piece, a, b - a, zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids[a:b]))] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    ends = Counter()
    for r in sorted(got, key=lambda r: r.offset):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048
    assert len(ends) == -(-sum(ends.values()) // 2048)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert document_packing(spark, str(tmp_path)).collect() == []
