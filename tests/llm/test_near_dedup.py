"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tripworks.llm import near_dedup
from tripworks.llm.components import components


def word_sets(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets, root = [word_sets(t) for _, t in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root[find(i)] = find(j)
    out = []
    for i, (doc, _) in enumerate(rows):
        ids = [d for j, (d, _) in enumerate(rows) if find(j) == find(i) and d is not None]
        out.append((doc, len(sets[i]), doc if not sets[i] else min(ids, default=None)))
    return out


def corpus(seed):
    chance = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "The", "the"]
    passage = chance.choices(vocabulary, k=60)
    texts = [None, "", " \n", "one two", "ONE two", "one  two three four five", "\x1cone two"]
    for _ in range(12):
        base = chance.choices(vocabulary, k=chance.randint(30, 150))
        for _ in range(chance.randint(1, 14)):
            words = list(base)
            for _ in range(chance.randint(0, 4)):
                words[chance.randrange(len(words))] = chance.choice(vocabulary)
            texts.append(" ".join(words))
        texts.append(" ".join(base[:20] + passage))
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts)]
    chance.shuffle(rows)
    return rows + [rows[9], rows[9], (None, texts[20]), (rows[3][0], texts[30])]


@pytest.mark.parametrize("piece", [near_dedup.PIECE, 5])
def test_groups_equal_all_pairs(spark, monkeypatch, piece):
    monkeypatch.setattr(near_dedup, "PIECE", piece)
    monkeypatch.setattr(near_dedup, "SHARED", 2 if piece == 5 else near_dedup.SHARED)
    rows = corpus(piece)
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, digest string")
    got = near_dedup.near_duplicates(spark, frame).collect()
    order = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=order) == sorted(expected(rows), key=order)
    kept = near_dedup.without_near_duplicates(spark, frame)
    assert kept.columns == frame.columns
    groups = {r[2] for r in expected(rows) if r[1]}
    assert kept.where("trim(both ' \\n' from text) != ''").count() == len(groups)


def test_estimate_follows_similarity():
    chance = np.random.default_rng(1)
    for share in (0.5, 0.75, 0.95):
        errors = []
        for _ in range(40):
            items = chance.integers(0, 2**64, 3000, dtype=np.uint64)
            cut = int(3000 * (1 - share) / 2)
            a, b = items[cut:], items[:3000 - cut]
            errors.append(near_dedup.estimates(near_dedup.sketch(a)[None], np.array([len(a)]), near_dedup.sketch(b), len(b))[0]
                          - share)
        assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.06


def test_components_of_a_long_path(spark):
    path = [(i + 1, i) for i in range(400)] + [(1001, 1000)]
    random.Random(1).shuffle(path)
    found = components(spark, spark.createDataFrame(path, "a long, b long").repartition(7)).collect()
    assert {(r.node, r.root) for r in found} == {(i, 0) for i in range(1, 401)} | {(1001, 1000)}


def test_no_documents(spark):
    assert near_dedup.near_duplicates(spark, spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_keeps_one_document_of_each_group_with_all_its_columns(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(3, text), (1, text + " end"), (1, text + " end"), (2, "something else of its own"), (5, None), (4, "")]
    frame = spark.createDataFrame([(*r, 7, "h", 8) for r in rows], "doc_id long, text string, id int, hash string, text_hash int")
    got = near_dedup.without_near_duplicates(spark, frame)
    assert got.dtypes == frame.dtypes
    assert sorted(map(tuple, got.collect())) == sorted((*rows[i], 7, "h", 8) for i in (1, 3, 4, 5))
