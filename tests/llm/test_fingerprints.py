"""Fingerprint likeness against the true similarity of shingle sets."""

from __future__ import annotations

import random

import numpy as np

from tripworks.llm.fingerprints import fingerprint, likeness, text_fingerprint
from tripworks.llm.near_dedup import shingles


def test_likeness_is_close_to_similarity(spark):
    chance, rows, truth = random.Random(6), [], []
    for size in (20, 100, 2000):
        for share in (0.0, 0.5, 0.9, 1.0):
            for _ in range(15):
                words = [str(chance.random()) for _ in range(size)]
                cut = int(size * share)
                other = words[:cut] + [str(chance.random()) for _ in range(size - cut)]
                a, b = set(shingles(" ".join(words)).tolist()), set(shingles(" ".join(other)).tolist())
                truth.append(len(a & b) / len(a | b))
                rows.append((len(rows), " ".join(words), " ".join(other)))
    frame = spark.createDataFrame(rows, "i int, a string, b string")
    got = frame.select("i", likeness(fingerprint("a"), fingerprint("b")).alias("x")).orderBy("i").collect()
    errors = np.array([r.x for r in got]) - truth
    assert abs(errors.mean()) < 0.03 and np.abs(errors).max() < 0.3
    assert all(r.x == 1 for r, t in zip(got, truth) if t == 1)


def test_odd_texts(spark):
    texts = [None, "", " \n", "one", "ONE", "one two", "a b c d e f"]
    marks = [text_fingerprint(t) for t in texts]
    assert marks[:3] == [""] * 3 and marks[3] == marks[4] and len(set(marks[3:])) == 3
    frame = spark.createDataFrame([("", ""), ("", marks[3]), (marks[3], marks[3])], "a string, b string")
    assert [r.x for r in frame.select(likeness("a", "b").alias("x")).collect()] == [1, 0, 1]


def test_only_empty_bins_borrow():
    text = " ".join(f"w{i}" for i in range(400))
    items = shingles(text)
    stored = bytes.fromhex(text_fingerprint(text))
    own = {int(i >> np.uint64(56)): int(i) & 255 for i in items[::-1]}
    assert 150 < len(own) < 256 and all(stored[bin] == low for bin, low in own.items())
