"""Hard negatives against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from tripworks.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, vector array<long>, score string, part string"


def expected(rows, anchors, positives=5, negatives=3):
    out = []
    for a, label, x in anchors:
        scored = sorted((-sum(int(u) * int(v) for u, v in zip(x, y)), i, other) for i, other, y in rows if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:positives]:
            hits = [(t, i) for t, i, other in scored if other != label and 50 * -s <= 100 * -t <= 95 * -s]
            out += [(a, p, r, i, -s, -t) for r, (t, i) in enumerate(hits[:negatives], 1)]
    return sorted(out)


def mined(spark, rows, anchors):
    tables = (spark.createDataFrame([(*r, "x", "y") for r in t], SCHEMA) for t in (rows, anchors))
    return sorted(map(tuple, mining.hard_negatives(spark, *tables).collect()))


@pytest.mark.parametrize("shape", ["clusters", "ties", "one label", "large", "few"])
def test_negatives_of_invented_vectors(spark, monkeypatch, shape):
    monkeypatch.setattr(mining, "PART", 64)
    monkeypatch.setattr(mining, "FIRST", 2)
    chance = np.random.default_rng(3)
    n = 3 if shape == "few" else 400
    group = chance.integers(0, 6, n)
    x = (30 * (chance.normal(0, 1, (6, 5))[group] + chance.normal(0, 0.5, (n, 5)))).astype(int)
    if shape == "ties":
        x = x // 20
    if shape == "large":
        x[::9] *= 10**7
    label = np.where(chance.random(n) < 0.2, (group + 1) % 6, group)
    if shape == "one label":
        label[:] = 1
    rows = [(i, int(g), v.tolist()) for i, (g, v) in enumerate(zip(label, x))]
    rows += rows[7:9]
    odd = [(50, None, [1] * 5), (51, 2, None), (None, 2, [1] * 5)]
    anchors = [r for r in rows if r[0] % 20 == 0]
    got = mined(spark, rows + odd, anchors + anchors[:1] + odd)
    assert got == expected(rows, anchors) and bool(got) == (shape not in ("one label", "few"))


def test_no_vectors(spark):
    assert mined(spark, [], []) == mined(spark, [], [(1, 2, [3])]) == mined(spark, [(1, 2, [3])], []) == []


def test_reading_stops_early():
    x = np.arange(-50_000, 50_000)[:, None]
    lists = mining.SortedLists(np.arange(len(x)), np.zeros(len(x)), x)
    lists.order[1000:-1000] = -1  # rows that no anchor should come to
    for sign in (1, -1):
        (hits,) = lists.best(np.array([sign]), np.ones(len(x), bool), [(-np.inf, np.inf)], 3)
        assert [s for s, _ in hits] == [50_000 - (sign > 0) - i for i in range(3)]
