"""Exact order statistics against sorting in Python."""

from __future__ import annotations

import random

from tripworks.operators import stats
from tripworks.operators.stats import kth_smallest, lower_median, lower_medians


def _lower_median(xs):
    xs = sorted(x for x in xs if x is not None)
    return xs[(len(xs) + 1) // 2 - 1] if xs else None


def test_kth_and_medians_match_sorting(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(3000):
        a = rng.choice([None, rng.uniform(-1e6, 1e6), 0.0, 42.5, rng.randint(-5, 5)])
        b = rng.choice([None, rng.expovariate(0.01), 1e-9, 3.0])
        rows.append((None if a is None else float(a), None if b is None else float(b), 7.0))
    df = spark.createDataFrame(rows, "a double, b double, c double")
    a = [r[0] for r in rows]
    assert lower_median(df, "a") == _lower_median(a)
    for k in (1, 17, 1000):
        assert kth_smallest(df, "a", k, buckets=4, small=10) == sorted(
            x for x in a if x is not None)[k - 1]
    got = lower_medians(df, ["a", "b", "c"], buckets=4, small=10)
    assert got == {"a": _lower_median(a), "b": _lower_median([r[1] for r in rows]), "c": 7.0}


def test_empty_and_all_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "a double")
    assert lower_median(df, "a") is None
    assert lower_medians(df, ["a"]) == {"a": None}


def test_infinite_and_extreme_values_are_only_counted(spark, monkeypatch):
    monkeypatch.setattr(stats, "_walk_distinct", None)  # would bring distinct values to the driver
    rng = random.Random(3)
    finite = [rng.uniform(-1.7e308, 1.7e308) for _ in range(500)] + [rng.uniform(0, 9) for _ in range(500)]
    rows = [(x, x, float("inf")) for x in finite]
    rows += [(float("inf"), float("-inf"), 1.0)] * 300 + [(float("-inf"), 2.0, float("inf"))] * 100
    df = spark.createDataFrame(rows, "a double, b double, c double")
    want = {name: _lower_median(column) for name, column in zip("abc", zip(*rows))}
    assert lower_medians(df, ["a", "b", "c"], buckets=8, small=10) == want
    assert kth_smallest(df, "a", 1) == float("-inf") and kth_smallest(df, "a", len(rows)) == float("inf")
