"""Exact order statistics without sorting the whole column.

:func:`lower_median` finds the smallest value with at least half of the
non-NULL values at or below it. Each pass counts values per bucket of the
current value range (one grouped aggregate of at most ``buckets`` rows),
keeps the bucket that holds the wanted rank, and narrows the range to it.
A few passes reach a bucket holding one distinct value or few enough rows to
order directly. Only bucket counts and that last small set reach the driver.
Infinite values are only counted, so they never widen the range.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096
SMALL = 20_000


def _at_ranks(values: DataFrame, cols: Sequence[str], rank_of: Callable[[int], int],
              buckets: int, small: int) -> dict[str, float | None]:
    """Each column's value at rank ``rank_of(n)`` (from 1) of its n values; every
    pass counts all still-open columns' buckets in one grouped aggregate."""
    long = values.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("x")) for c in cols]))
        .alias("v")).select("v.c", "v.x").where(F.col("x").isNotNull() & ~F.isnan("x"))
    x = F.col("x")
    finite = F.abs(x) < math.inf
    out: dict[str, float | None] = dict.fromkeys(cols)
    open_ = {}  # column -> [lo, hi, rank within [lo, hi]]
    for r in long.groupBy("c").agg(
            F.min(F.when(finite, x)).alias("lo"), F.max(F.when(finite, x)).alias("hi"),
            F.count_if(finite).alias("inside"), F.count_if(x == -math.inf).alias("below"),
            F.count(F.lit(1)).alias("n")).collect():
        rank = rank_of(r["n"])
        if not 1 <= rank <= r["n"]:
            continue
        if r["below"] < rank <= r["below"] + r["inside"]:
            open_[r["c"]] = [r["lo"], r["hi"], rank - r["below"]]
        else:
            out[r["c"]] = -math.inf if rank <= r["below"] else math.inf
    while open_:
        for c in [c for c, (lo, hi, _) in open_.items() if lo == hi]:
            out[c] = open_.pop(c)[0]
        # Halves, as the distance between two finite values can overflow.
        width = {c: (hi / 2 - lo / 2) / buckets for c, (lo, hi, _) in open_.items()}
        for c in [c for c, w in width.items() if w == 0]:
            lo, hi, rank = open_.pop(c)
            out[c] = _walk_distinct(long.where((F.col("c") == c) & x.between(lo, hi)), rank)
        if not open_:
            break
        inside, bucket = F.lit(False), F.lit(None).cast("bigint")
        for c, (lo, hi, _) in open_.items():
            inside = inside | ((F.col("c") == c) & x.between(lo, hi))
            place = F.floor((x / 2 - F.lit(lo / 2)) / F.lit(width[c]))
            bucket = F.when(F.col("c") == c, F.least(place, F.lit(buckets - 1))).otherwise(bucket)
        counts: dict[str, list] = {}
        for r in long.where(inside).groupBy("c", bucket.alias("b")).agg(
                F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).collect():
            counts.setdefault(r["c"], []).append(r)
        for c, rows in counts.items():
            lo, hi, rank = open_[c]
            if sum(r["n"] for r in rows) <= small:
                kept = long.where((F.col("c") == c) & x.between(lo, hi)).orderBy("x").limit(rank).collect()
                out[c] = kept[rank - 1]["x"]
                del open_[c]
                continue
            for r in sorted(rows, key=lambda r: r["b"]):
                if r["n"] >= rank:
                    open_[c] = [r["lo"], r["hi"], rank]
                    break
                rank -= r["n"]
    return out


def kth_smallest(values: DataFrame, col: str, k: int, buckets: int = BUCKETS,
                 small: int = SMALL) -> float | None:
    """The k-th smallest (1-based) non-NULL value of ``col``."""
    return _at_ranks(values, [col], lambda n: k, buckets, small)[col]


def _walk_distinct(part: DataFrame, rank: int):
    """The rank-th value of a range too narrow to bucket: it holds at most
    a few thousand distinct doubles, so count rows per distinct value and walk them."""
    seen = 0
    for r in part.groupBy("x").agg(F.count(F.lit(1)).alias("n")).orderBy("x").collect():
        seen += r["n"]
        if seen >= rank:
            return r["x"]
    return None


def lower_medians(values: DataFrame, cols: Sequence[str], buckets: int = BUCKETS,
                  small: int = SMALL) -> dict[str, float | None]:
    """Per column, the smallest value with at least half of the non-NULL values
    at or below it."""
    return _at_ranks(values, cols, lambda n: (n + 1) // 2, buckets, small)


def lower_median(values: DataFrame, col: str) -> float | None:
    """:func:`lower_medians` of one column."""
    return lower_medians(values, [col])[col]
