"""Exact search against all inner products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripworks.llm import vector_search


def expected(rows):
    usable = [(i, np.floor(256 * np.array(v, dtype=float)).astype(int)) for i, v in rows
              if v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for q, a in dict(usable).items():
        if q is not None and q % 50 == 0:
            hits = sorted((-int(a @ b), i) for i, b in usable if i != q)[:5]
            out += [(q, r, i, -s) for r, (s, i) in enumerate(hits, 1)]
    return sorted(out)


@pytest.mark.parametrize("shape", ["clusters", "lengths", "few", "same", "none"])
def test_best_matches(spark, tmp_path, monkeypatch, shape):
    monkeypatch.setattr(vector_search, "PAGE", 16)
    monkeypatch.setattr(vector_search, "BLOCK", 3)
    chance = np.random.default_rng(9)
    n = {"few": 4, "none": 0}.get(shape, 700)
    x = chance.normal(0, 0.05, (n, 8)) + chance.normal(0, 1, (10, 8))[chance.integers(0, 10, n)]
    if shape == "lengths":
        x *= chance.lognormal(0, 1, (n, 1))
    if shape == "same":
        x[:400] = x[0]
    rows = [(i, [float(np.float32(v)) for v in r]) for i, r in enumerate(x)]
    rows += rows[50:51]
    rows += [(1000, None), (1050, [None] * 8), (1100, [float("nan")] * 8), (1150, [float("inf")] * 8)] if n else []
    spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, score int").write.parquet(
        str(tmp_path / "embeddings.parquet"))
    got = vector_search.embedding_neighbours(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == expected(rows)


def test_pages_of_a_common_vector_are_dealt(spark, monkeypatch):
    met, meet = [], vector_search._meet
    monkeypatch.setattr(vector_search, "_meet", lambda *a: met.append(meet(*a)) or met[-1])
    x = np.random.default_rng(4).integers(-99, 99, (600, 4))
    x[:560] = 99
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<long>")
    assert vector_search.top_matches(spark, vectors, vectors.where("vec_id < 40"), 3).count() == 120
    pages = met[0].groupBy("pivot", "key").agg(F.count_distinct("ids").alias("n")).groupBy("pivot").agg(
        F.sum("n").alias("all"), F.max("n").alias("most")).orderBy(F.desc("all")).first()
    assert pages["all"] == 8 and pages["most"] <= 4


def test_scores_beyond_the_exact_range_of_floats(spark):
    chance = np.random.default_rng(6)
    x = chance.integers(-99, 99, (300, 4)) * chance.choice([1, 10**4, 10**7 + 1], (300, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = vector_search.top_matches(spark, vectors, vectors.where("vec_id < 20"), 3).collect()
    want = []
    for q, a in rows[:20]:
        hits = sorted((-sum(u * v for u, v in zip(a, b)), i) for i, b in rows if i != q)[:3]
        want += [(q, r, i, -s) for r, (s, i) in enumerate(hits, 1)]
    assert sorted(map(tuple, got)) == want
