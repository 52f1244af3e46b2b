"""Exact nearest neighbours by inner product, with pages of vectors around pivots.

With one more component that gives all stored vectors the same length, the
largest inner product is the smallest distance. Vectors are filed under the
nearest of a few pivots, in pages sorted by their distance to it. A query
first searches the most promising pivot; the distance of its worst hit so far
then rules out pivots, pages and single vectors by the triangle inequality, and
only the rest is computed. Scores are integers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripworks.llm.components import stored
from tripworks.sources.tables import read_table

#: Vectors taken as pivots, vectors on a page and queries searched together.
PIVOTS, PAGE, BLOCK = 64, 1024, 512
#: Floats hold integers up to here exactly.
EXACT = 2**53
#: Distances are floats; bounds are widened by this share before they rule out.
SLACK = 1e-6


def quantized(vectors: DataFrame, *kept: str) -> DataFrame:
    """`vec_id`, the `kept` columns and `vector`, the floor of 256 times each
    component. Vectors that are null, empty or hold null or non-finite
    components are left out."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.select("vec_id", *kept, x.alias("x"), finite.alias("finite")).where("finite and size(x) > 0").select(
        "vec_id", *kept, F.transform("x", lambda v: F.floor(v * 256).cast("long")).alias("vector"))


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact products of integer vectors, as floats or, where those could round, as
    Python's own integers."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    kind = float if largest < EXACT else object
    return queries.astype(kind) @ vectors.astype(kind).T


def _matrix(vectors) -> np.ndarray:
    return np.array([np.asarray(v, dtype=np.float64) for v in vectors])


class _Metric:
    """Distances from queries to stored vectors of a common length."""

    def __init__(self, pivots: np.ndarray, longest: float) -> None:
        self.pivots, self.longest = pivots, longest  # longest: squared

    def lifted(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([x, np.sqrt(np.maximum(self.longest - (x * x).sum(axis=1), 0))])

    def to_pivots(self, x: np.ndarray, stored: bool) -> np.ndarray:
        a = self.lifted(x) if stored else np.column_stack([x, np.zeros(len(x))])
        b = self.lifted(self.pivots)
        return np.sqrt(np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0))

    def of_scores(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """The distance at which a stored vector has that inner product."""
        return np.sqrt(np.maximum((queries * queries).sum(axis=1) + self.longest - 2 * scores, 0))


def _pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pages of vectors that come sorted by pivot, part and distance."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        same = (rows["pivot"] != rows["pivot"].shift()) | (rows["part"] != rows["part"].shift())
        starts = [*np.flatnonzero(same), len(rows)]
        cuts = [(a, min(a + PAGE, end)) for begin, end in zip(starts, starts[1:]) for a in range(begin, end, PAGE)]
        held = rows.iloc[cuts[-1][0]:] if cuts else None
        yield _packed([rows.iloc[a:b] for a, b in cuts[:-1]])
    if held is not None:
        yield _packed([held])


def _packed(groups: list[pd.DataFrame]) -> pd.DataFrame:
    return pd.DataFrame(
        [(int(g["pivot"].iloc[0]), float(g["distance"].iloc[0]), float(g["distance"].iloc[-1]),
          g["vec_id"].to_numpy(dtype=np.int64).tobytes(), g["distance"].to_numpy(dtype=np.float64).tobytes(),
          _matrix(g["vector"]).astype(np.int64).tobytes()) for g in groups],
        columns=["pivot", "nearest", "farthest", "ids", "distances", "vectors"])


def _search(batches: Iterator[pd.DataFrame], k: int, size: int, metric: _Metric) -> Iterator[pd.DataFrame]:
    """Best `k` vectors of a page for each query of a block that may have any."""
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            ids, distances = np.frombuffer(row.ids, np.int64), np.frombuffer(row.distances)
            own, bound = np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.bounds)
            away = np.frombuffer(row.query_distances)
            open_ = np.flatnonzero((away - row.farthest <= bound) & (row.nearest - away <= bound))
            if not len(open_):
                continue
            # Distances to the pivot rule out single vectors for all these queries.
            low, high = (away - bound)[open_].min(), (away + bound)[open_].max()
            a, b = np.searchsorted(distances, low, "left"), np.searchsorted(distances, high, "right")
            queries = np.frombuffer(row.queries, np.int64).reshape(-1, size)[open_]
            scores = inner_products(queries, np.frombuffer(row.vectors, np.int64).reshape(-1, size)[a:b])
            near = metric.of_scores(queries.astype(float), scores.T.astype(float)).T <= bound[open_, None]
            for i, q in enumerate(own[open_]):
                hits = np.flatnonzero(near[i] & (ids[a:b] != q))
                best = hits[np.lexsort((ids[a:b][hits], -scores[i, hits]))[:k]]
                out += [(q, ids[a + j], max(-2**63, min(2**63 - 1, int(scores[i, j])))) for j in best]
        yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"])


def _keys_of(pages: pd.Series) -> np.ndarray:
    """Number of join keys for each pivot, from its number of pages."""
    return np.clip(np.round(pages * PIVOTS / pages.sum()), 1, pages).astype(int).to_numpy()


def _meet(queries: DataFrame, pages: DataFrame, keys: dict[int, int]) -> DataFrame:
    """Blocks of queries with every page of their pivot. Pages and queries of a
    large pivot are dealt to several tasks."""
    count = F.element_at(F.array(*[F.lit(keys.get(i, 1)) for i in range(PIVOTS)]), F.col("pivot") + 1)
    dealt = pages.withColumn("key", F.pmod(F.xxhash64("ids"), count).cast("int"))
    blocks = _blocks(queries, F.pmod(F.xxhash64("vec_id"), count))
    return blocks.withColumn("key", F.explode(F.sequence(F.lit(0), count - 1))).join(dealt, ["pivot", "key"])


def _blocks(queries: DataFrame, part: Column) -> DataFrame:
    """Queries of one pivot and part in blocks of up to `BLOCK` rows."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            groups = [g.iloc[i:i + BLOCK] for _, g in batch.groupby("pivot") for i in range(0, len(g), BLOCK)]
            yield pd.DataFrame(
                [(int(g["pivot"].iloc[0]), g["vec_id"].to_numpy(dtype=np.int64).tobytes(),
                  _matrix(g["vector"]).astype(np.int64).tobytes(), g["away"].to_numpy(dtype=float).tobytes(),
                  g["bound"].to_numpy(dtype=float).tobytes()) for g in groups],
                columns=["pivot", "query_ids", "queries", "query_distances", "bounds"])

    return queries.repartition("pivot", part).mapInPandas(
        pack, "pivot int, query_ids binary, queries binary, query_distances binary, bounds binary")


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_matches(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """`query_id`, `rank`, `vec_id` and `score` of the `k` largest inner
    products of each query with all vectors but those of its own id, ties to
    the smaller id. Both tables hold `vec_id` and integer arrays `vector` of one
    length. Fewer vectors give fewer rows; none gives none. Of several queries
    with one id, one is asked."""
    queries = queries.dropDuplicates(["vec_id"])
    schema = "query_id long, rank int, vec_id long, score long"
    norm = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double"))
    longest, size = vectors.agg(F.max(norm), F.max(F.size("vector"))).first()
    if longest is None:
        return spark.createDataFrame([], schema)
    chosen = vectors.orderBy(F.xxhash64("vec_id", "vector")).limit(PIVOTS).collect()
    metric = _Metric(np.unique(_matrix([r.vector for r in chosen]), axis=0), float(longest))

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                away = metric.to_pivots(_matrix(batch["vector"]), stored=True)
                yield batch.assign(pivot=away.argmin(axis=1), distance=away.min(axis=1))

    filed = vectors.mapInPandas(file, "vec_id long, vector array<long>, pivot int, distance double")
    # Vectors of one pivot are dealt by id, so that a common one fills many pages.
    dealt = filed.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(8)).cast("int"))
    pages = stored(spark, dealt.repartition("pivot", "part").sortWithinPartitions("pivot", "part", "distance").mapInPandas(
        _pages, "pivot int, nearest double, farthest double, ids binary, distances binary, vectors binary"), "pages")
    reach = pages.groupBy("pivot").agg(F.min("nearest").alias("nearest"), F.max("farthest").alias("farthest"),
                                       F.count("*").alias("pages")).toPandas()
    keys = dict(zip(reach["pivot"].tolist(), _keys_of(reach["pages"]).tolist()))

    def visit(batches: Iterator[pd.DataFrame], first: bool) -> Iterator[pd.DataFrame]:
        """The nearest pivot of each query, or all others that its bound leaves."""
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch["vector"])
            away = metric.to_pivots(x, stored=False)[:, reach["pivot"]]
            gap = np.maximum(np.maximum(away - reach["farthest"].to_numpy(), reach["nearest"].to_numpy() - away), 0)
            best = np.lexsort((away.T, gap.T), axis=0)[0]
            if first:
                rows, columns, bound = np.arange(len(x)), best, np.full(len(x), np.inf)
            else:
                worst = batch["worst"].to_numpy(dtype=float)
                limit = np.where(np.isnan(worst), np.inf, metric.of_scores(x, np.nan_to_num(worst)) * (1 + SLACK) + SLACK)
                rows, columns = np.nonzero((gap <= limit[:, None]) & (np.arange(len(reach)) != best[:, None]))
                bound = limit[rows]
            yield pd.DataFrame({
                "vec_id": batch["vec_id"].to_numpy()[rows], "vector": batch["vector"].to_numpy()[rows],
                "pivot": reach["pivot"].to_numpy()[columns], "away": away[rows, columns], "bound": bound})

    visits = "vec_id long, vector array<long>, pivot int, away double, bound double"
    search = lambda asked: _meet(asked, pages, keys).mapInPandas(
        lambda b: _search(b, k, size, metric), "query_id long, vec_id long, score long")
    near = stored(spark, _best(search(queries.mapInPandas(lambda b: visit(b, True), visits)), k), "nearest-pages")
    worst = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("worst"))
    bounded = queries.join(worst, "vec_id", "left")
    rest = search(bounded.mapInPandas(lambda b: visit(b, False), visits))
    return _best(near.drop("rank").union(rest), k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = stored(spark, quantized(read_table(spark, root, "embeddings")), "vectors")
    return top_matches(spark, vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)
