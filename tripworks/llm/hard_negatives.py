"""Mines hard negatives: vectors of another label that score nearly as high with
an anchor as its positives do.

Vectors are dealt to parts, each with one list per dimension that is sorted by
that component. An anchor reads the lists from the end that its sign favours and
scores each new vector in full. The components last read bound the score of
every vector not seen yet. Reading stops once that bound is strictly below the
worst score wanted, so ties are never lost. Scores are integers and exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripworks.llm.components import stored

#: Vectors per part, and rows of its lists that an anchor reads at first.
PART, FIRST = 8192, 16
#: Floats hold integers up to here exactly.
EXACT = 2**53
HITS = "anchor_id long, place int, positive_id long, positive_score long, vec_id long, score long"


class SortedLists:
    """Vectors of one part and their components, largest first."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = np.argsort(-vectors, axis=0, kind="stable")
        self.components = np.take_along_axis(vectors, self.order, axis=0)
        self.largest = int(np.abs(vectors).max())
        self.floats = self.vectors.astype(float), self.components.astype(float)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[list]:
        """For each window of scores, (score, row) of the `k` best allowed
        vectors within it, ties to the smaller id."""
        if self.largest * sum(map(abs, anchor.tolist())) < EXACT:
            (vectors, components), anchor = self.floats, anchor.astype(float)
        else:  # Python's own integers, which have no limit
            vectors, components, anchor = (v.astype(object) for v in (self.vectors, self.components, anchor))
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        unseen, n = allowed.copy(), len(allowed)
        rows, scores = np.zeros(0, int), np.zeros(0, anchor.dtype)
        depth = FIRST if len(up) + len(down) else n  # a null vector scores 0 with all
        read = 0
        while True:
            depth = min(depth, n)
            if len(up) + len(down):
                met = np.concatenate([self.order[read:depth, up].ravel(), self.order[n - depth:n - read, down].ravel()])
            else:
                met = np.arange(n)
            new = np.zeros(n, bool)
            new[met] = True
            new = np.flatnonzero(new & unseen)
            unseen[new] = False
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, vectors[new] @ anchor])
            bound = components[depth - 1, up] @ anchor[up] + components[n - depth, down] @ anchor[down]
            if depth == n or all(bound < self._wanted(scores, *window, k) for window in windows):
                break
            read, depth = depth, 2 * depth
        return [self._first(rows, scores, *window, k) for window in windows]

    @staticmethod
    def _wanted(scores: np.ndarray, low: float, high: float, k: int) -> float:
        """The score that an unseen vector needs at least to matter."""
        inside = scores[(scores >= low) & (scores <= high)]
        return np.sort(inside)[-k] if len(inside) >= k else low

    def _first(self, rows: np.ndarray, scores: np.ndarray, low: float, high: float, k: int) -> list:
        inside = np.flatnonzero((scores >= low) & (scores <= high))
        order = np.lexsort((self.ids[rows[inside]], -scores[inside]))[:k]
        return [(int(scores[i]), rows[i]) for i in inside[order]]


def _matrix(vectors: pd.Series) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors))), np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _asked(batches: Iterator[pd.DataFrame], answer: Callable[[SortedLists, tuple], list]) -> Iterator[pd.DataFrame]:
    """Answers of each part's vectors to its anchors, which come after them. Only
    the vectors of one part are held."""
    part, held, lists = None, [], None
    for batch in batches:
        for (key, asks), rows in batch.groupby(["key", "asks"], sort=False):
            if key != part:
                part, held, lists = key, [], None
            if not asks:
                held.append(rows)
            elif held:
                if lists is None:
                    whole = pd.concat(held)
                    lists = SortedLists(whole["vec_id"].to_numpy(np.int64), whole["label"].to_numpy(), _matrix(whole["vector"]))
                out = [hit for row in rows.itertuples(index=False) for hit in answer(lists, row)]
                yield pd.DataFrame(out, columns=[c.split()[0] for c in HITS.split(", ")]).astype(
                    {"positive_id": "Int64", "positive_score": "Int64"})


def _fitted(anchor: np.ndarray, lists: SortedLists) -> np.ndarray:
    """The anchor with as many components as the vectors; missing ones are 0."""
    width = lists.vectors.shape[1]
    return np.pad(anchor[:width], (0, max(0, width - len(anchor)))).astype(np.int64)


def _limited(score: int) -> int:
    return max(-2**63, min(2**63 - 1, score))


def _positives(k: int) -> Callable[[SortedLists, tuple], list]:
    def answer(lists: SortedLists, row: tuple) -> list:
        hits, = lists.best(_fitted(row.vector, lists), lists.ids != row.vec_id, [(-np.inf, np.inf)], k)
        return [(row.vec_id, 0, None, None, lists.ids[i], _limited(score)) for score, i in hits]

    return answer


def _negatives(k: int, lowest: int, highest: int) -> Callable[[SortedLists, tuple], list]:
    def answer(lists: SortedLists, row: tuple) -> list:
        scores = row.positive_scores.tolist()
        # The whole scores within the two percentages of each positive's.
        windows = [(-(-lowest * s // 100), highest * s // 100) for s in scores]
        allowed = (lists.labels != row.label) & (lists.ids != row.vec_id)
        found = lists.best(_fitted(row.vector, lists), allowed, windows, k)
        return [(row.vec_id, place, positive, own, lists.ids[i], _limited(score))
                for place, (positive, own, hits) in enumerate(zip(row.positive_ids, scores, found)) for score, i in hits]

    return answer


def _search(vectors: DataFrame, anchors: DataFrame, group: Column, answer: Callable, k: int) -> DataFrame:
    """The `k` best answers to each anchor and place. Anchors meet the vectors of
    their own `group`, which is dealt to as many parts as its size asks for."""
    sizes = vectors.groupBy(group.alias("group")).agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    sized = lambda table: table.withColumn("group", group).join(sizes, "group")
    key = F.concat_ws("/", F.col("group").cast("string"), F.col("part").cast("string")).alias("key")
    filed = sized(vectors).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    asking = sized(anchors).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = filed.select(key, F.lit(False).alias("asks"), *vectors.columns).unionByName(
        asking.select(key, F.lit(True).alias("asks"), *anchors.columns), allowMissingColumns=True)
    hits = rows.repartition("key").sortWithinPartitions("key", "asks").mapInPandas(lambda b: _asked(b, answer), HITS)
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(spark: SparkSession, vectors: DataFrame, anchors: DataFrame, positives: int = 5,
                   negatives: int = 3, lowest: int = 50, highest: int = 95) -> DataFrame:
    """For each anchor and each of its best `positives` of the same label, the
    best `negatives` of other labels whose score lies within `lowest` and
    `highest` per cent of the positive's: `anchor_id`, `positive_id`, `rank`
    (from 1), `negative_id`, `positive_score` and `negative_score`.

    Both tables hold `vec_id`, `label` and integer arrays `vector`. A score is the
    inner product with the anchor, ties go to the smaller id, and missing
    components count as 0. Rows with a null among these columns take no part; other
    columns play none. An anchor never meets rows of its own id. Repeated rows
    count as often as they occur, but of several anchors with one id only the
    first by label and vector is asked. Fewer rows give fewer results."""
    columns = ["vec_id", "label", "vector"]
    vectors, anchors = (t.select(*columns).dropna() for t in (vectors, anchors))
    anchors = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    own = _search(vectors, anchors, F.col("label"), _positives(positives), positives)
    listed = F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score")))  # at most `positives` of them
    own = stored(spark, own.groupBy(F.col("anchor_id").alias("vec_id")).agg(listed.alias("own")).select(
        "vec_id", F.col("own.vec_id").alias("positive_ids"), F.col("own.score").alias("positive_scores")), "positives")
    others = _search(vectors, anchors.join(own, "vec_id"), F.lit(0), _negatives(negatives, lowest, highest), negatives)
    return others.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                         "positive_score", F.col("score").alias("negative_score"))
