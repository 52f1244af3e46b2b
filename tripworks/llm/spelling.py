"""Groups the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Such a pair shares its first or its last half, so words are dealt to
groups by length and by each half. Within a group, the product of the words'
letter counts gives all squared distances between them at once: one edit changes
them by at most two. The few pairs that stay within that are compared letter by
letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.llm.components import stored

RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Shortest word, fewest occurrences, and how much more common a form must be.
SHORTEST, FEWEST, DOMINANT = 5, 3, 2
#: Different words that a task counts before it passes them on.
COUNTED = 200_000
#: Larger groups are cut into blocks of about this many words.
BLOCK = 1024
#: Letters are counted in this many classes by code point. Letters that share a
#: class only bring words closer, so no near pair is missed.
CLASSES = 64


def ascii_lower(text: str) -> str:
    """Lower-cases A to Z and nothing else."""
    return text.encode().lower().decode()


def word_counts(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """`word` and `n`, its occurrences in all whole texts. A null text has none."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()

        def part() -> pd.DataFrame:
            words = [w for w in seen if len(w) >= shortest]
            return pd.DataFrame({"word": words, "n": [seen[w] for w in words]}).astype({"word": object, "n": "int64"})

        for batch in batches:
            for text in batch["text"]:
                if text:
                    seen.update(RUN.findall(ascii_lower(text)))
                    if len(seen) > COUNTED:
                        yield part()
                        seen.clear()
        yield part()

    return documents.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letter_counts(words: list[str]) -> np.ndarray:
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) % CLASSES
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(row * CLASSES + letters, minlength=len(words) * CLASSES).reshape(-1, CLASSES).astype(np.float32)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter makes `a` into `b`."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def _near_in_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Near pairs, in both directions, of groups that come one after the other."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if not len(rows):
            continue
        starts = np.flatnonzero((rows["group"] != rows["group"].shift()).to_numpy())
        held = rows.iloc[starts[-1]:]
        yield _near_pairs(rows, starts)
    if held is not None:
        yield _near_pairs(held, np.array([0, len(held)]))


def _near_pairs(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    """Near pairs of the groups between each start and the next."""
    words, n = rows["word"].tolist(), rows["n"].tolist()
    size, tail, part = (rows[c].to_numpy() for c in ("size", "tail", "part"))
    split = rows["split"].to_numpy()
    counts = _letter_counts(words)
    squares = (counts * counts).sum(axis=1)
    out = []
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a < 2:
            continue
        block = counts[a:b]
        close = squares[a:b, None] + squares[a:b] - 2 * block @ block.T <= 2
        # Pairs of two longer words belong to the groups of their own length,
        # pairs within a block to the group of that block alone.
        longer = np.array([len(w) for w in words[a:b]]) > size[a]
        close &= ~(longer[:, None] & longer)
        if split[a]:
            close &= part[a:b, None] != part[a:b]
        for i, j in zip(*np.nonzero(np.triu(close, 1))):
            x, y = words[a + i], words[a + j]
            half = size[a] // 2
            # A pair that shares both halves counts in the group of the first.
            if one_edit_apart(x, y) and not (tail[a] and x[:half] == y[:half]):
                out += [(x, y, n[a + j]), (y, x, n[a + i])]
    return pd.DataFrame(out, columns=["word", "near", "near_n"]).astype({"word": object, "near": object, "near_n": "int64"})


def near_words(words: DataFrame) -> DataFrame:
    """`word`, `near` and `near_n` for every word of `words` (`word`, `n`, no
    word twice) and each of its near words."""
    length = F.char_length("word")
    # As one of the shorter words of its groups, and as one of the longer.
    sized = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"))
    sides = sized.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("tail"))
    half = F.floor(F.col("size") / 2).cast("int")
    shared = F.when(F.col("tail"), F.expr("right(word, size - size div 2)")).otherwise(F.substring("word", F.lit(1), half))
    keyed = sides.withColumn("half", shared)
    keys = ["size", "tail", "half"]
    large = keyed.groupBy(*keys).count().where(F.col("count") > BLOCK).select(
        *keys, F.ceil(F.col("count") / BLOCK).cast("int").alias("parts"))
    dealt = keyed.join(large, keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    # Every two blocks of a group meet in one place, wherever that is.
    group = F.concat_ws("/", "size", "tail", F.least("part", "other"), F.greatest("part", "other"), "half")
    # A block also meets itself; its words stay apart from those of pairs of blocks.
    met = dealt.select(group.alias("group"), "word", "n", "size", "tail", "part", (F.col("part") != F.col("other")).alias("split"))
    return met.repartition("group").sortWithinPartitions("group").mapInPandas(
        _near_in_groups, "word string, near string, near_n long")


def _roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """`word` and `root`, the end of its chain of forms. Each round doubles the
    steps taken, and a chain is short: its words get ever more common."""
    links = stored(spark, forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.join(ahead, "root", "left")
        if moved.where("next IS NOT NULL").isEmpty():
            return links
        links = stored(spark, moved.select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def spelling_variants(spark: SparkSession, documents: DataFrame, shortest: int = SHORTEST,
                      fewest: int = FEWEST, dominant: float = DOMINANT) -> DataFrame:
    """Every word of the `text`s with at least `shortest` letters and `fewest`
    occurrences `n`: how many near words it has (`n_near`), its `form`, and the
    `root` at the end of its chain of forms, the word itself if it has none.

    A form is the most common near word, the first in code-point order of
    several, if it occurs at least `dominant` times as often; else null. Letters
    are A to Z, lower-cased, and those from U+00C0 to U+00FF as they stand.
    Other columns play no part; repeated rows count as often as they occur, and
    no texts give no words."""
    words = stored(spark, word_counts(documents, shortest).where(F.col("n") >= fewest), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= dominant * F.col("n")
    forms = stored(spark, words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n")), "spelling-forms")
    return forms.join(_roots(spark, forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
