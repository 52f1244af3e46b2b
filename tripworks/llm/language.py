"""Language of texts, word by word.

The scripts of a word narrow the candidates, letter sequences score it under
each of them, and a Viterbi path with a price for switching labels the spans of
mixed texts. A text's language is the one with most letters. Everything is
learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.sources.tables import read_table

UNKNOWN = "und"
#: Letters of a word at most; longer runs, as in text without spaces, make several words.
LETTERS = 30
WORD = re.compile(rf"[^\W\d_]{{1,{LETTERS}}}")
#: First and last code point of the scripts told apart.
SCRIPTS = {
    "latin": ((0x41, 0x24F), (0x1E00, 0x1EFF)), "greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x400, 0x52F),), "armenian": ((0x530, 0x58F),), "hebrew": ((0x590, 0x5FF),),
    "arabic": ((0x600, 0x77F),), "devanagari": ((0x900, 0x97F),), "bengali": ((0x980, 0x9FF),),
    "tamil": ((0xB80, 0xBFF),), "thai": ((0xE00, 0xE7F),), "georgian": ((0x10A0, 0x10FF),),
    "kana": ((0x3040, 0x30FF),), "han": ((0x3400, 0x9FFF),), "hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
}
#: Buckets for letter sequences; labelled documents used at most; price of a switch.
BUCKETS, MOST_LABELLED, SWITCH = 2**16, 40_000, 12.0
#: Multipliers that mix the bytes of a word.
_POWERS = np.cumprod(np.full(4 * LETTERS + 2, 0x9E3779B97F4A7C15, dtype=np.uint64))
#: Words whose scores a task keeps before it starts anew, and words scored at once.
MOST_WORDS, WORDS_AT_ONCE = 150_000, 5_000
#: A word says at most this much for one language over another.
MOST_PER_WORD = 6.0
#: Share of a language's letters below which it does not count as using a script.
LEAST_SCRIPT_SHARE = 0.001
#: Where a language begins to recognise a word, between letters by chance (0)
#: and its own texts (1). Words of close relatives can pass.
RECOGNISED = 0.8


@cache
def script_of(letter: str) -> str:
    point = ord(letter)
    return next((s for s, ranges in SCRIPTS.items() if any(a <= point <= b for a, b in ranges)), "other")


def letter_sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and their sequences of two to four bytes, and for
    each bucket the place of its word."""
    joined = "^" + "$^".join(words) + "$"
    data = np.frombuffer(joined.encode(), np.uint8).astype(np.uint64)
    starts = np.flatnonzero(data == ord("^"))
    word = np.repeat(np.arange(len(words)), np.diff(starts, append=len(data)))
    codes = [np.add.reduceat(data * _POWERS[np.arange(len(data)) - starts[word]], starts)]
    places, sequence = [np.arange(len(words))], data
    for n in (1, 2, 3):
        sequence = sequence[:-1] << np.uint64(8) | data[n:]
        inside = word[n:] == word[:-n]
        codes.append(sequence[inside])
        places.append(word[n:][inside])
    return (np.concatenate(codes) * _POWERS[1] >> np.uint64(48)).astype(np.intp), np.concatenate(places)


@dataclass
class LanguageModel:
    """`weights[bucket, language]` and the languages of each script. `common` is
    what all languages share of a bucket's weight, and `least` the weight a
    sequence of a language's words has at least on average."""

    languages: list[str]
    weights: np.ndarray
    scripts: dict[str, np.ndarray]
    words: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray | None = None
    common: np.ndarray | None = None
    least: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"words": {}, "scores": None}

    def _add(self, words: list[str]) -> None:
        """Scores new words, which are kept for later texts."""
        bucket, place = letter_sequences(words)
        score = np.stack([np.bincount(place, w, len(words)) for w in self.weights[bucket].T], axis=1)
        every = np.ones(len(self.languages), dtype=bool)
        scripts = [self.scripts.get(script_of(w[0])) for w in words]
        allowed = np.array([every if s is None else s for s in scripts])
        # Nobody recognises a word in a script that no language uses.
        fits = score + np.bincount(place, self.common[bucket], len(words))[:, None] >= np.outer(np.bincount(place), self.least)
        recognised = (fits & allowed).any(axis=1) & [s is not None for s in scripts]
        score = np.where(allowed, score, score.min(axis=1, keepdims=True) - MOST_PER_WORD)
        score = np.maximum(score - score.max(axis=1, keepdims=True), -MOST_PER_WORD)
        first = len(self.words)
        if self.scores is None or first + len(words) > len(self.scores):
            more = np.empty((max(1024, first, len(words)), len(self.languages) + 1), dtype=np.float32)
            self.scores = more if self.scores is None else np.concatenate([self.scores, more])
        self.scores[first:first + len(words)] = np.column_stack([score, recognised])
        self.words.update(zip(words, range(first, first + len(words))))

    def _rows(self, words: list[str]) -> np.ndarray:
        """Each word's score in all languages, and whether any recognises it."""
        if len(self.words) > MOST_WORDS:
            self.words, self.scores = {}, None
        rows = list(map(self.words.get, words))
        if None in rows:
            for new in batched(dict.fromkeys(w for w, at in zip(words, rows) if at is None), WORDS_AT_ONCE):
                self._add(list(new))
            rows = list(map(self.words.get, words))
        return self.scores[rows]

    def label_words(self, words: list[str]) -> np.ndarray:
        """Index of each word's language on the best path."""
        scores = self._rows(words)[:, :len(self.languages)]
        total = scores.sum(axis=0)
        best = int(total.argmax())
        # A path that has m runs in other languages switches m times at least, or
        # m - 1 times if it never uses the best one. If no run gains a switch, and
        # a first and a last one don't together, the path never leaves the best.
        ahead = np.cumsum(scores - scores[:, [best]], axis=0, dtype=np.float64)
        lowest = np.minimum(np.minimum.accumulate(ahead, axis=0), 0)
        at_ends = max(ahead.max(), 0) + (ahead[-1] - lowest[-1]).max()
        if (ahead - lowest).max() <= SWITCH and at_ends <= SWITCH:
            return np.full(len(words), best)
        first, *rest = scores.tolist()
        state, came = first, []
        for row in rest:
            top = max(state)
            best, moved = state.index(top), top - SWITCH
            came.append([i if v >= moved else best for i, v in enumerate(state)])
            state = [(v if v >= moved else moved) + s for v, s in zip(state, row)]
        path = [state.index(max(state))]
        for step in reversed(came):
            path.append(step[path[-1]])
        return np.array(path[::-1])

    def _words(self, text: str | None) -> list[str]:
        """Words of a text with at least one letter; numerals alone are none."""
        words = WORD.findall((text or "").lower()) if self.languages else []
        return words if any(c.isalpha() for w in words for c in w) else []

    def spans(self, text: str | None) -> list[tuple[int, int, str]]:
        """(start, end, language) of the stretches of one language."""
        found = list(WORD.finditer((text or "").lower())) if self.languages else []
        out: list[tuple[int, int, str]] = []
        for match, k in zip(found, self.label_words([m[0] for m in found]) if found else ()):
            language = self.languages[k]
            begin = out.pop()[0] if out and out[-1][2] == language else match.start()
            out.append((begin, match.end(), language))
        return out

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language with most letters and its share of them."""
        words = self._words(text)
        if not words:
            return UNKNOWN, 0.0
        letters = np.bincount(self.label_words(words), [len(w) for w in words], len(self.languages))
        return self.languages[int(letters.argmax())], float(letters.max() / letters.sum())

    def recognised(self, text: str | None) -> float:
        """Share of the letters in words that any of the languages recognises."""
        words = self._words(text)
        return float(np.average(self._rows(words)[:, -1], weights=[len(w) for w in words])) if words else 0.0


def _sampled(texts: DataFrame, most: int) -> DataFrame:
    """Different texts of each language, about `most` in all, chosen by their
    hash. Languages get equal parts; what a small one leaves goes to the others."""
    hashed = texts.select("lang", F.xxhash64("text").alias("hash")).distinct()
    sizes = hashed.groupBy("lang").count().orderBy("count", "lang").collect()
    spare, left = F.lit(False), most
    for i, (lang, size) in enumerate(sizes):
        part = min(size, left // (len(sizes) - i))
        left -= part
        if part < size:
            spare |= (F.col("lang") == lang) & (F.pmod(F.xxhash64("text"), F.lit(10**9)) >= 10**9 * part // size)
    return texts.where(~spare).dropDuplicates(["lang", "text"])


def learn(labelled: DataFrame, most: int = MOST_LABELLED) -> LanguageModel:
    """A model from rows with `text` and `lang`, of which about `most` different
    ones are used at most. Null labels and texts teach nothing."""
    usable = _sampled(labelled.where("lang is not null and text is not null").select("text", "lang"), most)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, Counter] = defaultdict(Counter)
        buckets: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS))
        letters: dict[str, Counter] = defaultdict(Counter)

        def fold(lang: str) -> None:
            for some in batched(seen.pop(lang).items(), WORDS_AT_ONCE):
                bucket, place = letter_sequences([w for w, _ in some])
                buckets[lang] += np.bincount(bucket, np.array([n for _, n in some])[place], BUCKETS)
                for word, n in some:
                    letters[lang][script_of(word[0])] += n * len(word)

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                seen[lang].update(WORD.findall(text.lower()))
                if len(seen[lang]) > 20 * WORDS_AT_ONCE:
                    fold(lang)
        for lang in list(seen):
            fold(lang)
        for lang, sums in buckets.items():
            used = np.flatnonzero(sums)
            yield pd.DataFrame({"lang": lang, "script": "", "bucket": used, "n": sums[used].astype(int)})
            yield pd.DataFrame({
                "lang": lang, "script": list(letters[lang]), "bucket": -1, "n": list(letters[lang].values())})

    # At most BUCKETS rows a language come back, however many documents there are.
    counts = usable.mapInPandas(count, "lang string, script string, bucket int, n long").groupBy(
        "lang", "script", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), dtype=np.float32), {})
    place = {language: i for i, language in enumerate(languages)}
    seen = np.full((BUCKETS, len(languages)), 0.5)
    letters: dict[str, np.ndarray] = {}
    for lang, script, bucket, n in counts.itertuples(index=False):
        if bucket >= 0:
            seen[bucket, place[lang]] += n
        else:
            letters.setdefault(script, np.zeros(len(languages)))[place[lang]] = n
    total = sum(letters.values(), np.ones(len(languages)))
    scripts = {s: n / total >= LEAST_SCRIPT_SHARE for s, n in letters.items()}
    weights = np.log(seen / seen.sum(axis=0))
    # New texts of a language meet each sequence as if it had been seen once less.
    again = np.log(np.maximum(seen - 1, 0.5) / seen.sum(axis=0))
    own, chance = np.average(again, axis=0, weights=seen - 0.5), weights.mean(axis=0)
    common = weights.mean(axis=1)
    weights -= common[:, None]
    return LanguageModel(
        languages, weights.astype(np.float32), {s: a for s, a in scripts.items() if a.any()},
        common=common.astype(np.float32), least=chance + RECOGNISED * (own - chance))


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of `lang_pred` and `score` for each whole text."""
    # A broadcast model, of fixed size, keeps its word scores from task to task.
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang_pred string, score double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)


def held_out() -> Column:
    """Documents that no model learns from: a quarter, by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document. `und` stands for null texts and
    texts without a letter. Documents without an id are not held out."""
    documents = read_table(spark, root, "documents")
    model = learn(documents.where(~held_out()))
    return documents.select("doc_id", held_out().alias("held_out"), language_of(
        F.col("text"), model).alias("found")).select("doc_id", "held_out", "found.*")


def with_known_language(documents: DataFrame) -> DataFrame:
    """Documents written in languages learned from their labels, one or several:
    at least half of the letters are in words that one of them recognises."""
    shared = SparkSession.active().sparkContext.broadcast(learn(documents.where(~held_out())))

    @F.pandas_udf("double")
    def recognised(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.recognised(t) for t in texts], dtype=float)

    return documents.where(recognised("text") >= 0.5)
