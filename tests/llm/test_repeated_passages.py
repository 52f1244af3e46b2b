"""Removed passages against a count of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from tripworks.llm import repeated_passages


def expected(rows):
    words = [(t or "").encode().split() for _, t in rows]
    windows = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    out = Counter()
    for (doc, _), w in zip(rows, words):
        gone = {i + j for i in range(len(w) - 34) if windows[tuple(w[i:i + 35])] > 1 for j in range(35)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        out[doc, len(w), len(gone), hashlib.sha256(kept).hexdigest()] += 1
    return out


def corpus():
    chance = random.Random(8)
    vocabulary = [f"w{i}" for i in range(200)] + ["É", "\x1c", "a"]
    passages = [chance.choices(vocabulary, k=k) for k in (34, 35, 36, 60, 120)]
    texts = [None, "", "a b", "a " * 34, "a " * 35, "b " * 36, "x y " * 40]
    for _ in range(150):
        words = []
        for _ in range(chance.randint(1, 3)):
            words += chance.choices(vocabulary, k=chance.randint(0, 60)) + chance.choice([[], *passages])
        texts.append(chance.choice([" ", "\n", "  "]).join(words))
    texts += [texts[-1]] * 30
    rows = list(enumerate(texts))
    return rows + [rows[20], rows[21], (None, texts[22]), (5, texts[23])]


@pytest.mark.parametrize("sampled", [repeated_passages.SAMPLED, 1])
def test_removed_words(spark, tmp_path, monkeypatch, sampled):
    monkeypatch.setattr(repeated_passages, "SAMPLED", sampled)
    rows = corpus()
    spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, passages int").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = repeated_passages.document_passages(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, got)) == expected(rows)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.without_repeats(spark, empty).collect() == []


def test_documents_without_their_repeats(spark):
    passage = " ".join(f"p{i}" for i in range(40))
    code = "def f(x):\n    return x\n\n"
    rows = [(1, f"{code}é  {passage}\n\tend"), (2, passage), (3, "left\nalone"), (4, None)]
    names = "id int, hash string, passages string, text_hash int, stop int, `a.b` int"
    frame = spark.createDataFrame([(i, t, len(t or ""), 1, "h", "p", 2, 3, 4) for i, t in rows],
                                  f"doc_id long, text string, n_chars long, {names}")
    got = repeated_passages.with_unique_text(spark, frame)
    assert got.dtypes == frame.dtypes and {r[3:] for r in got.collect()} == {(1, "h", "p", 2, 3, 4)}
    assert sorted(r[:3] for r in got.collect()) == [
        (1, f"{code}é  end", len(code) + 6), (3, "left\nalone", 10), (4, None, 0)]


@pytest.mark.parametrize("last", [("x20269199", "x36478374"), ("x18671952", "x45125530"), ("x42709360", "x6933365")])
def test_keeps_passages_that_differ_in_one_word(spark, last):
    """The hashes of these passages agree in their lower 48 bits."""
    rows = [(i, " ".join([*(f"w{j}" for j in range(34)), word])) for i, word in enumerate(last)]
    got = repeated_passages.without_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r.n_removed for r in got.select("passages.*").collect()] == [0, 0]
