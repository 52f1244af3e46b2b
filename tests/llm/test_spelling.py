"""Near words, forms and roots against all pairs of words."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tripworks.llm import spelling


def neighbours(word, alphabet):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in alphabet)
        if i < len(word):
            yield word[:i] + word[i + 1:]
            yield from (word[:i] + c + word[i + 1:] for c in alphabet if c != word[i])


def expected(texts):
    runs = re.findall("[a-zÀ-ÿ]+", " ".join(re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts))
    n = {w: k for w, k in Counter(runs).items() if len(w) >= 5 and k >= 3}
    alphabet = {c for w in n for c in w}
    near = {w: {v for v in neighbours(w, alphabet) if v in n and v != w} for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: f for w, f in form.items() if n[f] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def variants(spark, texts, **columns):
    rows = [(t, *columns.values()) for t in texts]
    documents = spark.createDataFrame(rows, ", ".join(["text string", *(f"{c} string" for c in columns)]))
    rows = [tuple(r) for r in spelling.spelling_variants(spark, documents).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("block", [1024, 8])
def test_variants_of_invented_words(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "COUNTED", 50)
    chance = np.random.default_rng(5)
    words = ["".join(chance.choice(list("abé"), chance.integers(4, 9))) for _ in range(250)]
    texts = [" ".join(chance.choice(words, chance.integers(0, 60), p=None)).title() + "-Über3x!" for _ in range(150)]
    texts += ["hello " * 40 + "helloo " * 9 + "hellooo " * 4 + "ÉCOLES " * 3 + "écoles " * 3, None, "", "1 ²", "aaaaa" * 5000]
    got = variants(spark, texts, word="n", near="x", n="y")
    assert got == expected(texts)
    assert ("hellooo", "helloo", "hello", 4, 1, 9) in got and len(got) > 100


def test_no_words(spark):
    assert variants(spark, []) == set() == variants(spark, [None, "a b c"])


def test_one_edit():
    words = ["abcde", "abcd", "abcdee", "bacde", "abxde", "abcdf", "", "a", "abcdefg"]
    alphabet = set("".join(words))
    for a, b in combinations(words, 2):
        assert spelling.one_edit_apart(a, b) == spelling.one_edit_apart(b, a) == (b in set(neighbours(a, alphabet)))
    assert not spelling.one_edit_apart("abc", "abc")
