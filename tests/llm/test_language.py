"""Language prediction: held-out accuracy, mixed texts and the best path."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tripworks.llm import language
from tripworks.sources.tables import read_table


def test_held_out_accuracy(spark, sf001):
    labels = read_table(spark, sf001, "documents").select("doc_id", "lang")
    found = language.document_languages(spark, sf001).where("held_out").join(labels, "doc_id")
    right, rows = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 200 and right > 0.97


def made_up(spark):
    """Two invented Latin languages and one in Cyrillic letters."""
    chance, rows = random.Random(3), []
    for i in range(120):
        for lang, parts in (("aa", "ka lo mi tu".split()), ("bb", "ske pri vun gra".split()), ("cc", "да не ку".split())):
            rows.append((len(rows), " ".join("".join(chance.choices(parts, k=3)) for _ in range(40)), lang))
    return spark.createDataFrame([*rows, (None, None, "aa"), (1, "kalo", None)], "doc_id long, text string, lang string")


def test_mixed_and_odd_texts(spark):
    model = language.learn(made_up(spark))
    assert model.languages == ["aa", "bb", "cc"]
    text = "kalomi tukalo milotu kakami " * 5 + "skeprivun graskevun vunvunpri " * 5 + "дане куда"
    assert [s[2] for s in model.spans(text)][:2] == ["aa", "bb"]
    assert model.predict(text)[0] in ("aa", "bb") and model.predict("ДАНЕКУ ДАДА")[0] == "cc"
    for odd in (None, "", "123 !? _", "½ ² Ⅷ"):
        assert model.predict(odd) == ("und", 0.0)
    assert model.predict("ᚠᚢᚦ")[0] in model.languages
    assert language.learn(made_up(spark).limit(0)).predict("kalo") == ("und", 0.0)


def test_path_equals_all_paths(monkeypatch):
    chance = np.random.default_rng(2)
    monkeypatch.setattr(language, "SWITCH", 1.5)
    for _ in range(200):
        n = int(chance.integers(1, 7))
        scores = chance.normal(0, 2, (n, 3)).astype(np.float32)
        model = language.LanguageModel(["a", "b", "c"], np.zeros((1, 3)), {}, {str(i): i for i in range(n)}, scores)
        paths = np.stack(np.meshgrid(*[range(3)] * n, indexing="ij"), axis=-1).reshape(-1, n)
        value = lambda p: scores[np.arange(n), p].sum() - 1.5 * (np.diff(p) != 0).sum()
        assert abs(value(model.label_words([str(i) for i in range(n)])) - max(map(value, paths))) < 1e-4


def test_rejects_only_texts_without_language(spark):
    extra = spark.createDataFrame([(900, "42", "aa"), (901, None, "aa")], "doc_id long, text string, lang string")
    documents = made_up(spark).where("text is not null").union(extra)
    kept = language.with_known_language(documents)
    assert kept.columns == documents.columns and kept.count() == documents.count() - 2


def test_keeps_known_languages_only(spark):
    documents = made_up(spark).where("text is not null")
    # Made up for the test: the first three texts mix learned languages, the others are in none of them.
    mixed = ["kalomi tukalo skepri vungra данеку куне", "kalomi skepri данеку " * 20, "данеку " * 9 + "kalomi " * 9 + "vungra " * 9]
    foreign = ["zhyfex wodzhy fexwod " * 9, "λογος και νομος " * 9, "ᚠᚢᚦ ᚠᚢ " * 9, "語言文字 " * 9]
    extra = spark.createDataFrame([(1000 + i, t, None) for i, t in enumerate(mixed + foreign)], documents.schema)
    kept = language.with_known_language(documents.union(extra))
    assert {r.doc_id for r in kept.where("doc_id >= 1000").collect()} == {1000, 1001, 1002}
    assert kept.where("doc_id < 1000").count() == documents.count()


def test_reads_long_runs_to_their_end(spark):
    model = language.learn(made_up(spark))
    # Made up for the test: one run of letters that changes its language.
    text = "kalomitu" * 20 + "skeprivungra" * 40
    assert [s[2] for s in model.spans(text)] == ["aa", "bb"] and model.spans(text)[-1][1] == len(text)
    assert model.predict(text)[0] == "bb"


def test_learns_from_different_texts_of_every_language(spark):
    rows = made_up(spark).where("text is not null and (lang != 'bb' or doc_id < 10)")
    common = rows.where("doc_id = 0").crossJoin(spark.range(300)).drop("id")
    once, often = language.learn(rows), language.learn(rows.union(common))
    assert np.array_equal(once.weights, often.weights)
    assert language.learn(rows.union(common), most=30).languages == ["aa", "bb", "cc"]
    few = language._sampled(rows.union(common).where("lang is not null").select("text", "lang"), 30)
    assert few.where("lang = 'bb'").count() == 3 and few.count() < 60
