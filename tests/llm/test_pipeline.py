"""Which documents the pipeline keeps, and what they say. All texts are made up."""

from __future__ import annotations

import base64
import os
from collections import defaultdict

import numpy as np
import tiktoken

import corpus_pipeline
from tripworks.llm.chunks import PATTERN


def texts_of(pieces):
    lines = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb")
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = defaultdict(bytes)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        ids[p.doc_id] += bytes(p.ids)
    return {doc: library.decode(np.frombuffer(all_, "<u4")[:-1].tolist()) for doc, all_ in ids.items()}


def test_kept_documents(spark, tmp_path):
    chance = np.random.default_rng(4)
    sounds = {"aa": "ka lo mi tu na".split(), "bb": "skre vun pri gask del".split()}

    def text(language, words):
        return " ".join("".join(chance.choice(sounds[language], 3)) for _ in range(words))

    rows = {i: text("aa" if i % 2 else "bb", 90) for i in range(60)}
    shared = text("aa", 40)
    rows |= {100: rows[7] + " kalomi", 101: "12 345 ½ ...", 102: None,
             103: f"def f(x):\n    return {text('aa', 30)}\n{shared}\n\tkalo", 104: f"{text('aa', 30)} {shared}",
             105: f"{text('bb', 30)} password = 'made0up0' gaskdel"}
    names = "doc_id long, text string, lang string, source string, n_chars long, id int, hash string, text_hash int"
    spark.createDataFrame([(i, t, None if i > 99 else "aa" if i % 2 else "bb", "s", len(t or ""), 1, "h", 2)
                           for i, t in rows.items()], names).write.parquet(str(tmp_path / "documents.parquet"))
    got = texts_of(corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert set(got) == set(rows) - {100, 101, 102}
    assert all(got[i] == rows[i] for i in range(60))
    assert got[103] == rows[103].replace(f"{shared}\n\t", "") and got[104] == rows[104].replace(shared, "")
    assert got[105] == rows[105].replace("password = 'made0up0", "[SECRET]")


def test_no_documents(spark, tmp_path):
    names = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], names).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
