"""Personal data against plain regular expressions, on numbers and addresses
made up here."""

from __future__ import annotations

import random
import re
import time

from tripworks.llm.personal_data import BASE_KINDS, document_personal_data, find_personal_data, luhn, mod97


def digits(t):
    return re.sub("[^0-9]", "", t)


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 14 <= len(digits(t)) <= 19 and luhn(digits(t))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= len(digits(t)) <= 15),
}


def expected(text):
    found = [(m.start(), i, kind, m.end()) for i, (kind, (rule, keeps)) in enumerate(BASE.items())
             for m in re.finditer(rule, text or "") if keeps(m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_base_kinds_equal_regular_expressions():
    pieces = ["a", "b.c", "@", "@", ".", ".", "-", " ", "+1", "(", ")", "555", "12", "0", "255", "256", "4111 1111 1111 1111",
              "4111111111111111", "é", "\n", "x@y.z", "1.2.3.4", "0000000"]
    chance = random.Random(3)
    for _ in range(30000):
        text = "".join(chance.choices(pieces, k=chance.randint(0, 14)))
        assert [s[:3] for s in find_personal_data(text) if s[0] in BASE_KINDS] == expected(text), text


def test_checksums_and_context():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB83WEST12345698765432")
    kinds = lambda t: [(s[0], s[3]) for s in find_personal_data(t)]
    assert kinds("IBAN GB82 WEST 1234 5698 7654 32.") == [("iban", 1.0)]
    assert [s[:3] for s in find_personal_data("IBAN BE68 5390 0754 7034 IS MINE")] == [("iban", 5, 24)]
    assert [s[0] for s in find_personal_data("call +1 (974) 555-3436")] == ["phone"]
    assert kinds("call 555-123-4567") == [("local_phone", 0.8)] and kinds("part 555-123-4567") == []


def test_very_long_runs_take_linear_time():
    start = time.process_time()
    for text in ("a" * 10**6, "1" * 10**6, "+1" + " " * 10**6, "1." * 500_000, "a@" * 300_000, "1 " * 500_000):
        find_personal_data(text)
    assert time.process_time() - start < 20


def test_documents_with_nulls(spark, tmp_path):
    texts = [None, "", "é a@b.co 1.2.3.4", "+1 (974) 555-3436"]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(None, texts[2], 7)]
    spark.createDataFrame(rows, "doc_id long, text string, n_email int").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    assert {i: r.spans for i, r in got.items()} == {
        i: ",".join(f"{k}:{s}:{e}" for k, s, e in expected(t)) for i, t, _ in rows}
    assert (got[2].n_email, got[2].n_ip, got[3].n_phone, got[0].n_card) == (1, 1, 1, 0)
