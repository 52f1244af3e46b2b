"""Personal data in texts: e-mail and network addresses, cards, phones,
accounts and identity numbers.

Regular expressions propose spans, checksums confirm them and words nearby
adjust their score. Searches are arranged so that very long runs of one
character take linear time. Spans are in code points, end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = BASE_KINDS + ("iban", "identity", "local_phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
IDENTITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"(?<![0-9+-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])")
#: Words that speak for a kind when they stand near a span, in four languages.
CONTEXT = {
    "email": r"e-?mail|contact|courriel|correo|kontakt",
    "ip": r"ip|host|server|address|adresse|servidor",
    "card": r"card|visa|credit|carte|karte|tarjeta",
    "phone": r"phone|call|tel|mobile|fax|telefon|téléphone|teléfono",
    "iban": r"iban|account|bank|konto|compte|cuenta",
    "identity": r"ssn|social security|identity|id number|passport",
    "local_phone": r"phone|call|tel|mobile|fax|telefon|téléphone|teléfono",
}
NEAR = {kind: re.compile(rf"\b(?:{words})\b", re.I) for kind, words in CONTEXT.items()}
#: Score without and with such a word; spans under `LEAST_SCORE` are dropped.
SCORES = {"email": (0.9, 1.0), "ip": (0.6, 0.9), "card": (0.7, 1.0), "phone": (0.7, 0.95),
          "iban": (0.8, 1.0), "identity": (0.3, 0.9), "local_phone": (0.3, 0.8)}
LEAST_SCORE, REACH = 0.5, 40


def luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """The check digits of international bank accounts."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _account(text: str) -> int:
    """Length of the longest account number that the groups of `text` begin with."""
    while len(text) >= 15 and not mod97(text.replace(" ", "")):
        text = text.rpartition(" ")[0]
    return len(text) if len(text) >= 15 else 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        # Without separators removed, 19 digits span at most 37 characters.
        if 14 <= len(m[0]) <= 37 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    phones = [m.span() for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    yield from (("phone", *span) for span in phones)
    for m in IBAN.finditer(text):
        if length := _account(m[0]):
            yield "iban", m.start(), m.start() + length
    yield from (("identity", *m.span()) for m in IDENTITY.finditer(text))
    for m in LOCAL_PHONE.finditer(text):
        if not any(start < m.end() and m.start() < end for start, end in phones):
            yield "local_phone", *m.span()


def find_personal_data(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) by start and then kind; none for null."""
    found = []
    for kind, start, end in _proposals(text or ""):
        near = NEAR[kind].search(text, max(0, start - REACH), start) or NEAR[kind].search(text, end, end + REACH)
        score = SCORES[kind][bool(near)]
        if score >= LEAST_SCORE:
            found.append((start, KINDS.index(kind), end, score))
    return [(KINDS[k], start, end, score) for start, k, end, score in sorted(found)]


def personal_data_spans(text: Column) -> Column:
    """Array of (kind, start, end, score) for each whole text; empty for null."""
    @F.pandas_udf("array<struct<kind string, start int, end int, score double>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "score"), s)) for s in find_personal_data(t)]
                          for t in texts], dtype=object)

    return find(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts and spans of the four base kinds and
    all spans. Null and empty texts have none; repeated rows are reported each."""
    found = read_table(spark, root, "documents").select(
        "doc_id", personal_data_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))
