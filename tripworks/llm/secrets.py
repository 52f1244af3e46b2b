"""Secrets in texts: passwords, access keys and tokens.

All rules are compiled into one deterministic byte automaton (see
`automaton`), so a text is read once for all of them. Where the pass reports
the end of a match, the rule's own small automata find its start and its
longest end. Spans are in code points, end exclusive, and never overlap
within a kind.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.llm.automaton import combine
from tripworks.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern` with fewer than `least` characters are dropped;
    with `value` only what follows the first `:` or `=` is counted. `rest` gives a
    match of an opening line its true end."""

    kind: str
    pattern: str
    least: int = 1
    either_case: bool = False
    value: bool = False
    rest: Callable[[bytes, int], int] | None = None


_END_OF_KEY = re.compile(rb"-----END [A-Z ]*PRIVATE KEY-----")
#: Header lines and runs of Base64 that follow the first line of a key.
_KEY_BODY = re.compile(rb"(?:\s+[A-Za-z0-9-]+:[^\n]*(?=\n))*(?:\s+[A-Za-z0-9+/=]{16,})*(?:\s+[A-Za-z0-9+/]+={1,2})?")


def _end_of_key(data: bytes, at: int) -> int:
    """Where the private key whose first line ends at `at` ends: with its last
    line or, if that is missing before the next key, with its last Base64."""
    following = data.find(b"-----BEGIN ", at)
    last = _END_OF_KEY.search(data, at, following if following >= 0 else len(data))
    return (last or _KEY_BODY.match(data, at)).end()


#: A rule's matches must reach their first possible end in order of their starts.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]+""",
         least=6, either_case=True, value=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("platform", r"(gh[pousr]_|xox[abprs]-|glpat-|sk_live_)[A-Za-z0-9_-]+", least=24),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_.-]+", least=40),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", rest=_end_of_key),
)
BASE_KINDS = ("assign", "access", "hex")


class SecretFinder:
    """Finds the spans of all rules. The automata are compiled once, on the
    driver, and travel to the tasks as arrays."""

    def __init__(self, rules: tuple[Rule, ...] = RULES) -> None:
        patterns, fold = [r.pattern for r in rules], [r.either_case for r in rules]
        self.rules = rules
        self.automata = [combine(patterns, fold, anywhere=True)]
        for p, f in zip(patterns, fold):
            self.automata += [combine([p], [f], anywhere=False, backwards=True),
                              combine([p], [f], anywhere=False)]

    @cached_property
    def _starts(self) -> list[list]:
        return [a.rows()[0] for a in self.automata]

    def __getstate__(self) -> dict:
        return {"rules": self.rules, "automata": self.automata}

    def __call__(self, text: str | None) -> list[tuple[str, int, int]]:
        """(kind, start, end) of every secret, by start and then rule order."""
        if not text:
            return []
        data = text.encode()
        row, *each = self._starts
        ends, spans = [0] * len(self.rules), []
        for i, b in enumerate(data, 1):
            row = row[b]
            if row[256]:
                for k, rule in enumerate(self.rules):
                    if row[256] >> k & 1 and i > ends[k]:
                        # Backwards to the start, not into the match before.
                        size = _longest(each[2 * k], reversed(memoryview(data)[ends[k]:i]))
                        if not size:
                            continue
                        start = i - size
                        ends[k] = start + _longest(each[2 * k + 1], memoryview(data)[start:])
                        if rule.rest:
                            ends[k] = rule.rest(data, ends[k])
                        match = data[start:ends[k]]
                        if (_value_length(match) if rule.value else len(match)) >= rule.least:
                            spans.append((start, k, ends[k]))
        spans.sort()
        if len(data) != len(text):
            points = [len(data[:s].decode()) for s, _, _ in spans]
            spans = [(p, k, p + len(data[s:e].decode())) for p, (s, k, e) in zip(points, spans)]
        return [(self.rules[k].kind, s, e) for s, k, e in spans]


@cache
def default_finder() -> SecretFinder:
    return SecretFinder()


def _longest(row: list, data) -> int:
    """Length of the longest match at the start of `data`; 0 without one."""
    found = 0
    for n, b in enumerate(data, 1):
        row = row[b]
        if row[256] > 0:
            found = n
        elif row[256] < 0:
            break
    return found


def _value_length(match: bytes) -> int:
    after = match[min(i for i in (match.find(b":"), match.find(b"=")) if i >= 0) + 1:].lstrip(b" ")
    return len(after) - (after[:1] in (b'"', b"'"))


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end) for each whole text; empty for null."""
    finder = default_finder()

    @F.pandas_udf("array<struct<kind string, start int, end int>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in finder(t)]
                          for t in texts], dtype=object)

    return find(text)


def joined(spans: Column) -> Column:
    """`kind:start:end` of each span, joined by commas."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(documents: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Documents with every secret in `text` replaced by `mask`; texts without
    one, nulls included, stay as they are. `n_chars` follows the new text."""
    finder = default_finder()

    @F.pandas_udf("string")
    def cut(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            parts, at = [], 0
            for _, start, end in finder(text):
                if end <= at:
                    continue
                if start >= at:
                    parts += [text[at:start], mask]
                at = end
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pd.Series(out, dtype=object)

    changed = documents.withColumn("text", cut("text"))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.coalesce(
            F.length("text").cast(kind), F.col("n_chars")))
    return changed


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts and spans of the three base kinds and all
    spans. Null and empty texts have none; repeated rows are reported each."""
    found = read_table(spark, root, "documents").select(
        "doc_id", secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
