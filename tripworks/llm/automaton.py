"""Byte automata for many regular expressions at once.

`combine` turns rule patterns into one deterministic automaton by subset
construction and minimises it, so that a text is scanned for all rules in a
single pass over its bytes. Patterns use ASCII literals, escapes, classes,
groups, alternatives and the repeats `?`, `*`, `+`, `{m}`, `{m,}`, `{m,n}`.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np

ANY = (1 << 256) - 1


def _parse(pattern: str):
    """Syntax tree of a pattern: ('set', byte mask), ('cat'|'alt', parts) or
    ('rep', part, least, most or None)."""
    at = 0

    def byte_of(c: str) -> int:
        if ord(c) > 127:
            raise ValueError(f"patterns are ASCII: {pattern!r}")
        return ord(c)

    def char_class():
        nonlocal at
        negated = pattern[at] == "^"
        at += negated
        mask, first = 0, True
        while first or pattern[at] != "]":
            first = False
            at += pattern[at] == "\\"
            low = high = byte_of(pattern[at])
            at += 1
            if pattern[at] == "-" and pattern[at + 1] != "]":
                high = byte_of(pattern[at + 1])
                at += 2
            for b in range(low, high + 1):
                mask |= 1 << b
        at += 1
        return ("set", ANY & ~mask if negated else mask)

    def atom():
        nonlocal at
        c = pattern[at]
        at += 1
        if c == "(":
            inner = alternatives()
            at += 1
            return inner
        if c == "[":
            return char_class()
        if c == "\\":
            c = pattern[at]
            at += 1
        return ("set", 1 << byte_of(c))

    def repeated():
        nonlocal at
        part = atom()
        while at < len(pattern) and pattern[at] in "?*+{":
            c = pattern[at]
            at += 1
            if c == "{":
                end = pattern.index("}", at)
                low, comma, high = pattern[at:end].partition(",")
                at = end + 1
                part = ("rep", part, int(low), int(high or low) if high or not comma else None)
            else:
                part = ("rep", part, int(c == "+"), 1 if c == "?" else None)
        return part

    def alternatives():
        nonlocal at
        choices, parts = [], []
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                at += 1
                choices.append(("cat", parts))
                parts = []
            else:
                parts.append(repeated())
        choices.append(("cat", parts))
        return choices[0] if len(choices) == 1 else ("alt", choices)

    tree = alternatives()
    if at != len(pattern):
        raise ValueError(f"unbalanced pattern: {pattern!r}")
    return tree


def _either_case(mask: int) -> int:
    for low in range(ord("a"), ord("z") + 1):
        both = 1 << low | 1 << (low - 32)
        if mask & both:
            mask |= both
    return mask


class _Nfa:
    """States with byte edges and empty moves."""

    def __init__(self) -> None:
        self.edges: list[list[tuple[int, int]]] = []
        self.moves: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.moves.append([])
        return len(self.edges) - 1

    def add(self, tree, start: int, fold: bool, backwards: bool) -> int:
        """Appends a syntax tree after `start`; returns its last state."""
        kind = tree[0]
        if kind == "set":
            end = self.state()
            self.edges[start].append((_either_case(tree[1]) if fold else tree[1], end))
            return end
        if kind == "cat":
            for part in reversed(tree[1]) if backwards else tree[1]:
                start = self.add(part, start, fold, backwards)
            return start
        if kind == "alt":
            end = self.state()
            for part in tree[1]:
                self.moves[self.add(part, start, fold, backwards)].append(end)
            return end
        _, part, least, most = tree
        for _ in range(least):
            start = self.add(part, start, fold, backwards)
        if most is None:
            loop = self.state()
            self.moves[start].append(loop)
            self.moves[self.add(part, loop, fold, backwards)].append(loop)
            return loop
        end = self.state()
        self.moves[start].append(end)
        for _ in range(most - least):
            start = self.add(part, start, fold, backwards)
            self.moves[start].append(end)
        return end

    def closure(self, states) -> frozenset[int]:
        seen, open_ = set(states), list(states)
        while open_:
            for t in self.moves[open_.pop()]:
                if t not in seen:
                    seen.add(t)
                    open_.append(t)
        return frozenset(seen)


@dataclass(frozen=True)
class Automaton:
    """`table[state, byte]` is the next state and `accepts[state]` a bit mask
    of the rules that end there. State 0 is the start."""

    table: np.ndarray
    accepts: np.ndarray

    def rows(self) -> list[list]:
        """The table as linked rows for a fast scan: `row[byte]` is the next
        row and `row[256]` its accept mask, or -1 where no match can follow."""
        dead = (self.table == np.arange(len(self.table))[:, None]).all(axis=1) & (self.accepts == 0)
        rows = [[None] * 256 + [int(a)] for a in np.where(dead, -1, self.accepts)]
        for row, targets in zip(rows, self.table.tolist()):
            row[:256] = [rows[t] for t in targets]
        return rows


def _minimise(table: np.ndarray, accepts: np.ndarray, columns: list[int]) -> Automaton:
    """Merges states that no byte sequence tells apart (partition refinement).
    `columns` holds one byte of each kind that the rules tell apart."""
    _, block = np.unique(accepts, return_inverse=True)
    while True:
        keys = np.column_stack([block, block[table[:, columns]]])
        _, first, finer = np.unique(keys, axis=0, return_index=True, return_inverse=True)
        finer = finer.ravel()
        if len(first) == block.max() + 1:
            break
        block = finer
    order = np.argsort(finer[first] != finer[0], kind="stable")
    rename = np.empty(len(first), dtype=np.int64)
    rename[finer[first][order]] = np.arange(len(first))
    return Automaton(rename[finer[table[first[order]]]], accepts[first[order]])


def combine(patterns: list[str], either_case: list[bool], anywhere: bool,
            backwards: bool = False) -> Automaton:
    """The minimal automaton of all patterns together.

    `anywhere` lets matches start at every byte; otherwise they start at the
    first one. `backwards` recognises the reversed texts.
    """
    nfa = _Nfa()
    start = nfa.state()
    ends: dict[int, int] = defaultdict(int)
    for i, (pattern, fold) in enumerate(zip(patterns, either_case)):
        first = nfa.state()
        nfa.moves[start].append(first)
        ends[nfa.add(_parse(pattern), first, fold, backwards)] |= 1 << i
    # Bytes that no edge tells apart share one column during construction.
    masks = {m for edges in nfa.edges for m, _ in edges}
    columns: dict[tuple, list[int]] = defaultdict(list)
    for b in range(256):
        columns[tuple(m >> b & 1 for m in masks)].append(b)
    begin = nfa.closure([start])
    ids, queue, table = {begin: 0}, [begin], []
    for states in queue:
        row = np.zeros(256, dtype=np.int64)
        for same in columns.values():
            found = {t for s in states for m, t in nfa.edges[s] if m >> same[0] & 1}
            target = nfa.closure(found | {start} if anywhere else found)
            if target not in ids:
                ids[target] = len(queue)
                queue.append(target)
            row[same] = ids[target]
        table.append(row)
    accepts = np.array([sum({ends[s] for s in q if s in ends}) for q in queue], dtype=np.int64)
    return _minimise(np.array(table), accepts, [same[0] for same in columns.values()])
