"""Cached encoding of texts in pieces that a tokenizer treats separately.

In the split pattern of the byte-level vocabularies a single space between
two visible characters always starts a new match. A text may therefore be cut
there and each chunk encoded on its own; most chunks recur and come from a
bounded cache.
"""

from __future__ import annotations

import re
from collections.abc import Callable

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ADJACENT_SPACE = re.compile(r"\s\s")
INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")


class Remembered(dict):
    """Results of `compute` by text. The first `limit` of them are kept, as
    common texts come early; those of very long texts never are."""

    def __init__(self, compute: Callable[[str], bytes], limit: int) -> None:
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, text: str) -> bytes:
        result = self.compute(text)
        if len(text) <= 40 and len(self) < self.limit:
            self[text] = result
        return result


class CachedEncoder:
    """Encodes whole texts with `encode`, which turns any text into
    little-endian 32-bit ids, chunk by chunk."""

    def __init__(self, encode: Callable[[str], bytes], limit: int = 600_000) -> None:
        self.encode = encode
        self.chunks = Remembered(lambda chunk: encode(" " + chunk), limit)

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        first, *rest = INNER_SPACE.split(text) if ADJACENT_SPACE.search(text) else text.split(" ")
        return self.encode(first) + b"".join(map(self.chunks.__getitem__, rest))
