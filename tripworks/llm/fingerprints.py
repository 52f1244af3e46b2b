"""Compact document fingerprints by one-permutation MinHash.

Each shingle is hashed once and falls into one of 256 bins, which keeps its
smallest hash. Empty bins borrow from the first filled bin of their own random
order, so that similar sets borrow alike. Only the low eight bits of each bin
are stored; likeness corrects for those that agree by chance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripworks.llm.near_dedup import shingles

#: Bins, and values that a stored bin can have.
BINS, VALUES = 256, 256
_chance = np.random.default_rng(30)
#: For each bin, the place of every bin in its order: itself first, so that only
#: empty bins borrow.
_ORDER = np.array([1 + _chance.permutation(BINS) for _ in range(BINS)], dtype=np.uint16)
np.fill_diagonal(_ORDER, 0)


def text_fingerprint(text: str | None) -> str:
    """512 hexadecimal digits; empty for a text without a word."""
    items = shingles(text)
    if not len(items):
        return ""
    filled, first = np.unique(items >> np.uint64(56), return_index=True)  # items are sorted
    values = (items[first] & np.uint64(255)).astype(np.uint8)
    return values[_ORDER[:, filled.astype(np.intp)].argmin(axis=1)].tobytes().hex()


def fingerprint(text: Column) -> Column:
    """The fingerprint of each whole text; equal texts have equal ones."""
    @F.pandas_udf("string")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t) for t in texts], dtype=object)

    return compute(text)


def likeness(one: Column, other: Column) -> Column:
    """Estimated similarity of two documents' shingle sets, from 0 to 1.
    Documents without a word are like each other and unlike all others."""
    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right):
            if not a or not b:
                out.append(float(a == b))
                continue
            equal = np.frombuffer(bytes.fromhex(a), np.uint8) == np.frombuffer(bytes.fromhex(b), np.uint8)
            out.append(max(0.0, (equal.mean() - 1 / VALUES) / (1 - 1 / VALUES)))
        return pd.Series(out, dtype=float)

    return compare(one, other)
