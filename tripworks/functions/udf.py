"""Python functions as column functions: the slow path.

Built-in expressions stay in the JVM and inside whole-stage code generation;
use them whenever they can state the rule. When a rule needs Python, wrap it
here: values travel in Arrow batches, and the function is mapped over each
batch.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def python_column(fn: Callable[[object], object], return_type: T.DataType | str):
    """A column function applying ``fn`` to every value (NULL in, ``fn(None)``
    out), evaluated over Arrow batches."""

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: fn(None if pd.isna(v) else v))

    def column(c: str | Column) -> Column:
        return apply(F.col(c) if isinstance(c, str) else c)

    return column
