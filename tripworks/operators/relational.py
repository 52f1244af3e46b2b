"""Relational building blocks shared by the trip models and reports.

Each takes and returns a DataFrame and names its columns through arguments.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension, in bytes as the optimizer estimates it, that is
# broadcast to every task. Larger dimensions are joined by shuffle instead.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


# Rows assumed to fit the byte limit when no size estimate is available.
BROADCAST_ROW_LIMIT = 100_000


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` (from file sizes, an upper
    bound after filters and projections); no job runs. None where the
    session does not expose plan statistics (such as Spark Connect)."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def checked_broadcast(dim: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT,
                      max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``dim`` with a broadcast hint when its estimated size is at most
    ``max_bytes`` (or, without an estimate, when a bounded count finds at
    most ``max_rows`` rows); beyond that the hint is left off and Spark
    picks a shuffle join."""
    size = estimated_bytes(dim)
    if size is not None:
        small = size <= max_bytes
    else:
        small = dim.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(dim) if small else dim


def order_nulls_last(cols: Sequence[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in cols]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the first by ``order`` (ascending, NULLs last).

    Planned as a row_number window with a group limit of 1, which Spark also
    applies before the shuffle, so a hot key is cut down on the map side.
    """
    w = Window.partitionBy(*keys).orderBy(*order_nulls_last(order))
    rn = "__row_in_key"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def join_roles(fact: DataFrame, dim: DataFrame, dim_key: str,
               roles: Mapping[str, str], columns: Sequence[str], how: str = "inner",
               broadcast: bool = True) -> DataFrame:
    """Joins one dimension once per role.

    ``roles`` maps a role prefix (``pickup``) to the fact column holding its
    key. Each role adds ``<role>_<column>`` for every name in ``columns``.
    """
    out = fact
    for role, fact_key in roles.items():
        side = dim.select(
            F.col(dim_key).alias(f"__{role}_key"),
            *[F.col(c).alias(f"{role}_{c}") for c in columns])
        if broadcast:
            side = checked_broadcast(side)
        out = out.join(side, F.col(fact_key) == F.col(f"__{role}_key"), how).drop(f"__{role}_key")
    return out


def rows_at_max(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` equals the column's maximum; all ties kept.

    The maximum is a one-row aggregate joined back by broadcast, so nothing
    but that single value crosses to the driver.
    """
    top = df.agg(F.max(col).alias("__max"))
    return df.join(F.broadcast(top), F.col(col) == F.col("__max")).drop("__max")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` (planned as a take-ordered)."""
    return df.orderBy(*order).limit(k)


def union_common(frames: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union of the columns all frames share, in the first frame's order,
    with each frame's key as ``tag_col``."""
    items = list(frames.items())
    shared = [c for c in items[0][1].columns if all(c in f.columns for _, f in items[1:])]
    out = None
    for tag, f in items:
        part = f.select(*shared, F.lit(tag).alias(tag_col))
        out = part if out is None else out.unionByName(part)
    return out


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Names ``df`` as temporary view ``name`` and runs ``sql`` over it; works
    for batch and streaming frames alike."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
