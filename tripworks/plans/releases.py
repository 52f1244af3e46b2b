"""Comparing two stored versions of a table before one replaces the other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(published: DataFrame, candidate: DataFrame, keys: Sequence[str], compared: Sequence[str],
                 shown: dict[str, str]) -> DataFrame:
    """One row per key that differs: ``change`` is ``added`` (only in the
    candidate), ``removed`` (only in the published version) or ``changed`` (another
    value in a ``compared`` column; NULL equals NULL, also in keys).

    ``shown`` maps result names to columns; each appears as ``published_<name>``
    and ``candidate_<name>``, NULL where the row is missing. Keys are unique in
    each version. One shuffle of both.
    """
    columns = list(dict.fromkeys([*compared, *shown.values()]))
    sides = {"published": published, "candidate": candidate}
    rows = None
    for side, table in sides.items():
        values = F.struct(*columns)
        part = table.select(*keys, *(values.alias(s) if s == side else F.lit(None).alias(s) for s in sides))
        rows = part if rows is None else rows.unionByName(part)
    both = rows.groupBy(*keys).agg(*(F.max(s).alias(s) for s in sides))
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"published.{c}").eqNullSafe(F.col(f"candidate.{c}"))
    change = F.when(F.col("published").isNull(), "added").when(F.col("candidate").isNull(), "removed").when(~same, "changed")
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        *keys, "change", *(F.col(f"{side}.{c}").alias(f"{side}_{name}") for name, c in shown.items() for side in sides))
