"""Data tests and data-quality reports.

A data test is a query for the rows (or values) that break a rule; it passes
when there are none. Tests of one model are evaluated together: the
row-level rules share one aggregate over one scan, uniqueness adds one
grouped count, and each relationship joins the (small, broadcast) parent key
set.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripworks.functions.columns import instant
from tripworks.operators.relational import checked_broadcast
from tripworks.schemas import flat_schema

REPORT_SCHEMA = flat_schema(
    "test_name string, model string, column_name string, severity string, "
    "failures bigint, status string")


class DataTestFailure(RuntimeError):
    """Raised when an error-severity data test fails; carries the report."""

    def __init__(self, failed: list, report: DataFrame):
        names = ", ".join(r["test_name"] for r in failed)
        super().__init__(f"error-severity data tests failed: {names}")
        self.failed = failed
        self.report = report


@dataclass
class ModelTests:
    """Declared tests of one model."""

    model: str
    frame: DataFrame
    unique: Sequence[str] = ()
    not_null: Sequence[str] = ()
    # column -> (parent frame, parent key column)
    relationships: Mapping[str, tuple[DataFrame, str]] = field(default_factory=dict)
    # column -> accepted values
    accepted_values: Mapping[str, Sequence[object]] = field(default_factory=dict)
    # "<test>_<column>" -> severity; tests not listed are "error"
    severity: Mapping[str, str] = field(default_factory=dict)


def _sev(t: ModelTests, test: str, column: str) -> str:
    return t.severity.get(f"{test}_{column}", "error")


def _model_failures(t: ModelTests) -> list[tuple[str, str, Column]]:
    """(test, column, failure-count column) for every test of one model."""
    frame = t.frame
    aggs: list[tuple[str, str, Column]] = []
    for c in t.not_null:
        aggs.append(("not_null", c, F.count_if(F.col(c).isNull())))
    for c, values in t.accepted_values.items():
        bad = F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(values)), F.col(c))
        aggs.append(("accepted_values", c, F.count_distinct(bad)))
    for c, (parent, key) in t.relationships.items():
        keys = checked_broadcast(parent.select(F.col(key).alias(f"__parent_{c}")).distinct())
        frame = frame.join(keys, F.col(c) == F.col(f"__parent_{c}"), "left")
        aggs.append(("relationships", c,
                     F.count_if(F.col(c).isNotNull() & F.col(f"__parent_{c}").isNull())))
    return frame, aggs


def run_model_tests(spark: SparkSession, tests: Sequence[ModelTests],
                    custom: Mapping[str, tuple[DataFrame, str]] | None = None) -> DataFrame:
    """One report row per test: ``<test>_<model>_<column>``, severity,
    failures, and status ``pass`` or the severity.

    ``custom`` adds tests written as queries: name -> (failing rows, severity).
    """
    parts: list[DataFrame] = []
    for t in tests:
        frame, aggs = _model_failures(t)
        if aggs:
            row = frame.agg(*[a.alias(f"f{i}") for i, (_, _, a) in enumerate(aggs)])
            stack = ", ".join(
                f"'{test}_{t.model}_{col}', '{col}', '{_sev(t, test, col)}', f{i}"
                for i, (test, col, _) in enumerate(aggs))
            parts.append(row.selectExpr(
                f"stack({len(aggs)}, {stack}) AS (test_name, column_name, severity, failures)")
                .withColumn("model", F.lit(t.model)))
        for c in t.unique:
            dup = (t.frame.where(F.col(c).isNotNull()).groupBy(c).count()
                   .where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("failures")))
            parts.append(dup.select(
                F.lit(f"unique_{t.model}_{c}").alias("test_name"), F.lit(c).alias("column_name"),
                F.lit(_sev(t, "unique", c)).alias("severity"), F.col("failures"),
                F.lit(t.model).alias("model")))
    for name, (rows, severity) in (custom or {}).items():
        parts.append(rows.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(name).alias("test_name"), F.lit(None).cast("string").alias("column_name"),
            F.lit(severity).alias("severity"), F.col("failures"),
            F.lit(None).cast("string").alias("model")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "test_name", "model", "column_name", "severity",
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")).alias("status"))


def raise_on_error(report: DataFrame) -> DataFrame:
    """Stops the build when an error-severity test failed; else returns the
    report (collected once: it has one small row per test)."""
    rows = report.collect()
    failed = [r for r in rows if r["status"] == "error"]
    if failed:
        raise DataTestFailure(failed, report)
    return report


# ---------------------------------------------------------------- reports


def duplicate_keys(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys (with non-NULL parts) shared by several rows: ``rows`` and
    ``distinct_rows``, the distinct full rows among them (NULLs equal).

    Two grouped aggregates with map-side combining: first per distinct row,
    then per key. Rows travel as their key and a 128-bit digest, not in full.
    """
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    # The hash skips NULLs, so where they are is hashed too.
    row = [*(F.col(c).isNull() for c in raw.columns), *(F.col(c) for c in raw.columns)]
    per_row = raw.where(present).groupBy(
        *keys, F.xxhash64(*row).alias("__a"), F.xxhash64(F.lit(1), *row).alias("__b")).agg(F.count(F.lit(1)).alias("__n"))
    return (per_row.groupBy(*keys)
            .agg(F.sum("__n").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
            .where(F.col("rows") > 1))


def null_key_counts(frames: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Rows per (feed, landing file) and how many lack ``key``."""
    out = None
    for feed, f in frames.items():
        part = f.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(key).isNull()).cast("bigint").alias("null_vendor_rows"))
        part = part.select(F.lit(feed).alias("feed"), "source_file", "rows", "null_vendor_rows")
        out = part if out is None else out.unionByName(part)
    return out


def unaccepted_values(frames: Mapping[str, DataFrame], col: str,
                      accepted: Sequence[object], tag: str = "service") -> DataFrame:
    """Rows per (tag, value) for non-NULL values outside ``accepted``."""
    out = None
    for name, f in frames.items():
        part = (f.where(F.col(col).isNotNull() & ~F.col(col).isin(list(accepted)))
                .groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias(tag), col, "rows"))
        out = part if out is None else out.unionByName(part)
    return out


def orphan_refs(frames: Mapping[str, DataFrame], roles: Mapping[str, str],
                parent: DataFrame, key: str) -> DataFrame:
    """Rows per (service, role, id) whose non-NULL id has no parent row.

    Each frame is read once: its role columns are unpivoted to (role, id)
    and counted in one grouped aggregate (combined map-side), and only that
    small set of distinct ids meets the broadcast parent keys.
    """
    keys = checked_broadcast(parent.select(F.col(key).alias("__key")).distinct())
    out = None
    for service, f in frames.items():
        pairs = F.explode(F.array(*[
            F.struct(F.lit(role).alias("role"), F.col(col).alias("locationid"))
            for role, col in roles.items()]))
        part = (f.select(pairs.alias("p")).select("p.role", "p.locationid")
                .where(F.col("locationid").isNotNull())
                .groupBy("role", "locationid").agg(F.count(F.lit(1)).alias("rows"))
                .join(keys, F.col("locationid") == F.col("__key"), "left_anti")
                .select(F.lit(service).alias("service"), "role", "locationid", "rows"))
        out = part if out is None else out.unionByName(part)
    return out


def freshness(frames: Mapping[str, tuple[DataFrame, str]], as_of: datetime,
              limit_hours: float) -> DataFrame:
    """Per feed: newest pickup at or before ``as_of``, its age in hours, and
    ``fresh`` or ``stale``."""
    out = None
    for feed, (f, ts) in frames.items():
        part = f.where(F.col(ts) <= instant(as_of)).agg(F.max(ts).alias("newest_pickup"))
        part = part.select(F.lit(feed).alias("feed"), "newest_pickup")
        out = part if out is None else out.unionByName(part)
    age = (F.unix_micros(instant(as_of)) -
           F.unix_micros(F.col("newest_pickup"))) / F.lit(3600.0 * 1e6)
    return out.select(
        "feed", "newest_pickup", age.alias("age_hours"),
        F.when(age <= F.lit(float(limit_hours)), F.lit("fresh")).otherwise(F.lit("stale"))
        .alias("status"))


def _short_type(dt: T.DataType) -> str:
    return dt.simpleString()


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, column): stored position, type, row count and NULLs.

    Each table is scanned once: one aggregate computes its row count and the
    NULL count of every column, and ``stack`` turns it into rows.
    """
    out = None
    for name, f in tables.items():
        fields = f.schema.fields
        aggs = [F.count(F.lit(1)).alias("__rows")] + [
            F.count_if(F.col(fl.name).isNull()).alias(f"n{i}") for i, fl in enumerate(fields)]
        stack = ", ".join(
            f"{i + 1}, '{fl.name}', '{_short_type(fl.dataType)}', n{i}"
            for i, fl in enumerate(fields))
        part = f.agg(*aggs).selectExpr(
            f"'{name}' AS table_name", "__rows AS row_count",
            f"stack({len(fields)}, {stack}) AS (position, column_name, data_type, null_count)")
        part = part.select(
            "table_name", F.col("position").cast("int"), "column_name", "data_type",
            F.col("row_count").cast("bigint"), F.col("null_count").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


def rows_outside_file_month(frames: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per (feed, landing file): rows, and how many have a pickup before or
    after the month named in the file name (late or stray rows)."""
    out = None
    for feed, (f, ts) in frames.items():
        start = F.to_timestamp(F.concat(
            F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1), F.lit("-01 00:00:00")))
        end = start + F.expr("INTERVAL 1 MONTH")
        part = f.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(ts) < start).cast("bigint").alias("before_month"),
            F.count_if(F.col(ts) >= end).cast("bigint").alias("after_month"))
        part = part.select(F.lit(feed).alias("feed"), "source_file", "rows", "before_month",
                           "after_month")
        out = part if out is None else out.unionByName(part)
    return out


def zone_coverage(trips: DataFrame, zones: DataFrame, roles: Mapping[str, str]) -> DataFrame:
    """Per load month: rows, and how many have every role's location id in a
    zone with a known borough (the rows the fact joins keep), with the
    share kept. Zone ids meet the small seed by broadcast."""
    known = checked_broadcast(zones.where(F.col("Borough") != "Unknown")
                              .select(F.col("LocationID").alias("__known")).distinct())
    out = trips.select("source_file", *roles.values())
    kept = F.lit(True)
    for role, col in roles.items():
        flag = f"__{role}_known"
        out = (out.join(known.withColumnRenamed("__known", flag), F.col(col) == F.col(flag), "left"))
        kept = kept & F.col(flag).isNotNull()
    month = F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1)
    return out.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(kept).cast("bigint").alias("kept_rows")
    ).withColumn("kept_share", F.col("kept_rows") / F.col("rows"))
