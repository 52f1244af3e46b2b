"""Differences between two versions of a table."""

from __future__ import annotations

from tripworks.jobs import warehouse
from tripworks.plans.releases import changed_rows

SCHEMA = "zone string, n int, total double, mean double"


def compare(spark, old, new):
    versions = (spark.createDataFrame(rows, SCHEMA) for rows in (old, new))
    return sorted(map(tuple, changed_rows(*versions, ["zone"], ["n", "total"], {"n": "n"}).collect()), key=str)


def test_changes(spark):
    old = [("a", 1, 2.0, 1.0), (None, 1, None, 1.0), ("gone", 3, 1.0, 1.0), ("same", 1, None, 5.0), ("nulled", 2, 1.0, 1.0)]
    new = [("a", 1, 2.5, 1.0), (None, 2, None, 1.0), ("new", None, None, None), ("same", 1, None, 6.0), ("nulled", 2, None, 1.0)]
    assert compare(spark, old, new) == sorted([
        ("a", "changed", 1, 1), (None, "changed", 1, 2), ("gone", "removed", 3, None), ("new", "added", None, None),
        ("nulled", "changed", 2, 2)], key=str)
    assert compare(spark, old, old) == compare(spark, [], []) == []


def test_the_published_mart_stays(spark, sf0001):
    assert warehouse.mart_release_diff(spark, sf0001, published_upto="2020-12").isEmpty()
    before = spark.table("published.dm_monthly_zone_revenue").count()
    assert before == spark.table("candidate.dm_monthly_zone_revenue").count() > 0
