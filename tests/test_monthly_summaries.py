"""Summaries per load month: only new months are read, ranges are answered
without the trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, duck
from tripworks.jobs import lake
from tripworks.plans import monthly


def test_a_new_month_reads_only_its_own_trips(spark, tmp_path):
    trips, path = str(tmp_path / "trips"), str(tmp_path / "summaries")
    rows = [("2021-01", 1), ("2021-01", 2), ("2021-02", 3)]
    spark.createDataFrame(rows, "load_month string, x int").write.partitionBy("load_month").parquet(trips)
    seen = []

    def summarize(new):
        seen.append(sorted(r["load_month"] for r in new.select("load_month").distinct().collect()))
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert "load_month" in plan.split("PartitionFilters: [")[1].split("]")[0]
        return new.groupBy("load_month").agg(F.sum("x").alias("x"))

    update = lambda upto=None: monthly.summarize_new_months(spark, spark.read.parquet(trips), path, summarize, upto)
    assert update("2021-01") == ["2021-01"] and update() == ["2021-02"] and update() == []
    spark.createDataFrame([("2021-03", 7)], "load_month string, x int").write.mode("append").partitionBy("load_month").parquet(trips)
    assert update() == ["2021-03"] and seen == [["2021-01"], ["2021-02"], ["2021-03"]]
    stored = monthly.read_summaries(spark, path)
    assert sorted(map(tuple, stored.select("load_month", "x").collect())) == [("2021-01", 3), ("2021-02", 3), ("2021-03", 7)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_bases_of_every_range(spark, scale):
    root = data_dir(scale)
    got = {(r.first_month, r.last_month): r.approx_bases for r in lake.distinct_bases_by_range(spark, root).collect()}
    exact = duck(root).execute("""WITH t AS (SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS m,
        dispatching_base_num AS b FROM fhv_trips), months AS (SELECT DISTINCT m FROM t)
      SELECT a.m, z.m, (SELECT count(DISTINCT b) FROM t WHERE t.m BETWEEN a.m AND z.m)
      FROM months a JOIN months z ON a.m <= z.m""").fetchall()
    assert len(got) == len(exact) > 1
    assert all(abs(got[a, z] - n) <= 0.05 * n for a, z, n in exact)
