"""Properties of the models and reports over the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripworks.jobs import reports, warehouse
from tripworks.plans import staging
from tripworks.sources.tables import read_table


def test_mart_trips_add_up_to_facts(spark, sf001):
    wh = warehouse.build(spark, sf001, stop_on_error=False)
    assert wh.mart.agg(F.sum("total_monthly_trips")).first()[0] == wh.fact_trips.count()


def test_dedup_ignores_input_order(spark, sf001):
    raw = read_table(spark, sf001, "green_trips")
    a = staging.stage_green(raw)
    b = staging.stage_green(raw.orderBy(F.rand(3)).repartition(5))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = {r["month"]: r["approx_bases"]
              for r in reports.approx_distinct_bases(spark, sf001).collect()}
    fhv = read_table(spark, sf001, "fhv_trips")
    exact = {r["month"]: r["n"] for r in fhv.groupBy(
        F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1).alias("month")).agg(
        F.count_distinct("dispatching_base_num").alias("n")).collect()}
    assert set(approx) == set(exact)
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n and (approx[m] == 0) == (n == 0)


def test_zone_coverage_matches_the_for_hire_facts(spark, sf001):
    from tripworks.jobs import checks
    kept = checks.fhv_zone_coverage(spark, sf001).agg(F.sum("kept_rows")).first()[0]
    assert kept == warehouse.fact_fhv_trips(spark, sf001).count()


def test_custom_tests_written_as_queries(spark, sf001):
    fhv = read_table(spark, sf001, "fhv_trips")
    negative = fhv.where(F.col("dropoff_datetime") < F.col("pickup_datetime"))
    report = {r["test_name"]: r for r in warehouse.trip_data_tests(
        spark, sf001, custom_tests={"fhv_dropoff_before_pickup": (negative, "warn")}).collect()}
    assert report["fhv_dropoff_before_pickup"]["failures"] == negative.count()
    assert len(report) == 12
