"""Staging, facts and data tests on small hand-made rows (the trips and
zones below are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from tripworks.plans import core, staging
from tripworks.plans.quality import DataTestFailure, duplicate_keys
from tripworks.schemas import GREEN, ZONES

T0 = dt.datetime(2020, 1, 5, 8, 0, 0)


def green_rows(spark, rows):
    base = dict.fromkeys(GREEN.fieldNames())
    full = []
    for r in rows:
        d = dict(base)
        d.update(r)
        full.append(Row(**d))
    return spark.createDataFrame(full, GREEN)


def zones(spark):
    rows = [(1, "Queens", "Astoria", "Boro Zone"), (2, "Queens", "Astoria", "Boro Zone"),
            (3, "Manhattan", "Midtown", "Yellow Zone"), (264, "Unknown", "N/A", "N/A")]
    return spark.createDataFrame(rows, ZONES)


def test_dedup_keeps_first_with_nulls_last(spark):
    later = T0 + dt.timedelta(minutes=10)
    raw = green_rows(spark, [
        {"VendorID": 1, "lpep_pickup_datetime": T0, "lpep_dropoff_datetime": None,
         "PULocationID": 1, "fare_amount": 1.0},
        {"VendorID": 1, "lpep_pickup_datetime": T0, "lpep_dropoff_datetime": later,
         "PULocationID": 3, "fare_amount": 2.0},
        {"VendorID": 1, "lpep_pickup_datetime": T0, "lpep_dropoff_datetime": later,
         "PULocationID": 2, "fare_amount": 3.0},
        {"VendorID": None, "lpep_pickup_datetime": T0, "fare_amount": 4.0},
        {"VendorID": 2, "lpep_pickup_datetime": T0, "fare_amount": 5.0, "payment_type": 0},
        {"VendorID": 2, "lpep_pickup_datetime": T0, "fare_amount": 5.0, "payment_type": 0},
    ])
    staged = {r["vendorid"]: r for r in staging.stage_green(raw).collect()}
    assert set(staged) == {1, 2}
    assert float(staged[1]["fare_amount"]) == 3.0
    assert staged[2]["payment_type_description"] is None
    assert staged[1]["tripid"] != staged[2]["tripid"]


def test_facts_drop_unknown_and_unmatched_zones(spark):
    raw = green_rows(spark, [
        {"VendorID": 1, "lpep_pickup_datetime": T0, "PULocationID": 1, "DOLocationID": 3},
        {"VendorID": 1, "lpep_pickup_datetime": T0 + dt.timedelta(seconds=1),
         "PULocationID": 264, "DOLocationID": 3},
        {"VendorID": 1, "lpep_pickup_datetime": T0 + dt.timedelta(seconds=2),
         "PULocationID": 999, "DOLocationID": 3},
        {"VendorID": 1, "lpep_pickup_datetime": T0 + dt.timedelta(seconds=3),
         "PULocationID": None, "DOLocationID": 3},
    ])
    green = staging.stage_green(raw)
    empty = green.limit(0)
    facts = core.fact_trips(green, empty, staging.dim_zones(zones(spark))).collect()
    assert [(r["pickup_zone"], r["dropoff_zone"], r["service_type"]) for r in facts] == [
        ("Astoria", "Midtown", "Green")]


def test_mart_merges_ids_sharing_a_name(spark):
    raw = green_rows(spark, [
        {"VendorID": 1, "lpep_pickup_datetime": T0, "PULocationID": 1, "DOLocationID": 3,
         "total_amount": 1.25},
        {"VendorID": 1, "lpep_pickup_datetime": T0 + dt.timedelta(seconds=5),
         "PULocationID": 2, "DOLocationID": 3, "total_amount": 2.5},
    ])
    green = staging.stage_green(raw)
    facts = core.fact_trips(green, green.limit(0), staging.dim_zones(zones(spark)))
    mart = core.monthly_zone_revenue(facts).collect()
    assert len(mart) == 1
    assert mart[0]["total_monthly_trips"] == 2
    assert float(mart[0]["revenue_monthly_total_amount"]) == 3.75


def test_error_test_stops_the_build(spark, tmp_path):
    raw = green_rows(spark, [
        {"VendorID": 1, "lpep_pickup_datetime": T0, "PULocationID": 1, "DOLocationID": 77,
         "payment_type": 9, "total_amount": 1.0},
    ])
    seed = zones(spark)
    try:
        core.build_warehouse(spark, raw, raw.limit(0).withColumnsRenamed(
            {"lpep_pickup_datetime": "tpep_pickup_datetime",
             "lpep_dropoff_datetime": "tpep_dropoff_datetime"}).drop("ehail_fee", "trip_type"),
            seed, str(tmp_path))
    except DataTestFailure as failure:
        failed = {r["test_name"] for r in failure.failed}
        assert failed == {"relationships_stg_green_tripdata_dropoff_locationid"}
        report = {r["test_name"]: r for r in failure.report.collect()}
        assert report["accepted_values_stg_green_tripdata_payment_type"]["status"] == "warn"
    else:
        raise AssertionError("the build should stop")


def test_build_keeps_trips_as_delivered(spark, tmp_path, monkeypatch):
    raw = green_rows(spark, [
        {"VendorID": 1, "lpep_pickup_datetime": T0, "PULocationID": 1, "DOLocationID": 3, "total_amount": 1.0},
        {"VendorID": 1, "lpep_pickup_datetime": T0, "PULocationID": 1, "DOLocationID": 3, "total_amount": 2.0},
        {"VendorID": None, "lpep_pickup_datetime": T0, "PULocationID": 1, "DOLocationID": 3, "total_amount": 4.0},
    ])
    yellow = raw.limit(0).withColumnsRenamed(
        {"lpep_pickup_datetime": "tpep_pickup_datetime",
         "lpep_dropoff_datetime": "tpep_dropoff_datetime"}).drop("ehail_fee", "trip_type")
    plans, run_tests = [], core.trip_data_tests

    def look(spark, green, *rest):
        plans.append(green._jdf.queryExecution().executedPlan().toString())
        return run_tests(spark, green, *rest)

    monkeypatch.setattr(core, "trip_data_tests", look)
    built = core.build_warehouse(spark, raw, yellow, zones(spark), str(tmp_path))
    assert [float(r["revenue_monthly_total_amount"]) for r in built.mart.collect()] == [1.0]
    typed, kept = plans[0].split("InMemoryTableScan", 1)
    assert "decimal(38,9)" in typed and "decimal(38,9)" not in kept


def test_duplicate_keys_tell_copies_from_collisions(spark):
    rows = [(1, T0, 1.0), (1, T0, 1.0), (1, T0 + dt.timedelta(seconds=1), 1.0),
            (1, T0 + dt.timedelta(seconds=1), 2.0), (None, T0, 1.0), (None, T0, 1.0)]
    df = spark.createDataFrame(rows, "VendorID int, tpep_pickup_datetime timestamp, x double")
    got = {r["tpep_pickup_datetime"]: (r["rows"], r["distinct_rows"])
           for r in duplicate_keys(df, ["VendorID", "tpep_pickup_datetime"]).collect()}
    assert got == {T0: (2, 1), T0 + dt.timedelta(seconds=1): (2, 2)}


def test_rows_with_nulls_in_other_places_are_distinct(spark):
    df = spark.createDataFrame([(1, 5, None), (1, None, 5), (1, None, 5)], "k int, a int, b int")
    assert [tuple(r) for r in duplicate_keys(df, ["k"]).collect()] == [(1, 3, 2)]


def test_materialize_in_a_schema_with_a_format(spark, tmp_path):
    from tripworks.operators.layout import materialize

    df = spark.createDataFrame([(1, "a")], "id int, v string")
    dev = materialize(spark, df, "probe", "table", str(tmp_path / "dev"), schema="dev_models")
    prod = materialize(spark, df, "probe", "table", str(tmp_path / "prod"), schema="prod_models",
                       fmt="orc")
    assert dev.collect() == prod.collect() == [(1, "a")]
    assert spark.catalog.tableExists("prod_models.probe")
    assert materialize(spark, df, "probe_view").collect() == [(1, "a")]
