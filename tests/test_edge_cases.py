"""Edge cases on small hand-made rows (all rows and messages below are made
up for the tests; the broken JSON is deliberately corrupted)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripworks.operators.relational import rows_at_max
from tripworks.plans import reports
from tripworks.streaming import rides

D = dt.datetime


def test_instant_range_keeps_only_first_instant_of_last_day(spark):
    df = spark.createDataFrame([(D(2020, 12, 31, 0, 0, 0),), (D(2020, 12, 31, 0, 0, 1),),
                                (D(2019, 1, 1, 0, 0, 0),)], "pickup_datetime timestamp")
    kept = df.where(F.col("pickup_datetime").between(F.lit(D(2019, 1, 1)), F.lit(D(2020, 12, 31))))
    assert kept.count() == 2


def test_ties_at_the_maximum_are_all_kept(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, None), (4, 1.0), (2, 5.0)],
                               "id int, tip_amount double")
    assert sorted(r["id"] for r in rows_at_max(df, "tip_amount").collect()) == [1, 2, 2]
    none = spark.createDataFrame([(1, None)], "id int, tip_amount double")
    assert rows_at_max(none, "tip_amount").count() == 0


def test_top_k_breaks_ties_by_names_nulls_last(spark):
    zones = spark.createDataFrame([(1, "A"), (2, "B")], "LocationID int, Zone string")
    trips = spark.createDataFrame([(1, 2), (2, 1), (1, 9), (9, 9)],
                                  "PULocationID int, DOLocationID int")
    got = [tuple(r) for r in reports.busiest_routes(trips, zones, k=3).collect()]
    assert got == [("A", "B", 1), ("A", None, 1), ("B", "A", 1)]


def test_revenue_groups_with_all_nulls_and_refunds(spark):
    rows = [(1, D(2020, 1, 5), None, -10.0), (1, D(2020, 1, 6), None, 4.0),
            (None, D(2020, 1, 7), None, None)]
    trips = spark.createDataFrame(
        rows, "PULocationID int, pickup_datetime timestamp, tip_amount double, "
              "total_amount double").withColumn("service_type", F.lit("green"))
    for c in ("fare_amount", "extra", "mta_tax", "tolls_amount", "improvement_surcharge",
              "congestion_surcharge", "passenger_count", "trip_distance"):
        trips = trips.withColumn(c, F.lit(None).cast("double"))
    got = {r["revenue_zone"]: r for r in reports.monthly_revenue(trips).collect()}
    assert got[1]["revenue_monthly_total_amount"] == -6.0
    assert got[1]["revenue_monthly_tip_amount"] is None
    assert got[None]["revenue_monthly_total_amount"] is None
    assert reports.monthly_revenue(trips.limit(0)).count() == 0


def _messages(spark, values):
    rows = [(b'{"vendorId": 1}', v.encode() if v is not None else None, "t", 0, i,
             D(2022, 3, 1, 0, 1, 0) + dt.timedelta(seconds=i))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, rides.envelope_schema())


def test_decode_and_conform_reasons(spark):
    values = [
        '{"vendorId": 1, "passenger_count": 1, "trip_distance": 2, "payment_type": 1, '
        '"total_amount": 40.0}',
        '{"vendorId": 1, "passenger_count": 1, "trip_distance": 2.5, "payment_type": 1',
        '{"vendorId": 1, "passenger_count": 1, "trip_distance": 2.5, "payment_type": 1}',
        '{"vendorId": 1, "passenger_count": 1, "trip_distance": 2.5, "payment_type": 1, '
        '"total_amount": "12.5"}',
        '{"vendorId": 1, "passenger_count": 1, "trip_distance": 2.5, "payment_type": 1, '
        '"total_amount": null}',
        '[1, 2]',
        None,
        '{"vendorId": 1, "passenger_count": 1, "trip_distance": 2.5, "payment_type": 1, '
        '"total_amount": 39.99, "tpep_pickup_datetime": "2022-02-30 10:00:00"}',
    ]
    msgs = _messages(spark, values)
    reasons = [r["reject_reason"] for r in rides.decode(msgs).orderBy("offset").collect()]
    assert reasons == [None, "unparsable", "missing_field", "bad_type", "missing_field",
                       "unparsable", "unparsable", None]
    conformed = {r["offset"]: r for r in rides.conform_versions(msgs).collect()}
    assert conformed[3]["reject_reason"] is None and conformed[3]["total_amount"] == 12.5
    assert conformed[7]["reject_reason"] == "bad_type"
    branches = {r["offset"]: r["branch"] for r in rides.branch(msgs).collect()}
    assert branches == {0: "high", 7: "low"}


def test_window_edges_belong_to_the_later_window(spark):
    df = spark.createDataFrame([(1, D(2022, 3, 1, 0, 1, 0)), (1, D(2022, 3, 1, 0, 0, 59))],
                               "vendorId int, timestamp timestamp")
    got = sorted((r["window_start"], r["rides"])
                 for r in rides.window_counts(df, "timestamp", "1 minute").collect())
    assert got == [(D(2022, 3, 1, 0, 0), 1), (D(2022, 3, 1, 0, 1), 1)]
    sliding = rides.window_counts(df, "timestamp", "10 minutes", "5 minutes")
    assert sliding.agg(F.sum("rides")).first()[0] == 4
