"""Usual fares, shared cars, trips under way and watched hours on small rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tripworks.plans import demand

MIDNIGHT = datetime(2020, 3, 2)


def _facts(spark, minutes, fares=None):
    fares = fares or [10] * len(minutes)
    rows = [(str(i), "Green", 1, 2, int(MIDNIGHT.timestamp() + m * 60), f) for i, (m, f) in enumerate(zip(minutes, fares))]
    return spark.createDataFrame(rows, "tripid string, service_type string, pickup_locationid int, dropoff_locationid int, "
                                       "s long, fare int").select(
        "*", F.timestamp_seconds("s").alias("pickup_datetime"), F.col("fare").cast("decimal(38,9)").alias("fare_amount"))


def _most_pairs(minutes, wait):
    """The most pairs by trying, from the last trip on, to pair or skip each one."""
    minutes, best = sorted(minutes), [0] * (len(minutes) + 2)
    for i in range(len(minutes) - 2, -1, -1):
        pair = 1 + best[i + 2] if minutes[i + 1] - minutes[i] <= wait else 0
        best[i] = max(best[i + 1], pair)
    return best[0]


def test_pairs_are_the_most_possible_also_over_midnight(spark):
    rng = random.Random(5)
    cases = [[0, 4, 8], [0, 4, 8, 12], [-9, -4, 1, 6], [3, 3, 3], [7], [-3, 2, 2, 8]]
    cases += [[rng.randint(-60, 60) for _ in range(25)] for _ in range(3)]
    for minutes in cases:
        row = demand.shared_pairs(_facts(spark, minutes), 300).first()
        assert (row.trips, row.shared_pairs) == (len(minutes), _most_pairs(minutes, 5)), minutes


def test_audited_fares_exceed_the_factor_exactly(spark):
    facts = _facts(spark, range(6), [10, 10, 10, 30, 31, 0])
    usual = demand.usual_fares(facts)
    assert [(float(r.usual_fare), r.route_trips) for r in usual.collect()] == [(10.0, 5)]
    assert [r.tripid for r in demand.fares_above_usual(facts, usual, 3, 5).collect()] == ["4"]
    assert demand.fares_above_usual(facts, usual, 3, 6).count() == 0


def test_trips_end_before_the_next_begins_and_last_over_days(spark):
    at = lambda minutes: MIDNIGHT + timedelta(minutes=minutes)
    rows = [("a", at(600), at(610)), ("a", at(610), at(620)),
            ("b", at(-5), at(2000)), ("b", at(1500), at(1500)), ("b", at(1600), None)]
    trips = spark.createDataFrame(rows, "feed string, pickup timestamp, dropoff timestamp")
    got = {(r.feed, r.pickup_date): (r.peak_trips, r.peak_at) for r in demand.peaks_under_way(trips).collect()}
    day = lambda n: (MIDNIGHT + timedelta(days=n)).date()
    assert got == {("a", day(0)): (1, at(600)), ("b", day(-1)): (1, at(-5)), ("b", day(1)): (1, at(1440))}


def test_silent_hours_are_low(spark):
    rows = [(1, MIDNIGHT + timedelta(days=d), 4) for d in range(7)] + [(2, MIDNIGHT + timedelta(days=8), 1)]
    watched = demand.watched_hours(spark.createDataFrame(rows, "vendorId int, window_start timestamp, rides long"))
    status = {(r.vendorId, r.window_start): (r.rides, r.usual_rides, r.status) for r in watched.collect()}
    assert len(status) == 8 * 24 + 2
    assert status[1, MIDNIGHT + timedelta(days=7)] == (0, 4.0, "low")
    assert status[1, MIDNIGHT + timedelta(days=6)] == (4, None, None)
    assert status[2, MIDNIGHT + timedelta(days=8)] == (1, None, None)
