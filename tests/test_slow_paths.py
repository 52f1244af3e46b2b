"""Python and batch-wise forms agree with the built-in ones."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tripworks.functions.columns import base_code, register_sql_functions
from tripworks.functions.udf import python_column
from tripworks.jobs import tips as jobs
from tripworks.plans import tips
from tripworks.sources.tables import read_table
from tripworks.streaming import rides


def base_code_python(base):
    if base is None or not (base[1:].isascii() and base[1:].isdigit()):
        return None
    n = int(base[1:])
    return ("s/" if n % 7 == 0 else "a/" if n % 3 == 0 else "e/") + format(n, "03x")


def test_native_base_code_equals_python_rule(spark, sf001):
    long = [("B" + d * k + "7",) for d in "0123456789" for k in (1, 9, 17, 18, 19, 36, 38, 80, 400)] + [("B1\n",), ("B" + "0" * 50,)]
    bases = read_table(spark, sf001, "fhv_trips").select("dispatching_base_num").distinct().union(
        spark.createDataFrame(long, "base string"))
    slow = python_column(base_code_python, "string")
    diff = bases.where(~base_code("dispatching_base_num").eqNullSafe(
        slow("dispatching_base_num")))
    assert bases.count() > 100
    assert diff.count() == 0


def test_batch_scoring_equals_model(spark, sf001):
    rows = tips.labelled(jobs.tip_feature_table(spark, sf001))
    train, _ = tips.split(rows)
    model = tips.fit(train)
    a = tips.predict(model, rows)
    b = tips.predict_in_batches(rows, tips.terms(model))
    got = a.select(tips.PREDICTION).collect()
    want = b.select(tips.PREDICTION).collect()
    assert len(got) == len(want)
    assert all(math.isclose(x[0], y[0], rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(got, want))


def test_payment_label_as_sql_function(spark):
    register_sql_functions(spark)
    got = spark.sql("SELECT payment_type_description(2), payment_type_description(9)").first()
    assert tuple(got) == ("Cash", None)


def test_clocks(spark, sf001):
    messages = read_table(spark, sf001, "ride_messages")
    totals = {clock: sorted(map(tuple, rides.delivery_lags(messages, clock).groupBy("vendorId").agg(
        F.sum("rides"), F.min("min_lag_seconds"), F.max("max_lag_seconds"), F.sum("negative_lags")).collect()))
        for clock in rides.CLOCKS}
    assert totals["event"] == totals["broker"] == totals["processing"] and len(totals["event"]) > 1
    assert rides.event_time_rides(messages).count() == sum(row[1] for row in totals["event"])
