"""Scalar column functions on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripworks.functions.columns import (base_code, duration_seconds, key_text,
                                         payment_type_description, surrogate_key)


def test_base_code_labels(spark):
    rows = [("B02884",), ("B00021",), ("B00009",), ("B04096",), ("B10451",), (None,),
            ("Bxyz",), ("B",), (" B10451 ",), ("b10451",), ("B1O451",), ("B000000",)]
    df = spark.createDataFrame(rows, "base string")
    got = dict(df.select("base", base_code("base").alias("id")).collect())
    assert got["B02884"] == "s/b44"
    assert got["B00021"] == "s/015"
    assert got["B00009"] == "a/009"
    assert got["B04096"] == "e/1000"
    assert got["B10451"] == "s/28d3"
    assert got[None] is None
    assert got["Bxyz"] is None and got["B"] is None and got[" B10451 "] is None
    assert got["b10451"] == "s/28d3"
    assert got["B1O451"] is None
    assert got["B000000"] == "s/000"


def test_base_code_stays_in_the_jvm(spark):
    df = spark.createDataFrame([("B02884",)], "base string").select(base_code("base"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_payment_labels(spark):
    df = spark.createDataFrame([(0,), (1,), (6,), (7,), (None,)], "p int")
    got = dict(df.select("p", payment_type_description("p").alias("d")).collect())
    assert got == {0: None, 1: "Credit card", 6: "Voided trip", 7: None, None: None}


def test_surrogate_key_text_and_nulls(spark):
    ts = dt.datetime(2021, 3, 1, 7, 5, 9)
    df = spark.createDataFrame([(2, ts), (None, ts)], "v int, t timestamp")
    keys = df.select(surrogate_key(key_text("v"), key_text("t", df.schema["t"].dataType))
                     .alias("k"), F.md5(F.lit("2-2021-03-01 07:05:09")).alias("want"),
                     F.md5(F.lit("-2021-03-01 07:05:09")).alias("want_null")).collect()
    assert keys[0]["k"] == keys[0]["want"]
    assert keys[1]["k"] == keys[1]["want_null"]


def test_duration_can_be_negative(spark):
    a, b = dt.datetime(2021, 1, 1, 10, 0, 0), dt.datetime(2021, 1, 1, 9, 59, 30)
    df = spark.createDataFrame([(a, b)], "s timestamp, e timestamp")
    assert df.select(duration_seconds("s", "e")).first()[0] == -30
