"""Tip regression invariants."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from tripworks.jobs import tips as jobs
from tripworks.plans import tips


def test_model_quality_and_determinism(spark, sf001):
    a = {(r["feature"], r["category"]): r["weight"]
         for r in jobs.tip_model_train(spark, sf001).collect()}
    rows = tips.labelled(jobs.tip_feature_table(spark, sf001))
    train, _ = tips.split(rows)
    b = tips.terms(tips.fit(train))
    assert math.isclose(a[(tips.INTERCEPT, None)], b.intercept, rel_tol=1e-6, abs_tol=1e-9)
    metrics = jobs.tip_model_evaluate(spark, sf001).first()
    assert metrics["r2_score"] >= 0.35


def test_metrics_match_their_formulas(spark, sf001):
    pred = jobs.tip_predict(spark, sf001).select("tip_amount", "predicted_tip_amount").toPandas()
    m = jobs.tip_model_evaluate(spark, sf001).first()
    err = pred.tip_amount - pred.predicted_tip_amount
    assert math.isclose(m["mean_absolute_error"], err.abs().mean(), rel_tol=1e-9)
    assert math.isclose(m["mean_squared_error"], (err ** 2).mean(), rel_tol=1e-9)
    ae = err.abs().sort_values().reset_index(drop=True)
    assert math.isclose(m["median_absolute_error"], ae[(len(ae) + 1) // 2 - 1], rel_tol=1e-12)
    r2 = 1 - (err ** 2).sum() / ((pred.tip_amount - pred.tip_amount.mean()) ** 2).sum()
    assert math.isclose(m["r2_score"], r2, rel_tol=1e-9)


def test_attributions_add_up(spark, sf001):
    out = jobs.tip_explain_predict(spark, sf001)
    assert out.agg(F.max("approximation_error")).first()[0] < 1e-9
    tops = out.select(F.size("top_feature_attributions")).distinct().collect()
    assert tops == [(3,)]


def test_unseen_category_adds_nothing(spark, sf001):
    rows = tips.labelled(jobs.tip_feature_table(spark, sf001))
    train, _ = tips.split(rows)
    model = tips.fit(train)
    base = pd.DataFrame([(1, 1.0, "161", "161", "1", 10.0, 0.0, 1.0)],
                        columns=list(tips.TABLE_COLUMNS))
    seen = spark.createDataFrame(base)
    unseen = spark.createDataFrame(base.assign(PULocationID="no-such-zone"))
    t = tips.terms(model)
    w161 = dict(t.categories["PULocationID"]).get("161", 0.0)
    a = tips.predict(model, seen).first()[tips.PREDICTION]
    b = tips.predict(model, unseen).first()[tips.PREDICTION]
    assert math.isclose(a - b, w161, rel_tol=1e-6, abs_tol=1e-9)


def test_tuning_marks_one_best_trial(spark, sf001):
    trials = jobs.tip_model_tune(spark, sf001).collect()
    assert len(trials) == 5
    assert sum(r["is_optimal"] for r in trials) == 1
    best = min(trials, key=lambda r: (r["eval_loss"], r["trial_id"]))
    assert best["is_optimal"]
    assert len({(r["l1_reg"], r["l2_reg"]) for r in trials}) == 5


def test_recovers_planted_coefficients(spark):
    """Rows made up for the test: tip = 0.5 + 0.2 fare + 0.1 tolls
    + 0.3 per passenger + 0.05 distance + a payment-type effect, no noise."""
    import random

    rng = random.Random(11)
    effect = {"1": 1.0, "2": -0.5, "3": 0.0}
    rows = []
    for _ in range(2000):
        fare = round(rng.uniform(3, 80), 2)
        tolls = rng.choice([0.0, 6.12])
        pax = rng.randint(1, 5)
        dist = round(rng.uniform(0, 20), 2)
        pay = rng.choice(list(effect))
        tip = 0.5 + 0.2 * fare + 0.1 * tolls + 0.3 * pax + 0.05 * dist + effect[pay]
        rows.append((pax, dist, "10", "20", pay, fare, tolls, tip))
    df = spark.createDataFrame(rows, "passenger_count int, trip_distance double, "
                                     "PULocationID string, DOLocationID string, "
                                     "payment_type string, fare_amount double, "
                                     "tolls_amount double, tip_amount double")
    t = tips.terms(tips.fit(df))
    got = {c: w for c, (w, _) in t.numeric.items()}
    for c, want in {"fare_amount": 0.2, "tolls_amount": 0.1, "passenger_count": 0.3,
                    "trip_distance": 0.05}.items():
        assert math.isclose(got[c], want, abs_tol=1e-6), (c, got[c])
    pay = dict(t.categories["payment_type"])
    # Indicators of one feature are collinear with the intercept: only their
    # differences (and intercept + weight) are identified.
    assert math.isclose(pay["1"] - pay["2"], 1.5, abs_tol=1e-6)
    assert math.isclose(pay["1"] - pay["3"], 1.0, abs_tol=1e-6)
    base = t.intercept + dict(t.categories["PULocationID"])["10"] + \
        dict(t.categories["DOLocationID"])["20"]
    assert math.isclose(base + pay["3"], 0.5, abs_tol=1e-6)
