"""Fare estimates for trips of feeds that carry no fare.

The model is a small set of tables learnt from metered trips: the mean fare by
trip duration, and how far the fares of each pickup and dropoff zone lie above or
below it. It uses nothing else, so any feed with times and zones can be scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripworks.functions.columns import duration_seconds

#: Trips are told apart by whole minutes up to this; longer ones count as this long.
LONGEST = 180
#: A zone's own fares count in full only far beyond this many trips.
PRIOR_TRIPS = 200
EXACT = "decimal(28,9)"


@dataclass(frozen=True)
class FareModel:
    """Mean fare per minute of duration (the last one for unknown durations) and
    additions per zone id."""

    by_minute: np.ndarray
    pickup: dict[int, float]
    dropoff: dict[int, float]

    def estimate(self, minutes: pd.Series, pickup: pd.Series, dropoff: pd.Series) -> np.ndarray:
        known = minutes.notna() & (minutes >= 0)
        slot = np.where(known, minutes.fillna(0).clip(0, LONGEST), LONGEST + 1).astype(int)
        zones = pickup.map(self.pickup).fillna(0) + dropoff.map(self.dropoff).fillna(0)
        return np.maximum(self.by_minute[slot] + zones.to_numpy(float), 0)


def _minutes(pickup: str, dropoff: str):
    return F.floor(duration_seconds(pickup, dropoff) / 60).alias("minutes")


def learn_fares(trips: DataFrame, pickup: str, dropoff: str, fare: str = "fare_amount") -> FareModel:
    """Learns from the trips with a fare above 0. Sums are exact decimals, so the
    same trips always give the same model. Minutes without trips take the value
    between their neighbours'. At most one row per minute and zone pair is
    aggregated further, and only one per minute or zone reaches the driver."""
    paid = trips.where((F.col(fare) > 0) & (F.col(fare) < float("inf"))).select(
        _minutes(pickup, dropoff), F.col("PULocationID").alias("pickup"), F.col("DOLocationID").alias("dropoff"),
        F.col(fare).cast(EXACT).alias("fare"))
    slot = F.when(F.col("minutes") >= 0, F.least("minutes", F.lit(LONGEST)))
    cells = paid.groupBy(slot.alias("minute"), "pickup", "dropoff").agg(
        F.count("*").alias("trips"), F.sum("fare").alias("fares")).cache()
    minutes = cells.groupBy("minute").agg(F.sum("trips").alias("trips"), F.sum("fares").alias("fares")).toPandas()
    total = float(minutes["fares"].sum() or 0) / max(1, minutes["trips"].sum())
    known = minutes.dropna(subset=["minute"]).sort_values("minute")
    means = (known["fares"].astype(float) / known["trips"]).to_numpy()
    by_minute = np.full(LONGEST + 2, total)
    if len(known):
        by_minute[:-1] = np.interp(np.arange(LONGEST + 1), known["minute"].astype(int), means)
    usual = F.element_at(F.array(*map(F.lit, by_minute.tolist())), F.coalesce("minute", F.lit(LONGEST + 1)).cast("int") + 1)
    above = (F.col("fares") - F.col("trips") * usual.cast("decimal(18,6)")).cast(EXACT)

    def additions(zone: str) -> dict[int, float]:
        rows = cells.where(F.col(zone).isNotNull()).groupBy(zone).agg(
            F.sum("trips").alias("trips"), F.sum(above).alias("above")).collect()
        # Each end explains half of what a trip's zones do.
        return {r[zone]: float(r["above"]) / (r["trips"] + PRIOR_TRIPS) / 2 for r in rows}

    model = FareModel(by_minute, additions("pickup"), additions("dropoff"))
    cells.unpersist()
    return model


def estimate_fares(trips: DataFrame, model: FareModel, pickup: str, dropoff: str, name: str = "estimated_fare") -> DataFrame:
    """Adds a finite estimate of at least 0 to every trip. Only durations and zones
    go to Python, one chunk of trips at a time."""
    @F.pandas_udf("double")
    def score(chunks: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for chunk in chunks:
            yield pd.Series(model.estimate(*chunk))

    return trips.withColumn(name, score(_minutes(pickup, dropoff), "PULocationID", "DOLocationID"))
