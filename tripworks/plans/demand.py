"""How busy routes and services are: usual fares, trips that could share a car,
trips under way at once, and hours that stand out from a vendor's usual level."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripworks.operators.relational import checked_broadcast

ROUTE = ["pickup_locationid", "dropoff_locationid"]


def usual_fares(facts: DataFrame) -> DataFrame:
    """Per route, the median of the fares above 0 (``usual_fare``: the smallest
    that at least half of the trips do not exceed) and their number.

    Trips are first counted per route and fare, so a busy route is ranked by
    its different fares, not by its trips.
    """
    fares = facts.where("fare_amount > 0").groupBy(*ROUTE, "fare_amount").agg(F.count(F.lit(1)).alias("n"))
    route = Window.partitionBy(*ROUTE)
    upto = route.orderBy("fare_amount").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = fares.select("*", F.sum("n").over(upto).alias("upto"), F.sum("n").over(route).alias("route_trips"))
    return ranked.where(F.col("upto") * 2 >= F.col("route_trips")).groupBy(*ROUTE).agg(
        F.min("fare_amount").alias("usual_fare"), F.max("route_trips").alias("route_trips"))


def fares_above_usual(facts: DataFrame, usual: DataFrame, factor: float, min_trips: int) -> DataFrame:
    """Trips that cost more than ``factor`` times their route's usual fare, on
    routes with at least ``min_trips`` trips. ``usual`` comes from :func:`usual_fares`."""
    known = checked_broadcast(usual.where(F.col("route_trips") >= min_trips))
    # Fewer digits before the point leave room for an exact product.
    limit = F.col("usual_fare").try_cast("decimal(28,9)") * F.lit(Decimal(str(factor)))
    return facts.join(known, ROUTE).where(F.col("fare_amount") > limit).select(
        "tripid", "service_type", *ROUTE, "pickup_datetime", "fare_amount", "usual_fare", "route_trips")


def shared_pairs(facts: DataFrame, wait_seconds: int) -> DataFrame:
    """Per route, its trips and the most pairs of them that could share a car: two
    trips that start at most ``wait_seconds`` apart, no trip in two pairs.

    In a run of trips whose neighbours are that close, pairing neighbours leaves
    at most one trip over. Runs are found per route and day and then joined over
    midnight, so that no task holds all trips of a busy route.
    """
    starts = facts.groupBy(*ROUTE, F.to_date("pickup_datetime").alias("day"),
                           F.unix_micros("pickup_datetime").alias("first")).agg(F.count(F.lit(1)).alias("trips"))
    runs = starts.withColumn("last", F.col("first"))
    for keys in ([*ROUTE, "day"], ROUTE):
        in_order = Window.partitionBy(*keys).orderBy("first")
        apart = F.col("first") - F.lag("last").over(in_order) > wait_seconds * 1_000_000
        runs = runs.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
            "run", F.sum("apart").over(in_order)).groupBy(*keys, "run").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips"))
    return runs.groupBy(*ROUTE).agg(
        F.sum("trips").alias("trips"), F.sum(F.shiftright("trips", 1)).alias("shared_pairs"))


def peaks_under_way(trips: DataFrame) -> DataFrame:
    """Per ``feed`` and date with a pickup, the most trips under way at one moment
    and the first such moment. ``trips`` has ``feed``, ``pickup`` and ``dropoff``.

    A trip counts from its pickup until just before its dropoff. Each day is
    counted on its own; the trips it takes over are the sum of earlier days' changes.
    """
    lasts = F.col("dropoff") > F.col("pickup")
    change = lambda at, by, listed: F.struct(at.alias("at"), by.cast("int").alias("change"), F.lit(listed).alias("listed"))
    changes = trips.select("feed", F.explode(F.array(
        change(F.date_trunc("day", "pickup"), F.lit(0), True),
        change(F.when(lasts, F.col("pickup")), F.lit(1), False),
        change(F.when(lasts, F.col("dropoff")), F.lit(-1), False))).alias("c")).select("feed", "c.*").where("at IS NOT NULL")
    moments = changes.groupBy("feed", "at").agg(F.sum("change").alias("change"), F.bool_or("listed").alias("listed"))
    moments = moments.withColumn("pickup_date", F.to_date("at"))
    level = F.sum("change").over(Window.partitionBy("feed", "pickup_date").orderBy("at"))
    days = moments.withColumn("level", level).groupBy("feed", "pickup_date").agg(
        F.sum("change").alias("change"), F.bool_or("listed").alias("listed"),
        F.max(F.struct("level", (-F.unix_micros("at")).alias("before"))).alias("peak"))
    # One row per feed and day from here on.
    earlier = Window.partitionBy("feed").orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, -1)
    taken_over = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    return days.withColumn("peak_trips", F.col("peak.level") + taken_over).where("listed").select(
        "feed", "pickup_date", "peak_trips", F.timestamp_micros(-F.col("peak.before")).alias("peak_at"))


def watched_hours(counts: DataFrame, days: int = 7) -> DataFrame:
    """Every hour from a vendor's first one to the newest of any vendor, with its
    rides (0 where ``counts`` has no row) and how they compare with the mean of the
    same hour on the ``days`` days before: ``low`` below half of it, ``high`` above
    twice, else ``normal``; NULL while the vendor has fewer days behind it."""
    newest = counts.agg(F.max(F.unix_seconds("window_start"))).first()[0]
    hours = counts.groupBy("vendorId").agg(F.min("window_start").alias("first")).select("vendorId", F.explode(F.sequence(
        "first", F.timestamp_seconds(F.lit(newest).cast("long")), F.expr("INTERVAL 1 HOUR"))).alias("window_start"))
    filled = hours.join(counts.select("vendorId", "window_start", "rides"), ["vendorId", "window_start"], "left").fillna(0, ["rides"])
    before = Window.partitionBy("vendorId", F.hour("window_start")).orderBy("window_start").rowsBetween(-days, -1)
    usual = F.when(F.count("rides").over(before) == days, F.avg("rides").over(before))
    rides, level = F.col("rides"), F.col("usual_rides")
    return filled.withColumn("usual_rides", usual).withColumn(
        "status", F.when(level.isNull(), None).when(rides * 2 < level, "low").when(rides > level * 2, "high").otherwise("normal"))
