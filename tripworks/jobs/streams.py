"""Streaming jobs over the ride topic (``ride_messages``), the trip files and
the event files of a data folder.

Every job runs its streaming query to completion over the data present
(``availableNow``), with its own checkpoint under the shared work area, and
returns what its sink holds afterwards. Jobs that must survive a restart run
twice on the same checkpoint; the second run finds nothing new.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.operators.relational import checked_broadcast, sql_over_view
from tripworks.plans import demand
from tripworks.session import use_utc, work_path
from tripworks.sources.tables import read_table
from tripworks.streaming import answers, resends, rides, runner, topics

TOPIC = "ride_messages"

log = logging.getLogger(__name__)

DECODED_COLUMNS = ["partition", "offset", "timestamp", *rides.RIDE_FIELDS]


def _topic(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return runner.stream_table(spark, root, TOPIC)


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return rides.valid_rides(_topic(spark, root))


def _run_twice(start) -> None:
    """Runs a query, stops, and restarts it on the same checkpoint."""
    for _ in range(2):
        start()


def ride_stream_decode(spark: SparkSession, root: str) -> DataFrame:
    """Valid decoded rides; invalid messages go to the quarantine lane with
    their reason. Both lanes are written by one query, exactly once."""
    area = work_path(spark, "ride_stream_decode")
    decoded = rides.decode(_topic(spark, root)).withColumn(
        "lane", F.when(F.col("reject_reason").isNull(), F.lit("valid"))
        .otherwise(F.lit("quarantine")))
    out = decoded.select(*DECODED_COLUMNS, "key", "value", "reject_reason", "lane")
    _run_twice(lambda: runner.append_files(out, f"{area}/lanes", f"{area}/checkpoint",
                                           partition_by=["lane"]))
    lanes = spark.read.parquet(f"{area}/lanes")
    return lanes.where(F.col("lane") == "valid").select(*DECODED_COLUMNS)


def ride_stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine lane of the decoder: invalid messages and reasons."""
    area = work_path(spark, "ride_stream_quarantine")
    runner.append_files(rides.quarantine(_topic(spark, root)), f"{area}/out",
                        f"{area}/checkpoint")
    return spark.read.parquet(f"{area}/out")


def _counts_by_vendor(valid: DataFrame) -> DataFrame:
    return valid.groupBy("vendorId").agg(F.count(F.lit(1)).alias("rides"))


def vendor_ride_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running ride count per vendor; the final state after the topic is read."""
    area = work_path(spark, "vendor_ride_counts")
    counts = _counts_by_vendor(_valid(spark, root))
    _run_twice(lambda: runner.upsert_log(counts, f"{area}/updates", f"{area}/checkpoint",
                                         keys=["vendorId"]))
    return runner.latest_rows(spark, f"{area}/updates", ["vendorId"])


def vendor_count_state_read(spark: SparkSession, root: str) -> DataFrame:
    """Per-vendor counts read from the saved state of the running count
    query (its checkpoint), not from the topic."""
    area = work_path(spark, "vendor_count_state")
    counts = _counts_by_vendor(_valid(spark, root))
    runner.upsert_log(counts, f"{area}/updates", f"{area}/checkpoint", keys=["vendorId"])
    state = spark.read.format("statestore").load(f"{area}/checkpoint")
    # The value holds the count aggregate's buffer: a single running count.
    buffer = state.schema["value"].dataType.names[0]
    return state.select(F.col("key.vendorId").alias("vendorId"),
                        F.col("value").getField(buffer).cast("bigint").alias("rides"))


def _windowed(spark: SparkSession, name: str, counts: DataFrame) -> DataFrame:
    area = work_path(spark, name)
    keys = ["window_start", "vendorId"]
    _run_twice(lambda: runner.upsert_log(counts, f"{area}/updates", f"{area}/checkpoint",
                                         keys=keys))
    return runner.latest_rows(spark, f"{area}/updates", keys)


def vendor_minute_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rides per vendor per one-minute window of message time; late messages
    still count in their own window."""
    counts = rides.window_counts(_valid(spark, root), "timestamp", "1 minute")
    return _windowed(spark, "vendor_minute_counts", counts)


def vendor_minute_counts_expiring(spark: SparkSession, root: str,
                                  expiry: str = "1 hour") -> DataFrame:
    """One-minute window counts whose state is dropped once the newest
    message time passes the window's end by ``expiry``; later messages for
    it are dropped too."""
    valid = _valid(spark, root).withWatermark("timestamp", expiry)
    counts = rides.window_counts(valid, "timestamp", "1 minute")
    return _windowed(spark, "vendor_minute_counts_expiring", counts)


def vendor_sliding_counts(spark: SparkSession, root: str, size: str = "10 minutes",
                          slide: str = "5 minutes") -> DataFrame:
    """Rides per vendor in ``size`` windows starting every ``slide``."""
    counts = rides.window_counts(_valid(spark, root), "timestamp", size, slide)
    return _windowed(spark, "vendor_sliding_counts", counts)


def ride_demand_watch(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rides per vendor, silent hours included, and whether they are far
    below or above the vendor's usual level."""
    counts = rides.window_counts(_valid(spark, root), "timestamp", "1 hour")
    return demand.watched_hours(_windowed(spark, "ride_demand_watch", counts))


def ride_event_time_counts(spark: SparkSession, root: str) -> DataFrame:
    """One-minute counts in the pickup time carried by newer messages."""
    counts = rides.window_counts(rides.event_time_rides(_topic(spark, root)),
                                 "event_time", "1 minute")
    return _windowed(spark, "ride_event_time_counts", counts)


def vendor_session_counts(spark: SparkSession, root: str, gap_seconds: int = 60) -> DataFrame:
    """Per-vendor sessions of message time separated by gaps of
    ``gap_seconds`` or more."""
    area = work_path(spark, "vendor_session_counts")
    sessions = rides.session_counts(_valid(spark, root), "timestamp", gap_seconds)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{area}/sessions")

    _run_twice(lambda: runner.run_batches(sessions, write, f"{area}/checkpoint",
                                          mode="complete"))
    return spark.read.parquet(f"{area}/sessions")


def ride_amount_branch(spark: SparkSession, root: str, threshold: float = 40.0) -> DataFrame:
    """Valid messages routed to a high or low branch by total amount; each
    branch is its own folder (topic), and messages are forwarded unchanged."""
    area = work_path(spark, "ride_amount_branch")
    routed = rides.branch(_topic(spark, root), threshold)
    _run_twice(lambda: runner.append_files(routed, f"{area}/topics", f"{area}/checkpoint",
                                           partition_by=["branch"]))
    return spark.read.parquet(f"{area}/topics").select(
        "partition", "offset", "branch", "key", "value")


def ride_stream_tap(spark: SparkSession, root: str) -> DataFrame:
    """Every message, unchanged, appended to a file sink as it arrives."""
    area = work_path(spark, "ride_stream_tap")
    topic = _topic(spark, root)
    _run_twice(lambda: runner.append_files(topic, f"{area}/sink", f"{area}/checkpoint"))
    return spark.read.parquet(f"{area}/sink").select(
        "key", "value", "topic", "partition", "offset", "timestamp")


def ride_stream_dedup(spark: SparkSession, root: str, seconds: int = 600) -> DataFrame:
    """Resent messages (same key and value bytes) processed once; a message is
    a resend when an equal one was sent within ``seconds`` of it."""
    area = work_path(spark, "ride_stream_dedup")
    messages = _topic(spark, root).select(
        "partition", "offset", "timestamp", "key", "value",
        F.col("_metadata.file_modification_time").alias("__landed"),
        F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    arrival = ["__landed", "__file", "__row"]
    resends.drop_resends(messages, arrival, seconds, area)
    return resends.drop_resends(messages, arrival, seconds, area)  # a restart adds nothing


def ride_stream_sql(spark: SparkSession, root: str) -> DataFrame:
    """Ride totals per payment type, computed by SQL over a streaming view."""
    area = work_path(spark, "ride_stream_sql")
    agg = sql_over_view(_valid(spark, root), "ride_stream", RIDE_STREAM_SQL)
    _run_twice(lambda: runner.upsert_log(agg, f"{area}/updates", f"{area}/checkpoint",
                                         keys=["payment_type"]))
    return runner.latest_rows(spark, f"{area}/updates", ["payment_type"])


# The statement run over the streaming view of decoded rides.
RIDE_STREAM_SQL = """
SELECT payment_type, count(*) AS rides, sum(total_amount) AS total_amount,
       avg(trip_distance) AS avg_trip_distance
FROM ride_stream
GROUP BY payment_type
"""


def ride_stream_to_table(spark: SparkSession, root: str,
                         table: str = "ride_events") -> DataFrame:
    """Decoded rides delivered to a catalog table exactly once, over two runs."""
    area = work_path(spark, "ride_stream_to_table")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    valid = _valid(spark, root)
    _run_twice(lambda: runner.append_table(valid, table, f"{area}/table", f"{area}/checkpoint"))
    return spark.table(table).select(*DECODED_COLUMNS)


def vendor_state_join(spark: SparkSession, root: str) -> DataFrame:
    """Inner join of two per-vendor states of the ride stream: the latest
    valid ride and the running ride count."""
    area = work_path(spark, "vendor_state_join")
    latest = rides.latest_valid_ride(_valid(spark, root))
    counts = _counts_by_vendor(_valid(spark, root))
    runner.upsert_log(latest, f"{area}/latest", f"{area}/checkpoint-latest", keys=["vendorId"])
    runner.upsert_log(counts, f"{area}/counts", f"{area}/checkpoint-counts", keys=["vendorId"])
    a = runner.latest_rows(spark, f"{area}/latest", ["vendorId"])
    b = runner.latest_rows(spark, f"{area}/counts", ["vendorId"])
    return b.join(a, "vendorId", "inner").select(
        "vendorId", "rides", "last_partition", "last_offset", "last_timestamp",
        "last_total_amount")


def latest_ride_per_vendor(spark: SparkSession, root: str) -> DataFrame:
    """The compacted topic: each vendor key's last message."""
    return rides.latest_per_key(read_table(spark, root, TOPIC))


def ride_version_conform(spark: SparkSession, root: str) -> DataFrame:
    """Every message converted to the target ride schema, or set aside with
    a reason."""
    area = work_path(spark, "ride_version_conform")
    conformed = rides.conform_versions(_topic(spark, root))
    runner.append_files(conformed, f"{area}/out", f"{area}/checkpoint")
    return spark.read.parquet(f"{area}/out")


def trip_stream_zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Streamed high-volume trips with pickup and dropoff zone names from the
    small zone table (broadcast to every task; unmatched ids keep NULL)."""
    area = work_path(spark, "trip_stream_zone_lookup")
    use_utc(spark)
    trips = runner.stream_table(spark, root, "hvfhv_trips")
    zones = read_table(spark, root, "taxi_zones")
    out = trips
    for role, col in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        names = checked_broadcast(zones.select(F.col("LocationID").alias(f"__{role}"),
                                               F.col("Zone").alias(f"{role}_zone")))
        out = out.join(names, F.col(col) == F.col(f"__{role}"), "left").drop(f"__{role}")
    out = out.select("hvfhs_license_num", "pickup_datetime", "PULocationID", "pickup_zone",
                     "DOLocationID", "dropoff_zone")
    runner.append_files(out, f"{area}/out", f"{area}/checkpoint")
    return spark.read.parquet(f"{area}/out")


def _clicks_and_purchases(spark: SparkSession, root: str) -> DataFrame:
    """The event stream with clicks as events that purchases answer."""
    use_utc(spark)
    kind = F.col("event_type")
    asks = F.when(kind == "click", True).when(kind == "purchase", False)
    return runner.stream_table(spark, root, "events").select(
        F.col("event_id").cast("bigint").alias("id"), F.col("user_id").cast("bigint").alias("user"),
        F.col("ts").cast("timestamp").alias("ts"), asks.alias("asks"))


def event_stream_join(spark: SparkSession, root: str, within_seconds: int = 600) -> DataFrame:
    """Each click joined with the same user's purchases in the following
    ``within_seconds``, in whatever order and files the events arrive."""
    pairs = answers.pair_answers(_clicks_and_purchases(spark, root), within_seconds, work_path(spark, "event_stream_join"))
    return pairs.select(F.col("asked_id").alias("click_id"), F.col("answer_id").alias("purchase_id"),
                        F.col("user").alias("user_id"), F.col("asked_ts").alias("click_ts"),
                        F.col("answer_ts").alias("purchase_ts"))


def clicks_without_purchase(spark: SparkSession, root: str, within_seconds: int = 600) -> DataFrame:
    """Clicks that the same user followed with no purchase within
    ``within_seconds``, once that time is over."""
    area = work_path(spark, "clicks_without_purchase")
    answers.pair_answers(_clicks_and_purchases(spark, root), within_seconds, area)
    return answers.unanswered(spark, area, within_seconds).select(
        F.col("asked_id").alias("click_id"), F.col("user").alias("user_id"), F.col("asked_ts").alias("click_ts"))


def ride_delivery_lag(spark: SparkSession, root: str, clock: str = "broker") -> DataFrame:
    """How long after pickup ride messages reached the broker, per vendor and hour
    of the chosen clock (see :func:`tripworks.streaming.rides.on_clock`)."""
    return _windowed(spark, "ride_delivery_lag", rides.delivery_lags(_topic(spark, root), clock))


def ride_json_publish(spark: SparkSession, root: str, partitions: int = 8) -> DataFrame:
    """Yellow trips published as keyed five-field JSON ride messages.

    Messages are partitioned by key (vendor) and keep the input row order
    (file, then row position) within each partition. Returns the published
    messages as read back from the topic folder.
    """
    area = work_path(spark, "ride_json_publish")
    trips = read_table(spark, root, "yellow_trips").select(
        "*", F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.row_index").alias("__row"))
    messages = rides.ride_json_messages(trips, keep=["__file", "__row"])
    topics.publish(messages, ["__file", "__row"], partitions, f"{area}/topic")
    return spark.read.parquet(f"{area}/topic").select("key", "value")


def enrich_with_latest(valid: DataFrame, area: str) -> DataFrame:
    """Runs the stream of valid rides to its end, joining each ride with its
    vendor's latest ride at that point of the stream.

    Every micro-batch first brings the vendor table up to date with its own
    rides, then joins them with it, so rides of an early batch get early values.
    A batch that runs again overwrites its own folders.
    """
    spark = valid.sparkSession
    columns = ["vendorId", "partition", "offset", "timestamp", "total_amount"]

    def enrich(batch: DataFrame, batch_id: int) -> None:
        seen = batch.select(*columns)
        if batch_id > 0:
            seen = seen.unionByName(spark.read.parquet(f"{area}/table/{batch_id - 1}").toDF(*columns))
        current = f"{area}/table/{batch_id}"
        rides.latest_valid_ride(seen).write.mode("overwrite").parquet(current)
        table = checked_broadcast(spark.read.parquet(current).select(
            "vendorId", F.col("last_offset").alias("vendor_last_offset"),
            F.col("last_timestamp").alias("vendor_last_timestamp"),
            F.col("last_total_amount").alias("vendor_last_total_amount")))
        batch.select(*columns).join(table, "vendorId", "left").write.mode("overwrite").parquet(
            f"{area}/enriched/batch_id={batch_id}")

    runner.run_batches(valid, enrich, f"{area}/checkpoint")
    return spark.read.parquet(f"{area}/enriched").select(
        "partition", "offset", "timestamp", "vendorId", "total_amount",
        "vendor_last_offset", "vendor_last_timestamp", "vendor_last_total_amount")


def ride_stream_table_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Each streamed valid ride with its vendor's latest ride at that point."""
    return enrich_with_latest(_valid(spark, root), work_path(spark, "ride_stream_table_enrich"))


def ride_avro_publish(spark: SparkSession, root: str, partitions: int = 8) -> DataFrame:
    """Yellow trips published as Avro ride messages.

    Rows that cannot be encoded (a NULL field) are counted, logged and
    skipped; the rest are published keyed by vendor in input row order.
    """
    area = work_path(spark, "ride_avro_publish")
    trips = read_table(spark, root, "yellow_trips").select(
        "*", F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.row_index").alias("__row"))
    messages = rides.ride_avro_messages(trips, keep=["__file", "__row"]).cache()
    failed = messages.where(~rides.encodable(messages)).count()
    if failed:
        log.warning("ride_avro_publish: %d rows could not be encoded and were skipped", failed)
    topics.publish(messages.where(rides.encodable(messages)), ["__file", "__row"], partitions,
                   f"{area}/topic")
    messages.unpersist()
    return spark.read.parquet(f"{area}/topic").select("key", "value")


def decode_avro_rides(messages: DataFrame) -> DataFrame:
    """The five ride fields of every Avro message that decodes; the others
    are counted and logged, then skipped."""
    decoded = rides.decode_avro(messages).select("ride").cache()
    failed = decoded.where(F.col("ride").isNull()).count()
    if failed:
        log.warning("ride_avro_decode: %d messages failed to decode and were skipped", failed)
    return decoded.where(F.col("ride").isNotNull()).select("ride.*")
