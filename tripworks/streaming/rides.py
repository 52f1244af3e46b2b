"""Ride-message transforms.

Every function takes and returns a DataFrame, so the same code runs over a
streaming read of the topic and over a batch read of the same messages.
Messages carry the broker envelope: key, value, topic, partition, offset,
timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripworks.functions import avro
from tripworks.schemas import flat_schema

RIDE_FIELDS = ("vendorId", "passenger_count", "trip_distance", "payment_type", "total_amount")
INT_FIELDS = ("vendorId", "passenger_count", "payment_type")

# Strict shape of a ride value: whole numbers for the int fields, numbers for
# the doubles; anything else leaves a field or the whole value NULL.
_STRICT = flat_schema(
    "vendorId int, passenger_count int, trip_distance double, payment_type int, "
    "total_amount double, tpep_pickup_datetime string")

# Lenient shape: every field as its JSON text, for converting mixed versions.
_LENIENT = flat_schema(
    "vendorId string, passenger_count string, trip_distance string, payment_type string, "
    "total_amount string, tpep_pickup_datetime string")

_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}

KEY_SCHEMA = flat_schema("vendorId int")

PICKUP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _objects(schema: T.StructType, c: str = "value") -> Column:
    """The JSON value as a list of objects of ``schema``. A list, as the parser
    stops at a closing brace: what comes after it shows only inside brackets. NULL
    for bytes that are not UTF-8 and for text that is not JSON."""
    text = F.col(c).cast("string")
    listed = F.concat(F.lit("["), F.when(F.is_valid_utf8(text), text), F.lit("]"))
    return F.from_json(listed, T.ArrayType(schema), _JSON_OPTIONS)


def _single(objects: Column, c: str = "value") -> Column:
    """The one object that a JSON value is; NULL if it is anything else."""
    text = F.col(c).cast("string")
    # Text with a bracket of its own after a brace may have closed the list early.
    # Then a mark that no sender can guess must come right after the first element.
    mark = F.xxhash64(text, F.lit(1)).cast("string")
    marked = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>", _JSON_OPTIONS)
    alone = F.when(text.rlike(r"\}\s*\]"), (F.size(marked) == 2) & (F.try_element_at(marked, F.lit(2)) == mark)).otherwise(True)
    return F.when((F.size(objects) == 1) & alone, F.try_element_at(objects, F.lit(1)))


def decode(messages: DataFrame) -> DataFrame:
    """Adds the five ride fields, ``pickup_text`` and ``reject_reason``.

    A message is valid (reason NULL) when its value is a UTF-8 JSON object with
    every ride field present, non-null and of its JSON type: whole numbers
    within 32 bits for the int fields, numbers for the doubles. Extra
    fields are ignored. Each value is parsed once, strictly; only a
    rejected value is parsed again, leniently, to name the reason.
    """
    parsed = messages.withColumn("__list", _objects(_STRICT)).withColumn("__r", _single(F.col("__list")))
    valid = F.lit(True)
    for f in RIDE_FIELDS:
        valid = valid & F.col(f"__r.{f}").isNotNull()
    lenient = _single(_objects(_LENIENT))
    present = F.lit(True)
    for f in RIDE_FIELDS:
        present = present & lenient[f].isNotNull()
    explain = (F.when(lenient.isNull(), F.lit("unparsable"))
               .when(~present, F.lit("missing_field"))
               .otherwise(F.lit("bad_type")))
    return parsed.select(
        *messages.columns,
        *[F.col(f"__r.{f}").alias(f) for f in RIDE_FIELDS],
        F.col("__r.tpep_pickup_datetime").alias("pickup_text"),
        F.when(~valid, explain).alias("reject_reason"),
    )


def valid_rides(messages: DataFrame) -> DataFrame:
    """Valid ride messages: envelope partition, offset and timestamp plus the
    five fields."""
    d = decode(messages)
    return d.where(F.col("reject_reason").isNull()).select(
        "partition", "offset", "timestamp", *RIDE_FIELDS)


def quarantine(messages: DataFrame) -> DataFrame:
    """Invalid ride messages with their envelope position and reason."""
    d = decode(messages)
    return d.where(F.col("reject_reason").isNotNull()).select(
        "partition", "offset", "timestamp", "key", "value", "reject_reason")


def key_vendor(messages: DataFrame) -> Column:
    """The vendor id in a message key's JSON; NULL when absent or unreadable."""
    return F.from_json(F.col("key").cast("string"), KEY_SCHEMA)["vendorId"]


# ------------------------------------------------------------ publishing


def ride_json_messages(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Yellow trips as keyed five-field JSON ride messages.

    Rows with a NULL in any of the five fields are not published. Fields
    keep this order; doubles print in their shortest round-trip form.
    ``keep`` carries extra columns along (such as a position to order by).
    """
    cols = {"vendorId": "VendorID", "passenger_count": "passenger_count",
            "trip_distance": "trip_distance", "payment_type": "payment_type",
            "total_amount": "total_amount"}
    complete = F.lit(True)
    for src in cols.values():
        complete = complete & F.col(src).isNotNull()
    return trips.where(complete).select(
        F.to_json(F.struct(F.col("VendorID").alias("vendorId"))).cast("binary").alias("key"),
        F.to_json(F.struct(*[F.col(src).alias(name) for name, src in cols.items()]))
        .cast("binary").alias("value"),
        *keep)


AVRO_KEY = flat_schema("vendorId int")
AVRO_VALUE = flat_schema(
    "vendorId int, passenger_count int, trip_distance float, payment_type int, "
    "total_amount float")


def ride_avro_messages(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Yellow trips as Avro ride messages (plain binary, no header): key
    ``{vendorId int}``, value of the five ride fields with the doubles
    narrowed to 32-bit floats. A row with a NULL field has no encoding:
    its ``value`` is NULL (see :func:`encodable`)."""
    key = avro.encode_record([(F.col("VendorID"), "int")])
    value = avro.encode_record([
        (F.col("VendorID"), "int"), (F.col("passenger_count"), "int"),
        (F.col("trip_distance"), "float"), (F.col("payment_type"), "int"),
        (F.col("total_amount"), "float")])
    return trips.select(key.alias("key"), value.alias("value"), *keep)


def encodable(messages: DataFrame) -> Column:
    return F.col("value").isNotNull()


def decode_avro(messages: DataFrame) -> DataFrame:
    """Ride records decoded from Avro values; ``ride`` is NULL for a value
    that does not decode."""
    return avro.decode_records(messages, "value", AVRO_VALUE, "ride")


# ------------------------------------------------------------ routing


def branch(rides: DataFrame, threshold: float = 40.0) -> DataFrame:
    """Valid messages tagged ``high`` (total at least ``threshold``) or ``low``,
    with key and value bytes unchanged."""
    d = decode(rides).where(F.col("reject_reason").isNull())
    return d.select(
        "partition", "offset",
        F.when(F.col("total_amount") >= F.lit(threshold), F.lit("high"))
        .otherwise(F.lit("low")).alias("branch"),
        "key", "value")


# ------------------------------------------------------------ versions


def _int_text(text: Column) -> Column:
    """An int from a JSON number's text or numeric text; NULL unless whole
    and within 32 bits."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^-?[0-9]+$"), trimmed.try_cast("int"))


def _double_text(text: Column) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$"),
                  trimmed.try_cast("double"))


def conform_versions(messages: DataFrame) -> DataFrame:
    """Mixed-version ride messages converted to one target schema.

    The target is the five ride fields plus ``pickup_datetime`` (from the
    newer writers' ``tpep_pickup_datetime`` text, NULL when absent). Numeric
    text converts. ``reject_reason`` is ``unparsable``, ``missing_field`` or
    ``bad_type``; rejected rows carry NULL fields.
    """
    m = messages.withColumn("__list", _objects(_LENIENT)).withColumn("__j", _single(F.col("__list")))
    ints = {f: _int_text(F.col(f"__j.{f}")) for f in INT_FIELDS}
    doubles = {f: _double_text(F.col(f"__j.{f}")) for f in ("trip_distance", "total_amount")}
    conv = {**ints, **doubles}
    pickup_text = F.col("__j.tpep_pickup_datetime")
    pickup = F.try_to_timestamp(pickup_text, F.lit(PICKUP_FORMAT))
    present = F.lit(True)
    typed = F.lit(True)
    for f in RIDE_FIELDS:
        present = present & F.col(f"__j.{f}").isNotNull()
        typed = typed & conv[f].isNotNull()
    typed = typed & (pickup_text.isNull() | pickup.isNotNull())
    reason = (F.when(F.col("__j").isNull(), F.lit("unparsable"))
              .when(~present, F.lit("missing_field"))
              .when(~typed, F.lit("bad_type")))
    m = m.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return m.select(
        "partition", "offset",
        *[F.when(ok, conv[f]).alias(f) for f in RIDE_FIELDS],
        F.when(ok, pickup).alias("pickup_datetime"),
        "reject_reason")


# ------------------------------------------------------------ compaction


def latest_per_key(messages: DataFrame) -> DataFrame:
    """Each vendor key's last message, as log compaction keeps it.

    Within a partition the highest offset wins; across partitions, the later
    timestamp, then the higher partition, then the higher offset. Two
    grouped ``max_by`` aggregates, both combined map-side.
    """
    keyed = messages.withColumn("vendorId", key_vendor(messages)).where(
        F.col("vendorId").isNotNull())
    payload = F.struct("partition", "offset", "timestamp", "value")
    per_partition = keyed.groupBy("vendorId", "partition").agg(
        F.max_by(payload, F.col("offset")).alias("m"))
    rank = F.struct(F.col("m.timestamp"), F.col("m.partition"), F.col("m.offset"))
    best = per_partition.groupBy("vendorId").agg(F.max_by(F.col("m"), rank).alias("m"))
    return best.select("vendorId", "m.partition", "m.offset", "m.timestamp", "m.value")


def latest_valid_ride(rides: DataFrame) -> DataFrame:
    """Per vendor, the valid ride with the greatest (timestamp, partition, offset)."""
    payload = F.struct("partition", "offset", "timestamp", "total_amount")
    rank = F.struct("timestamp", "partition", "offset")
    return rides.groupBy("vendorId").agg(F.max_by(payload, rank).alias("m")).select(
        "vendorId", F.col("m.partition").alias("last_partition"),
        F.col("m.offset").alias("last_offset"), F.col("m.timestamp").alias("last_timestamp"),
        F.col("m.total_amount").alias("last_total_amount"))


# ------------------------------------------------------------ time


CLOCKS = ("event", "broker", "processing")


def on_clock(rides: DataFrame, clock: str, pickup: Column, name: str = "at") -> DataFrame:
    """Adds the time that a stream computes in as ``name``: ``event``, the
    ``pickup`` time a ride carries; ``broker``, its envelope timestamp; or
    ``processing``, when its micro-batch runs."""
    if clock not in CLOCKS:
        raise ValueError(f"clock must be one of {CLOCKS}")
    return rides.withColumn(name, {"event": pickup, "broker": F.col("timestamp"), "processing": F.current_timestamp()}[clock])


def delivery_lags(messages: DataFrame, clock: str = "broker", size: str = "1 hour") -> DataFrame:
    """Per vendor and window of the chosen clock, how many seconds after their
    pickup ride messages reached the broker. Messages without a pickup time are
    skipped; a lag is negative where the broker's time is earlier."""
    timed = _with_pickup(messages)
    lag = F.unix_seconds("timestamp") - F.unix_seconds("event_time")
    rides = on_clock(timed, clock, F.col("event_time")).withColumn("lag", lag)
    return rides.groupBy(F.window("at", size).alias("w"), "vendorId").agg(
        F.count(F.lit(1)).alias("rides"), F.min("lag").alias("min_lag_seconds"), F.avg("lag").alias("mean_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"), F.count_if(F.col("lag") < 0).alias("negative_lags")).select(
        F.col("w.start").alias("window_start"), "vendorId", "rides", "min_lag_seconds", "mean_lag_seconds",
        "max_lag_seconds", "negative_lags")


# ------------------------------------------------------------ windows


def window_counts(rides: DataFrame, ts: str, size: str, slide: str | None = None) -> DataFrame:
    """Rides per vendor per tumbling (or sliding) window of ``ts``."""
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (rides.groupBy(w.alias("w"), "vendorId")
            .agg(F.count(F.lit(1)).alias("rides"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "vendorId", "rides"))


def session_counts(rides: DataFrame, ts: str, gap_seconds: int) -> DataFrame:
    """Per-vendor activity sessions: maximal runs in which each time is less
    than ``gap_seconds`` after the previous one; the session ends ``gap``
    after its last time.

    Spark merges session windows that merely touch, so the window gap is one
    microsecond short of ``gap`` and the microsecond is added back to the end.
    """
    window_gap = f"{gap_seconds * 1_000_000 - 1} microseconds"
    return (rides.groupBy(F.session_window(ts, window_gap).alias("s"), "vendorId")
            .agg(F.count(F.lit(1)).alias("rides"))
            .select("vendorId", F.col("s.start").alias("session_start"),
                    (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
                    "rides"))


def _with_pickup(messages: DataFrame) -> DataFrame:
    """Valid rides that carry a readable pickup time, with it as ``event_time``."""
    t = F.try_to_timestamp(F.col("pickup_text"), F.lit(PICKUP_FORMAT))
    return decode(messages).where(F.col("reject_reason").isNull()).withColumn("event_time", t).where(
        F.col("event_time").isNotNull())


def event_time_rides(rides: DataFrame) -> DataFrame:
    """Position, vendor and pickup time of the valid rides that carry one."""
    return _with_pickup(rides).select("partition", "offset", "vendorId", "event_time")


def envelope_schema() -> T.StructType:
    return flat_schema(
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp")
