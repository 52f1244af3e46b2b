"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant computes one job's result directly from the stored tables,
registered as views under their table names. The tests run both and compare
the rows; the SQL is a second, independent statement of the same rules.
"""

from __future__ import annotations

from tripworks import schemas

# Payment type labels, as a SQL CASE over the code.
_PAYMENT_CASE = ("CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' "
                 "WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' "
                 "WHEN 6 THEN 'Voided trip' END")

_MONEY = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
          "improvement_surcharge", "total_amount")


def _staged_sql(table: str, pickup: str, dropoff: str, feed_cols: list[str],
                trip_type: str, where: str = "TRUE") -> str:
    head = [dropoff, "PULocationID", "DOLocationID", "payment_type"]
    rest = [c for c in feed_cols if c not in head and c not in ("VendorID", pickup)]
    order = ", ".join(f"{c} ASC NULLS LAST" for c in head + rest)
    money = ", ".join(f"CAST({c} AS DECIMAL(38,9)) AS {c}" for c in _MONEY)
    return f"""(SELECT
  md5(CAST(VendorID AS VARCHAR) || '-' || strftime({pickup}, '%Y-%m-%d %H:%M:%S')) AS tripid,
  VendorID AS vendorid, RatecodeID AS ratecodeid, PULocationID AS pickup_locationid,
  DOLocationID AS dropoff_locationid, {pickup} AS pickup_datetime,
  {dropoff} AS dropoff_datetime, store_and_fwd_flag, passenger_count,
  CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance, CAST({trip_type} AS INTEGER) AS trip_type,
  {money}, payment_type, {_PAYMENT_CASE} AS payment_type_description,
  CAST(congestion_surcharge AS DECIMAL(38,9)) AS congestion_surcharge
FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, {pickup} ORDER BY {order}) AS rn
      FROM {table} WHERE VendorID IS NOT NULL AND ({where})) WHERE rn = 1)"""


def stg_green(where: str = "TRUE") -> str:
    return _staged_sql("green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime",
                       schemas.GREEN.fieldNames(), "trip_type", where)


def stg_yellow(where: str = "TRUE") -> str:
    return _staged_sql("yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                       schemas.YELLOW.fieldNames(), "1", where)


STAGE_GREEN_TRIPS = f"SELECT * FROM {stg_green()}"
STAGE_YELLOW_TRIPS = f"SELECT * FROM {stg_yellow()}"

STG_FHV = """(SELECT
  md5(coalesce(dispatching_base_num, '') || '-' ||
      coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '')) AS tripid,
  dispatching_base_num, PULocationID AS pickup_locationid, DOLocationID AS dropoff_locationid,
  CAST(SR_Flag AS INTEGER) AS sr_flag, pickup_datetime, dropoff_datetime
FROM fhv_trips)"""

STAGE_FHV_TRIPS = f"SELECT * FROM {STG_FHV}"

DIM_ZONES_SQL = """(SELECT LocationID AS locationid, Borough AS borough, Zone AS zone,
  replace(service_zone, 'Boro Zone', 'Green Zone') AS service_zone FROM taxi_zones)"""

DIM_ZONES = f"SELECT * FROM {DIM_ZONES_SQL}"

_KNOWN = f"(SELECT * FROM {DIM_ZONES_SQL} WHERE borough <> 'Unknown')"

FACT_TRIPS_SQL = f"""(SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid,
  t.pickup_locationid, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
  t.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
  t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count,
  t.trip_distance, t.trip_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount,
  t.tolls_amount, t.improvement_surcharge, t.total_amount, t.payment_type,
  t.payment_type_description, t.congestion_surcharge
FROM (SELECT *, 'Green' AS service_type FROM {stg_green()}
      UNION ALL SELECT *, 'Yellow' AS service_type FROM {stg_yellow()}) t
JOIN {_KNOWN} pz ON t.pickup_locationid = pz.locationid
JOIN {_KNOWN} dz ON t.dropoff_locationid = dz.locationid)"""

FACT_TRIPS = f"SELECT * FROM {FACT_TRIPS_SQL}"

_MART_SUMS = {"fare": "fare_amount", "extra": "extra", "mta_tax": "mta_tax",
              "tip_amount": "tip_amount", "tolls_amount": "tolls_amount",
              "improvement_surcharge": "improvement_surcharge",
              "total_amount": "total_amount", "congestion_surcharge": "congestion_surcharge"}

MART_SQL = "(SELECT pickup_zone AS revenue_zone, date_trunc('month', pickup_datetime) AS " \
    "revenue_month, service_type, " + ", ".join(
        f"sum({c}) AS revenue_monthly_{n}" for n, c in _MART_SUMS.items()) + \
    ", count(*) AS total_monthly_trips, " \
    "CAST(avg(passenger_count) AS DOUBLE) AS avg_monthly_passenger_count, " \
    "CAST(avg(trip_distance) AS DOUBLE) AS avg_monthly_trip_distance " \
    f"FROM {FACT_TRIPS_SQL} GROUP BY 1, 2, 3)"

MONTHLY_ZONE_REVENUE = f"SELECT * FROM {MART_SQL}"

FACT_FHV_SQL = f"""(SELECT t.tripid, t.dispatching_base_num, t.pickup_locationid,
  t.dropoff_locationid, pz.borough AS pickup_borough, pz.zone AS pickup_zone, t.sr_flag,
  dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, t.pickup_datetime, t.dropoff_datetime
FROM {STG_FHV} t
JOIN {_KNOWN} pz ON t.pickup_locationid = pz.locationid
JOIN {_KNOWN} dz ON t.dropoff_locationid = dz.locationid)"""

FACT_FHV_TRIPS = f"SELECT * FROM {FACT_FHV_SQL}"

FACT_TRIPS_IN_RANGE = f"""SELECT count(*) AS trips FROM {FACT_TRIPS_SQL}
WHERE pickup_datetime BETWEEN TIMESTAMPTZ '2019-01-01 00:00:00+00'
  AND TIMESTAMPTZ '2020-12-31 00:00:00+00'"""

RIDES_BY_MONTH = f"""SELECT CAST(month(pickup_datetime) AS INTEGER) AS month,
  count(pickup_datetime) AS rides FROM {FACT_FHV_SQL}
WHERE pickup_datetime IS NOT NULL GROUP BY 1"""


def _test_rows(model: str, staged: str, dropoff_sev: str) -> str:
    return f"""SELECT 'unique_{model}_tripid' AS test_name, '{model}' AS model,
  'tripid' AS column_name, 'warn' AS severity,
  (SELECT count(*) FROM (SELECT tripid FROM {staged} WHERE tripid IS NOT NULL
   GROUP BY tripid HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'not_null_{model}_tripid', '{model}', 'tripid', 'warn',
  (SELECT count(*) FROM {staged} WHERE tripid IS NULL)
UNION ALL SELECT 'relationships_{model}_pickup_locationid', '{model}', 'pickup_locationid', 'warn',
  (SELECT count(*) FROM {staged} s WHERE pickup_locationid IS NOT NULL AND NOT EXISTS
   (SELECT 1 FROM taxi_zones z WHERE z.LocationID = s.pickup_locationid))
UNION ALL SELECT 'relationships_{model}_dropoff_locationid', '{model}', 'dropoff_locationid',
  '{dropoff_sev}',
  (SELECT count(*) FROM {staged} s WHERE dropoff_locationid IS NOT NULL AND NOT EXISTS
   (SELECT 1 FROM taxi_zones z WHERE z.LocationID = s.dropoff_locationid))
UNION ALL SELECT 'accepted_values_{model}_payment_type', '{model}', 'payment_type', 'warn',
  (SELECT count(DISTINCT payment_type) FROM {staged}
   WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6))"""


TRIP_DATA_TESTS = f"""SELECT test_name, model, column_name, severity, CAST(failures AS BIGINT)
  AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM (
{_test_rows('stg_green_tripdata', stg_green(), 'error')}
UNION ALL
{_test_rows('stg_yellow_tripdata', stg_yellow(), 'warn')}
UNION ALL SELECT 'not_null_dm_monthly_zone_revenue_revenue_monthly_total_amount',
  'dm_monthly_zone_revenue', 'revenue_monthly_total_amount', 'error',
  (SELECT count(*) FROM {MART_SQL} WHERE revenue_monthly_total_amount IS NULL))"""

_FILE_MONTH = "regexp_extract(source_file, '(\\d{4}-\\d{2})', 1)"

INCREMENTAL_TRIP_LOAD = f"""WITH existing AS (SELECT * FROM
  {stg_yellow(f"{_FILE_MONTH} BETWEEN '2019-01' AND '2020-06'")}),
batch AS (SELECT * FROM {stg_yellow(f"{_FILE_MONTH} BETWEEN '2020-05' AND '2020-12'")})
SELECT * FROM existing
UNION ALL SELECT * FROM batch WHERE tripid NOT IN (SELECT tripid FROM existing)"""

_REPORT_COMMON = """SELECT VendorID, lpep_pickup_datetime AS pickup_datetime,
  lpep_dropoff_datetime AS dropoff_datetime, PULocationID, passenger_count, trip_distance,
  fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
  congestion_surcharge, 'green' AS service_type FROM green_trips
UNION ALL SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID,
  passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
  improvement_surcharge, total_amount, congestion_surcharge, 'yellow' FROM yellow_trips"""

MONTHLY_REVENUE_REPORT = "SELECT PULocationID AS revenue_zone, date_trunc('month', " \
    "pickup_datetime) AS revenue_month, service_type, " + ", ".join(
        f"sum({c}) AS revenue_monthly_{n}" for n, c in _MART_SUMS.items()) + \
    ", avg(passenger_count) AS avg_monthly_passenger_count, " \
    "avg(trip_distance) AS avg_monthly_trip_distance " \
    f"FROM ({_REPORT_COMMON}) GROUP BY 1, 2, 3"


def _hourly(table: str, pickup: str) -> str:
    return f"""(SELECT date_trunc('hour', {pickup}) AS hour, PULocationID AS zone,
  sum(total_amount) AS amount, count(*) AS number_records FROM {table}
  WHERE {pickup} >= TIMESTAMPTZ '2020-01-01 00:00:00+00' GROUP BY 1, 2)"""


HOURLY_ZONE_REVENUE = f"SELECT * FROM {_hourly('green_trips', 'lpep_pickup_datetime')}"

SERVICE_REVENUE_COMPARISON = f"""SELECT coalesce(g.hour, y.hour) AS hour,
  coalesce(g.zone, y.zone) AS zone, z.Zone AS zone_name, g.amount AS green_amount,
  g.number_records AS green_number_records, y.amount AS yellow_amount,
  y.number_records AS yellow_number_records
FROM {_hourly('green_trips', 'lpep_pickup_datetime')} g
FULL OUTER JOIN {_hourly('yellow_trips', 'tpep_pickup_datetime')} y
  ON g.hour = y.hour AND g.zone = y.zone
JOIN taxi_zones z ON z.LocationID = coalesce(g.zone, y.zone)"""

TRIPS_ON_DAY = """SELECT count(*) AS trips FROM hvfhv_trips
WHERE CAST(pickup_datetime AS DATE) = DATE '2021-02-15'"""

LARGEST_TIP_TRIPS = """SELECT tpep_pickup_datetime, tpep_dropoff_datetime FROM yellow_trips
WHERE tip_amount = (SELECT max(tip_amount) FROM yellow_trips)"""

TOP_DESTINATIONS = """SELECT dz.Zone AS dropoff_zone, count(*) AS trips
FROM yellow_trips t
LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
WHERE pz.Zone = 'Central Concourse'
  AND CAST(t.tpep_pickup_datetime AS DATE) = DATE '2019-01-14'
GROUP BY 1"""

PRICIEST_ROUTES = """SELECT pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone,
  avg(t.total_amount) AS avg_total_amount
FROM yellow_trips t
LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
GROUP BY 1, 2"""

BUSIEST_ROUTES = """SELECT pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone, count(*) AS frequency
FROM hvfhv_trips t
LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
GROUP BY 1, 2
ORDER BY frequency DESC, pickup_zone ASC NULLS LAST, dropoff_zone ASC NULLS LAST
LIMIT 5"""

LONGEST_TRIPS = """SELECT hvfhs_license_num, pickup_datetime, dropoff_datetime,
  CAST(epoch(dropoff_datetime) - epoch(pickup_datetime) AS BIGINT) AS duration_seconds
FROM hvfhv_trips WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
ORDER BY duration_seconds DESC, pickup_datetime, hvfhs_license_num NULLS LAST,
  dispatching_base_num NULLS LAST
LIMIT 5"""

LICENSEE_FREQUENCY = """SELECT hvfhs_license_num, count(*) AS frequency FROM hvfhv_trips
GROUP BY 1"""

DISTINCT_BASES = """SELECT count(DISTINCT dispatching_base_num) AS distinct_bases FROM fhv_trips"""

BASE_CODE_LABELS = """SELECT dispatching_base_num,
  CASE WHEN n IS NOT NULL THEN
    (CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END) ||
    lpad(lower(printf('%x', n)), CAST(greatest(3, length(printf('%x', n))) AS INTEGER), '0')
  END AS base_id
FROM (SELECT dispatching_base_num,
        CASE WHEN regexp_full_match(substr(dispatching_base_num, 2), '[0-9]+')
             THEN TRY_CAST(substr(dispatching_base_num, 2) AS BIGINT) END AS n
      FROM (SELECT DISTINCT dispatching_base_num FROM fhv_trips))"""

DUPLICATE_TRIP_KEYS = "SELECT VendorID, tpep_pickup_datetime, CAST(sum(n) AS BIGINT) AS rows, " \
    "count(*) AS distinct_rows FROM (SELECT " + ", ".join(schemas.YELLOW.fieldNames()) + \
    ", source_file, count(*) AS n FROM yellow_trips WHERE VendorID IS NOT NULL GROUP BY " + \
    ", ".join(schemas.YELLOW.fieldNames()) + ", source_file) " \
    "GROUP BY 1, 2 HAVING sum(n) > 1"

NULL_KEY_COUNTS = """SELECT 'yellow' AS feed, source_file, count(*) AS rows,
  count(*) FILTER (WHERE VendorID IS NULL) AS null_vendor_rows FROM yellow_trips GROUP BY 2
UNION ALL SELECT 'green', source_file, count(*), count(*) FILTER (WHERE VendorID IS NULL)
FROM green_trips GROUP BY 2"""

UNACCEPTED_PAYMENT_TYPES = f"""SELECT 'green' AS service, payment_type, count(*) AS rows
FROM {stg_green()} WHERE payment_type IS NOT NULL AND payment_type NOT IN (1,2,3,4,5,6) GROUP BY 2
UNION ALL SELECT 'yellow', payment_type, count(*)
FROM {stg_yellow()} WHERE payment_type IS NOT NULL AND payment_type NOT IN (1,2,3,4,5,6) GROUP BY 2"""


def _orphans(service: str, staged: str, role: str) -> str:
    return f"""SELECT '{service}' AS service, '{role}' AS role, {role}_locationid AS locationid,
  count(*) AS rows FROM {staged}
WHERE {role}_locationid IS NOT NULL
  AND {role}_locationid NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
GROUP BY 3"""


ORPHAN_ZONE_REFS = "\nUNION ALL\n".join(
    _orphans(s, q, r) for s, q in (("green", stg_green()), ("yellow", stg_yellow()))
    for r in ("pickup", "dropoff"))


def _newest(feed: str, table: str, ts: str) -> str:
    return f"""SELECT '{feed}' AS feed, max({ts}) AS newest_pickup FROM {table}
WHERE {ts} <= TIMESTAMPTZ '2021-07-01 00:00:00+00'"""


FEED_FRESHNESS = """SELECT feed, newest_pickup,
  (epoch(TIMESTAMPTZ '2021-07-01 00:00:00+00') - epoch(newest_pickup)) / 3600.0 AS age_hours,
  CASE WHEN (epoch(TIMESTAMPTZ '2021-07-01 00:00:00+00') - epoch(newest_pickup)) / 3600.0 <= 6
       THEN 'fresh' ELSE 'stale' END AS status
FROM (""" + "\nUNION ALL\n".join([
    _newest("yellow", "yellow_trips", "tpep_pickup_datetime"),
    _newest("green", "green_trips", "lpep_pickup_datetime"),
    _newest("fhv", "fhv_trips", "pickup_datetime"),
    _newest("fhvhv", "hvfhv_trips", "pickup_datetime")]) + ")"

_SOURCE = [("source_file", "string")]
_PROFILED = {
    "taxi_zones": [(f.name, f.dataType.simpleString()) for f in schemas.ZONES.fields],
    "yellow_trips": [(f.name, f.dataType.simpleString()) for f in schemas.YELLOW.fields] + _SOURCE,
    "green_trips": [(f.name, f.dataType.simpleString()) for f in schemas.GREEN.fields] + _SOURCE,
    "fhv_trips": [(f.name, f.dataType.simpleString()) for f in schemas.FHV.fields] + _SOURCE,
    "hvfhv_trips": [(f.name, f.dataType.simpleString()) for f in schemas.HVFHV.fields] + _SOURCE,
    "yellow_old_layout": [(f.name, f.dataType.simpleString())
                          for f in schemas.YELLOW_OLD.fields] + _SOURCE,
    "yellow_mid_layout": [(f.name, f.dataType.simpleString())
                          for f in schemas.YELLOW_MID.fields] + _SOURCE,
    "ride_messages": [(f.name, f.dataType.simpleString()) for f in schemas.ENVELOPE.fields],
}

TABLE_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {i + 1} AS position, '{c}' AS column_name,
  '{d}' AS data_type, (SELECT count(*) FROM {t}) AS row_count,
  (SELECT count(*) FROM {t} WHERE "{c}" IS NULL) AS null_count"""
    for t, cols in _PROFILED.items() for i, (c, d) in enumerate(cols))

# ------------------------------------------------------------------ lake layout

YELLOW_BY_PICKUP_DATE = """SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date
FROM yellow_trips"""

PRUNED_DISTINCT_VENDORS = """SELECT DISTINCT VendorID FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2019-06-30'"""

PARTITION_ROW_STATS = """SELECT 'yellow_tripdata_partitioned' AS table_name,
  strftime(CAST(tpep_pickup_datetime AS DATE), '%Y%m%d') AS partition_id, count(*) AS total_rows
FROM yellow_trips GROUP BY 2"""

TRIPS_IN_PERIOD = """SELECT count(*) AS trips FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2020-12-31'
  AND VendorID IN (1)"""

BASE_TRIPS_IN_PERIOD = """SELECT count(*) AS trips FROM fhv_trips
WHERE CAST(dropoff_datetime AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2019-02-01'
  AND dispatching_base_num IN ('B10451', 'B11000', 'B15555')"""

TIME_GRAIN_PARTITIONS = """SELECT *, strftime(tpep_pickup_datetime, '%Y%m') AS partition_id
FROM yellow_trips"""

RETENTION_PURGE = """SELECT * FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMPTZ '2020-01-02 00:00:00+00'"""

FEED_EXTERNAL_TABLE = "SELECT * FROM yellow_trips"

# ------------------------------------------------------------------ ride topic

# Messages whose value is a JSON object, with that object as ``o``.
_RIDE_OBJECTS = """(SELECT partition, "offset", "timestamp", key, value, topic,
  CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS o
  FROM (SELECT *, try(decode(value)) AS t FROM ride_messages))"""

_INT_OK = ("(json_type(o, '$.{f}') IN ('UBIGINT', 'BIGINT') AND "
           "TRY_CAST(o->>'$.{f}' AS INTEGER) IS NOT NULL)")
_NUM_OK = "json_type(o, '$.{f}') IN ('UBIGINT', 'BIGINT', 'DOUBLE')"

_VALID_CONDITION = " AND ".join(
    [_INT_OK.format(f=f) for f in ("vendorId", "passenger_count", "payment_type")] +
    [_NUM_OK.format(f=f) for f in ("trip_distance", "total_amount")])

VALID_RIDES_SQL = f"""(SELECT partition, "offset", "timestamp", key, value, o,
  CAST(o->>'$.vendorId' AS INTEGER) AS vendorId,
  CAST(o->>'$.passenger_count' AS INTEGER) AS passenger_count,
  CAST(o->>'$.trip_distance' AS DOUBLE) AS trip_distance,
  CAST(o->>'$.payment_type' AS INTEGER) AS payment_type,
  CAST(o->>'$.total_amount' AS DOUBLE) AS total_amount
FROM {_RIDE_OBJECTS} WHERE o IS NOT NULL AND {_VALID_CONDITION})"""

RIDE_STREAM_DECODE = f"""SELECT partition, "offset", "timestamp", vendorId, passenger_count,
  trip_distance, payment_type, total_amount FROM {VALID_RIDES_SQL}"""

VENDOR_RIDE_COUNTS = f"SELECT vendorId, count(*) AS rides FROM {VALID_RIDES_SQL} GROUP BY 1"

VENDOR_MINUTE_COUNTS = f"""SELECT date_trunc('minute', "timestamp") AS window_start,
  date_trunc('minute', "timestamp") + INTERVAL 1 MINUTE AS window_end, vendorId,
  count(*) AS rides FROM {VALID_RIDES_SQL} GROUP BY 1, 2, 3"""

VENDOR_SLIDING_COUNTS = f"""WITH starts AS (
  SELECT vendorId, to_timestamp(floor(epoch("timestamp") / 300) * 300) AS s
  FROM {VALID_RIDES_SQL})
SELECT w AS window_start, w + INTERVAL 10 MINUTE AS window_end, vendorId, count(*) AS rides
FROM (SELECT vendorId, s AS w FROM starts
      UNION ALL SELECT vendorId, s - INTERVAL 5 MINUTE FROM starts)
GROUP BY 1, 2, 3"""

RIDE_EVENT_TIME_COUNTS = f"""SELECT date_trunc('minute', et) AS window_start,
  date_trunc('minute', et) + INTERVAL 1 MINUTE AS window_end, vendorId, count(*) AS rides
FROM (SELECT vendorId, try_strptime(o->>'$.tpep_pickup_datetime', '%Y-%m-%d %H:%M:%S') AS et
      FROM {VALID_RIDES_SQL}) WHERE et IS NOT NULL GROUP BY 1, 2, 3"""

VENDOR_SESSION_COUNTS = f"""WITH ordered AS (
  SELECT vendorId, "timestamp" AS ts,
    CASE WHEN lag("timestamp") OVER (PARTITION BY vendorId ORDER BY "timestamp") IS NULL
           OR "timestamp" - lag("timestamp") OVER (PARTITION BY vendorId ORDER BY "timestamp")
              >= INTERVAL 60 SECOND THEN 1 ELSE 0 END AS starts
  FROM {VALID_RIDES_SQL}),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY vendorId ORDER BY ts
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM ordered)
SELECT vendorId, min(ts) AS session_start, max(ts) + INTERVAL 60 SECOND AS session_end,
  count(*) AS rides FROM numbered GROUP BY vendorId, session"""

RIDE_AMOUNT_BRANCH = f"""SELECT partition, "offset",
  CASE WHEN total_amount >= 40.0 THEN 'high' ELSE 'low' END AS branch, key, value
FROM {VALID_RIDES_SQL}"""

RIDE_STREAM_TAP = """SELECT key, value, topic, partition, "offset", "timestamp"
FROM ride_messages"""

RIDE_STREAM_SQL = f"""SELECT payment_type, count(*) AS rides, sum(total_amount) AS total_amount,
  avg(trip_distance) AS avg_trip_distance FROM {VALID_RIDES_SQL} GROUP BY 1"""

VENDOR_STATE_JOIN = f"""WITH v AS (SELECT * FROM {VALID_RIDES_SQL}),
latest AS (SELECT vendorId,
  arg_max(struct_pack(p := partition, o := "offset", t := "timestamp", a := total_amount),
          struct_pack(t := "timestamp", p := partition, o := "offset")) AS m
  FROM v GROUP BY 1)
SELECT c.vendorId, c.rides, m.p AS last_partition, m.o AS last_offset, m.t AS last_timestamp,
  m.a AS last_total_amount
FROM (SELECT vendorId, count(*) AS rides FROM v GROUP BY 1) c JOIN latest USING (vendorId)"""

LATEST_RIDE_PER_VENDOR = """WITH keyed AS (
  SELECT TRY_CAST(json_extract(try(decode(key)), '$.vendorId') AS INTEGER) AS vendorId,
    json_type(try(decode(key)), '$.vendorId') AS kt, partition, "offset", "timestamp", value
  FROM ride_messages),
per_partition AS (SELECT vendorId, partition,
  arg_max(struct_pack(p := partition, o := "offset", t := "timestamp", v := value), "offset") AS m
  FROM keyed WHERE vendorId IS NOT NULL AND kt IN ('UBIGINT', 'BIGINT') GROUP BY 1, 2)
SELECT vendorId, m.p AS partition, m.o AS "offset", m.t AS "timestamp", m.v AS value FROM (
  SELECT vendorId, arg_max(m, struct_pack(t := m.t, p := m.p, o := m.o)) AS m
  FROM per_partition GROUP BY 1)"""

_LENIENT_INT = ("CASE WHEN json_type(o, '$.{f}') IN ('UBIGINT', 'BIGINT') OR "
                "(json_type(o, '$.{f}') = 'VARCHAR' AND regexp_full_match(trim(o->>'$.{f}'), "
                "'-?[0-9]+')) THEN TRY_CAST(trim(o->>'$.{f}') AS INTEGER) END")
_LENIENT_NUM = ("CASE WHEN json_type(o, '$.{f}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR "
                "(json_type(o, '$.{f}') = 'VARCHAR' AND regexp_full_match(trim(o->>'$.{f}'), "
                "'-?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][-+]?[0-9]+)?')) "
                "THEN TRY_CAST(trim(o->>'$.{f}') AS DOUBLE) END")

_RIDE_FIELD_NAMES = ("vendorId", "passenger_count", "trip_distance", "payment_type",
                     "total_amount")

RIDE_VERSION_CONFORM = f"""WITH c AS (SELECT partition, "offset", o,
  {_LENIENT_INT.format(f='vendorId')} AS vendorId,
  {_LENIENT_INT.format(f='passenger_count')} AS passenger_count,
  {_LENIENT_NUM.format(f='trip_distance')} AS trip_distance,
  {_LENIENT_INT.format(f='payment_type')} AS payment_type,
  {_LENIENT_NUM.format(f='total_amount')} AS total_amount,
  o->>'$.tpep_pickup_datetime' AS pickup_text,
  try_strptime(o->>'$.tpep_pickup_datetime', '%Y-%m-%d %H:%M:%S') AS pickup
  FROM {_RIDE_OBJECTS}),
r AS (SELECT *, CASE
  WHEN o IS NULL THEN 'unparsable'
  WHEN {' OR '.join(f"coalesce(json_type(o, '$.{f}'), 'NULL') = 'NULL'" for f in _RIDE_FIELD_NAMES)}
    THEN 'missing_field'
  WHEN {' OR '.join(f"{f} IS NULL" for f in _RIDE_FIELD_NAMES)}
    OR (pickup_text IS NOT NULL AND pickup IS NULL) THEN 'bad_type'
  END AS reject_reason FROM c)
SELECT partition, "offset",
  {', '.join(f"CASE WHEN reject_reason IS NULL THEN {f} END AS {f}" for f in _RIDE_FIELD_NAMES)},
  CASE WHEN reject_reason IS NULL THEN pickup END AS pickup_datetime, reject_reason FROM r"""

# ------------------------------------------------------------------ other streams

TRIP_STREAM_ZONE_LOOKUP = """SELECT t.hvfhs_license_num, t.pickup_datetime, t.PULocationID,
  pz.Zone AS pickup_zone, t.DOLocationID, dz.Zone AS dropoff_zone
FROM hvfhv_trips t
LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID"""

EVENT_STREAM_JOIN = """SELECT c.event_id AS click_id, p.event_id AS purchase_id,
  c.user_id AS user_id, c.ts AS click_ts, p.ts AS purchase_ts
FROM events c JOIN events p ON c.user_id = p.user_id
  AND p.ts >= c.ts AND p.ts <= c.ts + INTERVAL 10 MINUTE
WHERE c.event_type = 'click' AND p.event_type = 'purchase'"""

RIDE_JSON_PUBLISH = """SELECT encode('{"vendorId":' || VendorID || '}') AS key,
  encode('{"vendorId":' || VendorID || ',"passenger_count":' || passenger_count ||
         ',"trip_distance":' || CAST(trip_distance AS VARCHAR) ||
         ',"payment_type":' || payment_type ||
         ',"total_amount":' || CAST(total_amount AS VARCHAR) || '}') AS value
FROM yellow_trips
WHERE VendorID IS NOT NULL AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL
  AND payment_type IS NOT NULL AND total_amount IS NOT NULL"""

_LEGACY_PAYMENT = """CASE upper({c}) WHEN 'CREDIT' THEN 1 WHEN 'CRD' THEN 1 WHEN 'CASH' THEN 2
  WHEN 'CSH' THEN 2 WHEN 'NO CHARGE' THEN 3 WHEN 'NOC' THEN 3 WHEN 'DISPUTE' THEN 4
  WHEN 'DIS' THEN 4 WHEN 'UNK' THEN 5 END"""
_LEGACY_RATE = "CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"

HARMONIZE_YELLOW_LAYOUTS = f"""SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
  passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
  payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
  total_amount, congestion_surcharge, 'current' AS layout, source_file FROM yellow_trips
UNION ALL SELECT NULL, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
  {_LEGACY_RATE.format(c='rate_code')}, store_and_fwd_flag, NULL, NULL,
  {_LEGACY_PAYMENT.format(c='payment_type')}, fare_amount, surcharge, mta_tax, tip_amount,
  tolls_amount, NULL, total_amount, NULL, 'mid', source_file FROM yellow_mid_layout
UNION ALL SELECT NULL, Trip_Pickup_DateTime, Trip_Dropoff_DateTime, Passenger_Count,
  Trip_Distance, {_LEGACY_RATE.format(c='Rate_Code')}, store_and_forward, NULL, NULL,
  {_LEGACY_PAYMENT.format(c='Payment_Type')}, Fare_Amt, surcharge, mta_tax, Tip_Amt, Tolls_Amt,
  NULL, Total_Amt, NULL, 'old', source_file FROM yellow_old_layout"""

# ------------------------------------------------------------------ tip regression

TIP_FEATURE_TABLE = """SELECT passenger_count, trip_distance, CAST(PULocationID AS VARCHAR)
  AS PULocationID, CAST(DOLocationID AS VARCHAR) AS DOLocationID,
  CAST(payment_type AS VARCHAR) AS payment_type, fare_amount, tolls_amount, tip_amount
FROM yellow_trips WHERE fare_amount IS NOT NULL AND fare_amount <> 0"""


def _numeric_info(c: str) -> str:
    return f"""SELECT '{c}' AS input, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max,
  avg({c})::DOUBLE AS mean, quantile_disc({c}, 0.5)::DOUBLE AS median,
  stddev_samp({c})::DOUBLE AS stddev, NULL::BIGINT AS category_count,
  count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM labelled"""


def _category_info(c: str) -> str:
    return f"""SELECT '{c}', NULL, NULL, NULL, NULL, NULL, count(DISTINCT {c}),
  count(*) FILTER (WHERE {c} IS NULL) FROM labelled"""


TIP_FEATURE_INFO = f"WITH labelled AS ({TIP_FEATURE_TABLE} AND tip_amount IS NOT NULL)\n" + \
    "\nUNION ALL\n".join(
        _numeric_info(c) if c in ("passenger_count", "trip_distance", "fare_amount",
                                  "tolls_amount") else _category_info(c)
        for c in ("passenger_count", "trip_distance", "PULocationID", "DOLocationID",
                  "payment_type", "fare_amount", "tolls_amount"))

RIDE_STREAM_QUARANTINE = f"""SELECT partition, "offset", "timestamp", key, value, CASE
  WHEN o IS NULL THEN 'unparsable'
  WHEN {' OR '.join(f"coalesce(json_type(o, '$.{f}'), 'NULL') = 'NULL'" for f in _RIDE_FIELD_NAMES)}
    THEN 'missing_field'
  ELSE 'bad_type' END AS reject_reason
FROM {_RIDE_OBJECTS} WHERE o IS NULL OR NOT coalesce({_VALID_CONDITION}, false)"""


ZONE_DAILY_TRIP_COUNTS = f"""SELECT CAST(pickup_datetime AS DATE) AS pickup_date, pickup_locationid,
  pickup_zone, service_type, count(*) AS trips, sum(total_amount) AS total_amount
FROM {FACT_TRIPS_SQL} GROUP BY 1, 2, 3, 4"""


def _outside(feed: str, table: str, ts: str) -> str:
    start = ("CAST(regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) || '-01 00:00:00' "
             "AS TIMESTAMPTZ)")
    return f"""SELECT '{feed}' AS feed, source_file, count(*) AS rows,
  count(*) FILTER (WHERE {ts} < {start}) AS before_month,
  count(*) FILTER (WHERE {ts} >= {start} + INTERVAL 1 MONTH) AS after_month
FROM {table} GROUP BY 2"""


LATE_ROW_REPORT = "\nUNION ALL\n".join([
    _outside("yellow", "yellow_trips", "tpep_pickup_datetime"),
    _outside("green", "green_trips", "lpep_pickup_datetime"),
    _outside("fhv", "fhv_trips", "pickup_datetime"),
    _outside("fhvhv", "hvfhv_trips", "pickup_datetime")])


FHV_ZONE_COVERAGE = """WITH known AS (SELECT DISTINCT LocationID FROM taxi_zones
                 WHERE Borough <> 'Unknown')
SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS month, count(*) AS rows,
  count(*) FILTER (WHERE PULocationID IN (SELECT LocationID FROM known)
                     AND DOLocationID IN (SELECT LocationID FROM known)) AS kept_rows,
  count(*) FILTER (WHERE PULocationID IN (SELECT LocationID FROM known)
                     AND DOLocationID IN (SELECT LocationID FROM known)) / count(*) AS kept_share
FROM fhv_trips GROUP BY 1"""


YELLOW_PAYMENT_HISTORY = f"""WITH months AS (SELECT date_trunc('month', tpep_pickup_datetime) AS pickup_month,
  {_PAYMENT_CASE} AS payment_label, count(*) AS trips,
  sum(CAST(total_amount AS DECIMAL(38,9))) AS total_amount, sum(CAST(tip_amount AS DECIMAL(38,9))) AS tip_amount
  FROM ({HARMONIZE_YELLOW_LAYOUTS}) GROUP BY 1, 2)
SELECT pickup_month, payment_label, trips, trips / sum(trips) OVER (PARTITION BY pickup_month) AS trip_share,
  total_amount, tip_amount FROM months"""


def _mart_upto(month: str) -> str:
    only = f"{_FILE_MONTH} <= '{month}'"
    return MART_SQL.replace(stg_green(), stg_green(only)).replace(stg_yellow(), stg_yellow(only))


MART_RELEASE_DIFF = f"""SELECT coalesce(p.revenue_zone, c.revenue_zone) AS revenue_zone,
  coalesce(p.revenue_month, c.revenue_month) AS revenue_month, coalesce(p.service_type, c.service_type) AS service_type,
  CASE WHEN p.service_type IS NULL THEN 'added' WHEN c.service_type IS NULL THEN 'removed' ELSE 'changed' END AS change,
  p.total_monthly_trips AS published_trips, c.total_monthly_trips AS candidate_trips,
  p.revenue_monthly_total_amount AS published_total_amount, c.revenue_monthly_total_amount AS candidate_total_amount
FROM {_mart_upto('2020-11')} p FULL JOIN {MART_SQL} c ON p.revenue_zone IS NOT DISTINCT FROM c.revenue_zone
  AND p.revenue_month = c.revenue_month AND p.service_type = c.service_type
WHERE (p.total_monthly_trips, {", ".join(f"p.revenue_monthly_{n}" for n in _MART_SUMS)}) IS DISTINCT FROM
  (c.total_monthly_trips, {", ".join(f"c.revenue_monthly_{n}" for n in _MART_SUMS)})"""

DIM_BASES = """WITH texts AS (
  SELECT dispatching_base_num AS raw, 1 AS fhv, 0 AS hvfhv, NULL AS license FROM fhv_trips
  UNION ALL SELECT dispatching_base_num, 0, 1, hvfhs_license_num FROM hvfhv_trips)
SELECT upper(trim(raw, ' ')) AS base_num, CAST(sum(fhv) AS BIGINT) AS fhv_trips, CAST(sum(hvfhv) AS BIGINT) AS hvfhv_trips,
  count(DISTINCT raw) AS spellings,
  coalesce(list_sort(list(DISTINCT license) FILTER (license IS NOT NULL)), []) AS license_nums
FROM texts WHERE regexp_full_match(upper(trim(raw, ' ')), 'B[0-9]{5}') GROUP BY 1"""

ZONE_RANGE_PARTITIONS = """SELECT *, CASE WHEN PULocationID >= 0 AND PULocationID < 300
  THEN PULocationID // 50 * 50 END AS range_start FROM hvfhv_trips"""

REVENUE_RESTATEMENT = f"""WITH months AS (SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
  {_FILE_MONTH} AS load_month, count(*) AS trips,
  sum(CAST(coalesce(total_amount, 0) AS DECIMAL(38,9))) AS total_amount FROM yellow_trips GROUP BY 1, 2)
SELECT *, CAST(sum(trips) OVER (PARTITION BY pickup_month ORDER BY load_month) AS BIGINT) AS trips_to_date,
  sum(total_amount) OVER (PARTITION BY pickup_month ORDER BY load_month) AS total_amount_to_date FROM months"""

CLICKS_WITHOUT_PURCHASE = """SELECT event_id AS click_id, user_id, ts AS click_ts FROM events c
WHERE event_type = 'click' AND ts + INTERVAL 10 MINUTE < (SELECT max(ts) FROM events) AND NOT EXISTS (
  SELECT 1 FROM events p WHERE p.event_type = 'purchase' AND p.user_id = c.user_id
    AND p.ts >= c.ts AND p.ts <= c.ts + INTERVAL 10 MINUTE)"""

RIDE_DELIVERY_LAG = f"""WITH lags AS (SELECT vendorId, "timestamp" AS sent,
    CAST(floor(epoch("timestamp")) - epoch(pickup) AS BIGINT) AS lag
  FROM (SELECT vendorId, "timestamp", try_strptime(o->>'$.tpep_pickup_datetime', '%Y-%m-%d %H:%M:%S') AS pickup
        FROM {VALID_RIDES_SQL}) WHERE pickup IS NOT NULL)
SELECT date_trunc('hour', sent) AS window_start, vendorId, count(*) AS rides, min(lag) AS min_lag_seconds,
  avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds, count(*) FILTER (lag < 0) AS negative_lags
FROM lags GROUP BY 1, 2"""

FARE_AUDIT = f"""WITH paid AS (SELECT *, count(*) OVER (PARTITION BY pickup_locationid, dropoff_locationid) AS route_trips,
    row_number() OVER (PARTITION BY pickup_locationid, dropoff_locationid ORDER BY fare_amount) AS place
  FROM {FACT_TRIPS_SQL} WHERE fare_amount > 0),
usual AS (SELECT pickup_locationid, dropoff_locationid, fare_amount AS usual_fare FROM paid WHERE place = (route_trips + 1) // 2)
SELECT tripid, service_type, pickup_locationid, dropoff_locationid, pickup_datetime, fare_amount, usual_fare, route_trips
FROM paid JOIN usual USING (pickup_locationid, dropoff_locationid)
WHERE route_trips >= 20 AND fare_amount > usual_fare + usual_fare + usual_fare"""

SHAREABLE_TRIPS = f"""WITH trips AS (SELECT pickup_locationid, dropoff_locationid, pickup_datetime,
    CASE WHEN pickup_datetime <= lag(pickup_datetime) OVER (PARTITION BY pickup_locationid, dropoff_locationid
      ORDER BY pickup_datetime) + INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS apart FROM {FACT_TRIPS_SQL}),
runs AS (SELECT pickup_locationid, dropoff_locationid, sum(apart) OVER (PARTITION BY pickup_locationid, dropoff_locationid
    ORDER BY pickup_datetime) AS run FROM trips),
sizes AS (SELECT pickup_locationid, dropoff_locationid, run, count(*) AS n FROM runs GROUP BY 1, 2, 3)
SELECT pickup_locationid, dropoff_locationid, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS shared_pairs
FROM sizes GROUP BY 1, 2"""

PEAK_TRIPS_UNDER_WAY = """WITH trips AS (
  SELECT 'yellow' AS feed, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM yellow_trips
  UNION ALL SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips
  UNION ALL SELECT 'fhv', pickup_datetime, dropoff_datetime FROM fhv_trips
  UNION ALL SELECT 'fhvhv', pickup_datetime, dropoff_datetime FROM hvfhv_trips),
days AS (SELECT DISTINCT feed, date_trunc('day', p) AS day FROM trips),
changes AS (SELECT feed, p AS moment, 1 AS n FROM trips WHERE d > p UNION ALL SELECT feed, d, -1 FROM trips WHERE d > p
  UNION ALL SELECT feed, day, 0 FROM days),
moments AS (SELECT feed, moment, sum(n) AS n FROM changes GROUP BY 1, 2),
levels AS (SELECT feed, moment, date_trunc('day', moment) AS day, sum(n) OVER (PARTITION BY feed ORDER BY moment) AS level FROM moments)
SELECT feed, CAST(day AS DATE) AS pickup_date, CAST(level AS BIGINT) AS peak_trips, moment AS peak_at
FROM levels JOIN days USING (feed, day)
QUALIFY row_number() OVER (PARTITION BY feed, day ORDER BY level DESC, moment) = 1"""

RIDE_DEMAND_WATCH = f"""WITH counts AS (SELECT vendorId, date_trunc('hour', "timestamp") AS hour, count(*) AS rides
  FROM {VALID_RIDES_SQL} GROUP BY 1, 2),
hours AS (SELECT vendorId, unnest(generate_series(min(hour), (SELECT max(hour) FROM counts), INTERVAL 1 HOUR)) AS hour
  FROM counts GROUP BY vendorId),
filled AS (SELECT vendorId, hour, coalesce(rides, 0) AS rides FROM hours LEFT JOIN counts USING (vendorId, hour)),
usual AS (SELECT h.vendorId, h.hour, h.rides, CASE WHEN count(p.rides) = 7 THEN avg(p.rides) END AS usual_rides
  FROM filled h LEFT JOIN filled p ON p.vendorId = h.vendorId AND p.hour < h.hour AND p.hour >= h.hour - INTERVAL 168 HOUR
    AND hour(p.hour) = hour(h.hour) GROUP BY 1, 2, 3)
SELECT vendorId, hour AS window_start, rides, usual_rides, CASE WHEN usual_rides IS NULL THEN NULL
  WHEN rides < usual_rides / 2 THEN 'low' WHEN rides > usual_rides * 2 THEN 'high' ELSE 'normal' END AS status FROM usual"""
