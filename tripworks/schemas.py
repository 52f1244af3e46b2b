"""Declared schemas of the trip feeds, the zone seed and the ride messages.

Column names and types are those the monthly feeds declare. Raw files are
always read under these schemas, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
    "float": T.FloatType(), "string": T.StringType(), "timestamp": T.TimestampType(),
    "date": T.DateType(), "binary": T.BinaryType(), "boolean": T.BooleanType(),
}


def flat_schema(spec: str) -> T.StructType:
    """A flat, all-nullable schema from ``"name type, name type"`` text
    (simple types only), usable before a session exists."""
    fields = []
    for item in spec.split(","):
        name, dtype = item.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[dtype], True))
    return T.StructType(fields)


YELLOW = flat_schema(
    "VendorID int, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
    "passenger_count int, trip_distance double, RatecodeID int, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type int, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double")

GREEN = flat_schema(
    "VendorID int, lpep_pickup_datetime timestamp, lpep_dropoff_datetime timestamp, "
    "store_and_fwd_flag string, RatecodeID int, PULocationID int, DOLocationID int, "
    "passenger_count int, trip_distance double, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
    "total_amount double, payment_type int, trip_type int, congestion_surcharge double")

FHV = flat_schema(
    "dispatching_base_num string, pickup_datetime timestamp, dropoff_datetime timestamp, "
    "PULocationID int, DOLocationID int, SR_Flag int")

HVFHV = flat_schema(
    "hvfhs_license_num string, dispatching_base_num string, pickup_datetime timestamp, "
    "dropoff_datetime timestamp, PULocationID int, DOLocationID int, SR_Flag string")

YELLOW_OLD = flat_schema(
    "vendor_name string, Trip_Pickup_DateTime timestamp, Trip_Dropoff_DateTime timestamp, "
    "Passenger_Count int, Trip_Distance double, Start_Lon double, Start_Lat double, "
    "Rate_Code string, store_and_forward string, End_Lon double, End_Lat double, "
    "Payment_Type string, Fare_Amt double, surcharge double, mta_tax double, Tip_Amt double, "
    "Tolls_Amt double, Total_Amt double")

YELLOW_MID = flat_schema(
    "vendor_id string, pickup_datetime timestamp, dropoff_datetime timestamp, "
    "passenger_count int, trip_distance double, pickup_longitude double, pickup_latitude double, "
    "rate_code string, store_and_fwd_flag string, dropoff_longitude double, "
    "dropoff_latitude double, payment_type string, fare_amount double, surcharge double, "
    "mta_tax double, tip_amount double, tolls_amount double, total_amount double")

ZONES = flat_schema("LocationID int, Borough string, Zone string, service_zone string")

# Broker envelope of a message as a reader sees it.
ENVELOPE = flat_schema(
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")

# The five ride fields of a published ride message.
RIDE = flat_schema(
    "vendorId int, passenger_count int, trip_distance double, payment_type int, "
    "total_amount double")

# Feed name (the landing-file prefix before ``_tripdata_``) to its schema.
FEEDS = {
    "yellow": YELLOW,
    "green": GREEN,
    "fhv": FHV,
    "fhvhv": HVFHV,
}

# Pickup and dropoff timestamp columns of each feed.
FEED_TIMES = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "fhv": ("pickup_datetime", "dropoff_datetime"),
    "fhvhv": ("pickup_datetime", "dropoff_datetime"),
}

# Table name of each feed in a data folder.
FEED_TABLES = {
    "yellow": "yellow_trips",
    "green": "green_trips",
    "fhv": "fhv_trips",
    "fhvhv": "hvfhv_trips",
}
