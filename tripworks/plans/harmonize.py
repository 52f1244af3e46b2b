"""Historical yellow layouts brought to the current yellow schema by meaning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripworks.schemas import YELLOW

# Legacy payment texts (compared upper-case) and the current payment codes.
LEGACY_PAYMENT_CODES = {
    "CREDIT": 1, "CRD": 1,
    "CASH": 2, "CSH": 2,
    "NO CHARGE": 3, "NOC": 3,
    "DISPUTE": 4, "DIS": 4,
    "UNK": 5,
}

# Current column -> (old-layout column, middle-layout column). Columns not
# listed have no legacy counterpart and become NULL.
LEGACY_COLUMNS = {
    "tpep_pickup_datetime": ("Trip_Pickup_DateTime", "pickup_datetime"),
    "tpep_dropoff_datetime": ("Trip_Dropoff_DateTime", "dropoff_datetime"),
    "passenger_count": ("Passenger_Count", "passenger_count"),
    "trip_distance": ("Trip_Distance", "trip_distance"),
    "RatecodeID": ("Rate_Code", "rate_code"),
    "store_and_fwd_flag": ("store_and_forward", "store_and_fwd_flag"),
    "payment_type": ("Payment_Type", "payment_type"),
    "fare_amount": ("Fare_Amt", "fare_amount"),
    "extra": ("surcharge", "surcharge"),
    "mta_tax": ("mta_tax", "mta_tax"),
    "tip_amount": ("Tip_Amt", "tip_amount"),
    "tolls_amount": ("Tolls_Amt", "tolls_amount"),
    "total_amount": ("Total_Amt", "total_amount"),
}


def legacy_payment_code(c: Column) -> Column:
    up = F.upper(c)
    out = None
    for text, code in LEGACY_PAYMENT_CODES.items():
        out = F.when(up == F.lit(text), F.lit(code)) if out is None else out.when(
            up == F.lit(text), F.lit(code))
    return out


def _legacy_value(current: str, col: Column) -> Column:
    if current == "RatecodeID":
        return F.when(F.trim(col).rlike(r"^-?[0-9]+$"), F.trim(col).try_cast("int"))
    if current == "payment_type":
        return legacy_payment_code(col)
    return col


def to_current(legacy: DataFrame, mapping: Mapping[str, str], layout: str) -> DataFrame:
    """One legacy layout in the current columns, plus ``layout`` and
    ``source_file``."""
    cols = []
    for field in YELLOW.fields:
        src = mapping.get(field.name)
        value = F.lit(None) if src is None else _legacy_value(field.name, F.col(src))
        cols.append(value.cast(field.dataType).alias(field.name))
    return legacy.select(*cols, F.lit(layout).alias("layout"), F.col("source_file"))


def harmonize(current: DataFrame, mid: DataFrame, old: DataFrame) -> DataFrame:
    """Current, middle and oldest yellow layouts as one table of current
    columns; a narrow projection and a union, no shuffle."""
    cur = current.select(*YELLOW.fieldNames(), F.lit("current").alias("layout"), "source_file")
    old_map = {k: v[0] for k, v in LEGACY_COLUMNS.items()}
    mid_map = {k: v[1] for k, v in LEGACY_COLUMNS.items()}
    return (cur.unionByName(to_current(mid, mid_map, "mid"))
            .unionByName(to_current(old, old_map, "old")))
