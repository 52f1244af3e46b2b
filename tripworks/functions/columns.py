"""Scalar column functions.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation and can be used in SQL through
:func:`register_sql_functions`.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text layout of a timestamp inside a surrogate key.
KEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Payment type codes of the trip feeds and their labels.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_text(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """Text of one key part: timestamps as ``yyyy-MM-dd HH:mm:ss``, NULL as empty."""
    col = _col(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(col, KEY_TIME_FORMAT)
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts joined by ``-`` (pass :func:`key_text` parts)."""
    return F.md5(F.concat_ws("-", *parts))


def decode_code(c: str | Column, mapping: Mapping[object, str]) -> Column:
    """Label of a code; NULL for a code that is not in ``mapping``."""
    col = _col(c)
    out = None
    for code, label in mapping.items():
        out = F.when(col == F.lit(code), F.lit(label)) if out is None else out.when(
            col == F.lit(code), F.lit(label))
    return out


def payment_type_description(c: str | Column) -> Column:
    return decode_code(c, PAYMENT_TYPES)


def replace_text(c: str | Column, old: str, new: str) -> Column:
    """Every occurrence of ``old`` replaced by ``new`` (case-sensitive)."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end; negative when end precedes start."""
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))


def period_label(ts: str | Column, pattern: str = "yyyy-MM") -> Column:
    """A period label such as ``2021-01`` or ``2021_01``."""
    return F.date_format(_col(ts), pattern)


def file_month(source_file: str | Column) -> Column:
    """The ``YYYY-MM`` load month in a landing-file name; NULL if it has none."""
    m = F.regexp_extract(_col(source_file), r"(\d{4}-\d{2})", 1)
    return F.when(m != "", m)


def instant(value: datetime) -> Column:
    """A wall-clock time as a literal. A plain datetime literal would depend on
    the time zone of the machine that plans the query."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp")


# Digits taken at once from a long number, and bits of each part of the result.
_DIGITS, _BITS = 9, 32


def _long_number(digits: Column) -> tuple[Column, Column]:
    """Remainder by 21 and hex digits of a decimal number of any length.

    Nine digits at a time, the parts so far are multiplied and the new digits
    added; what exceeds a part's 32 bits is carried to the next.
    """
    width = F.ceil(F.length(digits) / _DIGITS) * _DIGITS
    padded = F.lpad(digits, width.cast("int"), "0")
    groups = F.transform(F.sequence(F.lit(1), width.cast("int"), F.lit(_DIGITS)),
                         lambda at: padded.substr(at, F.lit(_DIGITS)).cast("bigint"))
    remainder = F.aggregate(groups, F.lit(0).cast("bigint"), lambda r, g: (r * 10**_DIGITS + g) % 21)

    def times_and_plus(parts: Column, group: Column) -> Column:
        start = F.struct(group.alias("carry"), F.array().cast("array<bigint>").alias("parts"))

        def step(s: Column, part: Column) -> Column:
            value = part * 10**_DIGITS + s["carry"]
            return F.struct(F.shiftright(value, _BITS).alias("carry"),
                            F.concat(s["parts"], F.array(value.bitwiseAND(F.lit(2**_BITS - 1)))).alias("parts"))

        return F.aggregate(parts, start, step, lambda s: F.when(
            s["carry"] > 0, F.concat(s["parts"], F.array(s["carry"]))).otherwise(s["parts"]))

    parts = F.aggregate(groups, F.array(F.lit(0).cast("bigint")), times_and_plus)
    text = F.array_join(F.transform(F.reverse(parts), lambda p: F.lpad(F.hex(p), _BITS // 4, "0")), "")
    return remainder, F.ltrim(text, F.lit("0"))


def base_code(c: str | Column) -> Column:
    """Short label of a dispatching base number.

    The first character is dropped; the rest must be ASCII digits, read as a
    decimal n. The label is ``s/`` when 7 divides n, else ``a/`` when 3 does,
    else ``e/``, followed by n in lower-case hex with at least three digits.
    Anything else, NULL included, gives NULL.
    """
    rest = F.substring(_col(c), 2, 1 << 30)
    short = rest.try_cast("bigint")
    remainder, digits = _long_number(rest)
    remainder = F.when(short.isNotNull(), short % 21).otherwise(remainder)
    digits = F.lower(F.when(short.isNotNull(), F.hex(short)).otherwise(digits))
    padded = F.when(F.length(digits) < 3, F.lpad(digits, 3, "0")).otherwise(digits)
    prefix = (F.when(remainder % 7 == 0, F.lit("s/"))
              .when(remainder % 3 == 0, F.lit("a/"))
              .otherwise(F.lit("e/")))
    return F.when(rest.rlike(r"\A[0-9]+\z"), F.concat(prefix, padded))


def register_sql_functions(spark: SparkSession) -> None:
    """Makes the label functions callable from SQL as temporary functions."""
    cases = " ".join(f"WHEN {k} THEN '{v}'" for k, v in PAYMENT_TYPES.items())
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION payment_type_description(code INT) "
        f"RETURNS STRING RETURN CASE code {cases} END")
