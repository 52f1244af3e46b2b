"""Avro binary encoding of flat records of ``int`` and ``float`` fields,
without a schema registry header, in Spark expressions only.

An ``int`` is its zigzag varint, built byte by byte with shifts and masks; a
``float`` is its four IEEE-754 bytes, little-endian, with the bit pattern
computed exactly from the value (sign, exponent by ``log2`` with a
correction step, mantissa by exact scaling; zeros, subnormals, infinities
and NaN included).

Decoding reads each field's bytes once, as one number, at the position the
previous field ended; a value that is cut short, too long or out of range
decodes to NULL.

:func:`decode_record` and :func:`float32_bits` state the same rules in
plain Python and NumPy, for checking the expressions.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def float32_bits(values) -> np.ndarray:
    """NumPy form of :func:`float_bits`, for checking it (values beyond the
    float range become infinities, as the narrowing cast defines)."""
    with np.errstate(over="ignore"):
        return np.asarray(values, dtype="float64").astype("<f4").view("<u4").astype("int64")


def _byte_hex(b: Column) -> Column:
    return F.lpad(F.hex(b), 2, "0")


def zigzag_varint_hex(n: Column) -> Column:
    """Hex text of the zigzag varint of a 32-bit int."""
    v = n.cast("bigint")
    z = F.when(v >= 0, v * 2).otherwise(-v * 2 - 1)
    parts = []
    for i in range(5):
        rest = F.shiftright(z, 7 * i)
        more = F.shiftright(z, 7 * (i + 1)) > 0
        byte = rest.bitwiseAND(0x7F)
        byte = F.when(more, byte.bitwiseOR(0x80)).otherwise(byte)
        keep = F.lit(True) if i == 0 else (rest > 0)
        parts.append(F.when(keep, _byte_hex(byte)).otherwise(F.lit("")))
    return F.concat(*parts)


def float_bits(x: Column) -> Column:
    """The IEEE-754 bit pattern (as a non-negative bigint) of a value
    narrowed to the nearest 32-bit float."""
    f = x.cast("float").cast("double")
    sign = F.when(F.startswith(f.cast("string"), F.lit("-")), F.lit(1 << 31)).otherwise(F.lit(0))
    a = F.abs(f)
    e0 = F.floor(F.log2(a))
    e = (F.when(a / F.pow(F.lit(2.0), e0) >= 2, e0 + 1)
         .when(a / F.pow(F.lit(2.0), e0) < 1, e0 - 1).otherwise(e0))
    subnormal = a < F.lit(2.0 ** -126)
    exponent = F.when(subnormal, F.lit(0)).otherwise(e + 127).cast("bigint")
    mantissa = F.when(subnormal, a / F.lit(2.0 ** -149)) \
        .otherwise((a / F.pow(F.lit(2.0), e) - 1) * F.lit(2.0 ** 23))
    finite = F.shiftleft(exponent, 23).bitwiseOR(F.round(mantissa).cast("bigint"))
    magnitude = (F.when(F.isnan(f), F.lit(0x7FC00000))
                 .when(a == F.lit(float("inf")), F.lit(0x7F800000))
                 .when(a == 0, F.lit(0))
                 .otherwise(finite)).cast("bigint")
    return F.when(F.isnan(f), magnitude).otherwise(magnitude.bitwiseOR(sign))


def float_le_hex(x: Column) -> Column:
    """Hex text of a value's 32-bit float bytes, little-endian."""
    bits = float_bits(x.cast("double"))
    return F.concat(*[_byte_hex(F.shiftright(bits, 8 * i).bitwiseAND(0xFF)) for i in range(4)])


def encode_record(fields: Sequence[tuple[Column, str]]) -> Column:
    """Avro binary of a flat record: (value, ``int`` or ``float``) per field,
    in schema order. NULL when any field is NULL (Avro fields here are
    required)."""
    parts = [zigzag_varint_hex(c) if kind == "int" else float_le_hex(c) for c, kind in fields]
    complete = F.lit(True)
    for c, _ in fields:
        complete = complete & c.isNotNull()
    return F.when(complete, F.unhex(F.concat(*parts)))


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    result = 0
    shift = 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            break
        shift += 7
        if shift > 28:
            raise ValueError("varint too long")
    value = (result >> 1) ^ -(result & 1)
    if not -(1 << 31) <= value < (1 << 31):
        raise ValueError("int out of range")
    return value, pos


def decode_record(buf: bytes | None, kinds: Sequence[str]) -> tuple | None:
    """One record's field values, or None when the bytes do not decode to
    exactly this record."""
    if buf is None:
        return None
    try:
        pos = 0
        out = []
        for kind in kinds:
            if kind == "int":
                v, pos = _read_varint(buf, pos)
            else:
                (v,) = struct.unpack_from("<f", buf, pos)
                pos += 4
            out.append(v)
        if pos != len(buf):
            return None
        return tuple(out)
    except (IndexError, ValueError, struct.error):
        return None


def _number(value: Column, start: Column, size: int) -> Column:
    """The ``size`` bytes from 0-based ``start`` on as one number, first byte
    highest; bytes past the value's end, or of no value, count as 0."""
    digits = F.rpad(F.hex(value.substr(start + 1, F.lit(size))), 2 * size, "0")
    return F.coalesce(F.conv(digits, 16, 10).cast("bigint"), F.lit(0))


def _gathered(number: Column, size: int, bits: int) -> Column:
    """The low ``bits`` bits of each byte put together, first byte lowest."""
    out = F.lit(0).cast("bigint")
    for k in range(size):
        at = 8 * (size - 1 - k)
        byte, left = number.bitwiseAND(((1 << bits) - 1) << at), bits * k - at
        out = out.bitwiseOR(F.shiftleft(byte, left) if left >= 0 else F.shiftright(byte, -left))
    return out


def _varint_length(number: Column) -> Column:
    """Bytes that a varint takes, from its first five; NULL when it does not fit
    32 bits."""
    length = F
    for k, more in enumerate((0x80, 0x80, 0x80, 0x80, 0xF0)):
        length = length.when(number.bitwiseAND(more << 8 * (4 - k)) == 0, F.lit(k + 1))
    return length


def _varint_bits(number: Column, length: Column) -> Column:
    """The zigzag-coded int in a varint's ``length`` bytes."""
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), 7 * length) - 1
    return _gathered(number, 5, 7).bitwiseAND(mask)


def _zigzag_int(total: Column) -> Column:
    return F.shiftright(total, 1).bitwiseXOR(-total.bitwiseAND(1)).cast("int")


def _float_value(bits: Column) -> Column:
    negative = F.shiftright(bits, 31) == 1
    exponent = F.shiftright(bits, 23).bitwiseAND(0xFF)
    mantissa = bits.bitwiseAND(0x7FFFFF).cast("double")
    magnitude = (F.when((exponent == 255) & (mantissa == 0), F.lit(float("inf")))
                 .when(exponent == 255, F.lit(float("nan")))
                 .when(exponent == 0, mantissa * F.lit(2.0 ** -149))
                 .otherwise((1 + mantissa / F.lit(2.0 ** 23)) *
                            F.pow(F.lit(2.0), exponent.cast("double") - 127)))
    return F.when(negative, -magnitude).otherwise(magnitude).cast("float")


def decode_records(df: DataFrame, col: str, schema: T.StructType, out: str) -> DataFrame:
    """Adds ``out``: the record of ``int`` and ``float`` fields decoded from
    the Avro binary in ``col``, or NULL when the bytes are not exactly one
    such record."""
    end, record, helpers = F.lit(0), [], []

    def keep(name: str, value: Column) -> Column:
        # As a column of its own, a value used several times is computed once.
        nonlocal df
        df = df.withColumn(name, value)
        helpers.append(name)
        return F.col(name)

    for i, field in enumerate(schema.fields):
        start = end
        if isinstance(field.dataType, T.IntegerType):
            number = keep(f"__avro_number{i}", _number(F.col(col), start, 5))
            end = keep(f"__avro_end{i}", start + _varint_length(number))
            value = _zigzag_int(keep(f"__avro_bits{i}", _varint_bits(number, end - start)))
        else:
            number = keep(f"__avro_number{i}", _number(F.col(col), start, 4))
            end = start + 4
            value = _float_value(keep(f"__avro_bits{i}", _gathered(number, 4, 8)))
        record.append(value.alias(field.name))
    # A field cut short ends past the value's end, and so does every later one.
    return df.withColumn(out, F.when(end == F.length(F.col(col)), F.struct(*record))).drop(*helpers)
