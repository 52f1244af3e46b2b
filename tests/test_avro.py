"""Avro ride encoding against a plain reference encoder, and round trips."""

from __future__ import annotations

import struct

from pyspark.sql import functions as F

from tripworks.functions.avro import decode_record
from tripworks.streaming import rides


def reference_varint(n: int) -> bytes:
    z = (n << 1) ^ (n >> 31)
    z &= 0xFFFFFFFF
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def reference_value(v, p, d, t, a) -> bytes:
    return (reference_varint(v) + reference_varint(p) + struct.pack("<f", d) +
            reference_varint(t) + struct.pack("<f", a))


ROWS = [
    (1, 1, 2.5, 1, 14.37),
    (2, 0, 0.0, 0, -52.8),
    (6, 9, 1000.123, 6, 39.99),
    (2147483647, -2147483648, 1e30, -1, 40.0),
    (63, 64, -0.0, 8191, 8192.5),
    (None, 1, 1.0, 1, 1.0),   # cannot be encoded: a NULL field
]


def test_encoding_matches_reference(spark):
    trips = spark.createDataFrame(
        ROWS, "VendorID int, passenger_count int, trip_distance double, payment_type int, "
              "total_amount double")
    got = rides.ride_avro_messages(trips).collect()
    for row, msg in zip(ROWS, got):
        if None in row:
            assert msg["value"] is None
            continue
        assert bytes(msg["value"]) == reference_value(*row)
        assert bytes(msg["key"]) == reference_varint(row[0])


def test_round_trip_and_damage(spark):
    trips = spark.createDataFrame(
        ROWS[:-1], "VendorID int, passenger_count int, trip_distance double, "
                   "payment_type int, total_amount double")
    messages = rides.ride_avro_messages(trips)
    decoded = rides.decode_avro(messages).select("ride.*").collect()
    for row, back in zip(ROWS, decoded):
        assert back["vendorId"] == row[0] and back["payment_type"] == row[3]
        assert back["trip_distance"] == struct.unpack("<f", struct.pack("<f", row[2]))[0]
    value = reference_value(*ROWS[0])
    # Cut short and padded values are made up for the test.
    assert decode_record(value[:-1], ["int", "int", "float", "int", "float"]) is None
    assert decode_record(value + b"\x00", ["int", "int", "float", "int", "float"]) is None


def test_float_bits_match_numpy(spark):
    import random

    import numpy as np

    from tripworks.functions.avro import float32_bits, float_bits

    rng = random.Random(5)
    values = [0.0, -0.0, 1.0, -1.0, 2.0, 8.0, 0.5, 1e-45, -1e-45, 1.17549435e-38, 1e-40,
              3.4028235e38, 1e39, -1e300, float("inf"), float("-inf"), 39.99, 40.0, 0.1]
    values += [2.0 ** e for e in range(-150, 130, 7)]
    values += [rng.uniform(-1e6, 1e6) for _ in range(300)]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-40, 38) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(float_bits(df["x"])).collect()]
    assert got == list(float32_bits(values))
    nan = spark.createDataFrame([(float("nan"),)], "x double")
    assert nan.select(float_bits(nan["x"])).first()[0] == 0x7FC00000
    assert np.isnan(np.array([0x7FC00000], dtype="<u4").view("<f4")[0])


def test_expression_decoder_matches_python_decoder(spark):
    import random

    rng = random.Random(9)
    kinds = ["int", "int", "float", "int", "float"]
    samples = [reference_value(*r) for r in ROWS[:-1]]
    # Made-up damaged values for the test: random bytes, cut and padded values.
    for _ in range(400):
        samples.append(bytes(rng.randrange(256) for _ in range(rng.randint(0, 24))))
    for v in list(samples[:5]):
        samples += [v[:k] for k in range(len(v))] + [v + b"\x01", v + b"\x80\x01"]
    samples.append(reference_varint(1) + b"\xff\xff\xff\xff\x7f" + b"\x00" * 10)
    df = spark.createDataFrame([(bytearray(s),) for s in samples], "value binary")
    got = [r["ride"] for r in rides.decode_avro(df).orderBy(F.monotonically_increasing_id())
           .collect()]
    for raw, row in zip(samples, got):
        want = decode_record(raw, kinds)
        if want is None:
            assert row is None, raw
        else:
            assert row is not None, raw
            for g, w in zip(row, want):
                assert g == w or (g != g and w != w), (raw, row, want)


def test_decoder_reads_each_field_once_and_compiles(spark):
    value = reference_value(*ROWS[0])
    df = spark.createDataFrame([(bytearray(value),), (bytearray(),), (None,)], "value binary")
    decoded = rides.decode_avro(df)
    execution = decoded._jdf.queryExecution()
    assert execution.executedPlan().toString().count("conv(") == len(rides.AVRO_VALUE)
    # The JVM runs methods over 8000 bytes without compiling them.
    code = execution.debug().codegenToSeq()
    assert code.size() == 1 and code.apply(0)._3().maxMethodCodeSize() < 8000
    assert [r["ride"] and r["ride"]["vendorId"] for r in decoded.collect()] == [1, None, None]
