"""Which ride values count as a JSON object; all of them are made up here."""

from __future__ import annotations

import pytest

from tripworks.streaming import rides

RIDE = b'{"vendorId":1,"passenger_count":2,"trip_distance":1.5,"payment_type":1,"total_amount":9%s}'
SCHEMA = "partition int, offset long, timestamp timestamp, key binary, value binary"


@pytest.mark.parametrize("value, reason", [
    (RIDE % b"", None), (b"  " + RIDE % b"" + b"\n ", None), (RIDE % b',"note":[{"a":1} ]', None),
    (RIDE % b',"note":"x}]"', None), (RIDE % ',"note":"é"'.encode(), None),
    (RIDE % b"" + b" x", "unparsable"), (RIDE % b"" + RIDE % b"", "unparsable"), (RIDE % b"" + b"," + RIDE % b"", "unparsable"),
    (RIDE % b"" + b"] x", "unparsable"), (RIDE % b"" + b"],[" + RIDE % b"", "unparsable"), (RIDE % b"" + b",1", "unparsable"),
    (RIDE % b',"note":"\xff"', "unparsable"), (b"[" + RIDE % b"" + b"]", "unparsable"), (b"", "unparsable"), (None, "unparsable"),
    (b"5", "unparsable"), (b"null", "unparsable"), (b"{}", "missing_field"), (b'{"vendorId":1}', "missing_field")])
def test_values(spark, value, reason):
    messages = spark.createDataFrame([(0, 1, None, None, value)], SCHEMA)
    assert rides.decode(messages).first()["reject_reason"] == reason
    assert rides.conform_versions(messages).first()["reject_reason"] == reason


def test_numbers_as_text(spark):
    value = (RIDE % b"").replace(b'"total_amount":9', b'"total_amount":"9.5"')
    messages = spark.createDataFrame([(0, 1, None, None, value)], SCHEMA)
    assert rides.decode(messages).first()["reject_reason"] == "bad_type"
    assert rides.conform_versions(messages).first()["total_amount"] == 9.5
