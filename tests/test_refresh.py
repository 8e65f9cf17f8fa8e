"""Tables kept current from topics, and the fields their payloads carry.  All messages are made up."""

from __future__ import annotations

import datetime as dt
import decimal

from tidewater.operators.payload_fields import payload_schema
from tidewater.schemas import MESSAGE_DDL, RAW_DDL

UTC = dt.timezone.utc
START = dt.datetime(2026, 10, 1, 8, 30, tzinfo=UTC)


def message(offset, value, minutes=0, topic="device.telemetry"):
    return (None, value, topic, 0, offset, START + dt.timedelta(minutes=minutes), 0)


def test_payload_fields_at_any_depth(spark):
    rows = [
        message(0, b'{"a": 1, "lines": [{"sku": "x"}, {"sku": null}, 3], " A": {}}'),
        message(0, b'{"a": 1, "lines": [{"sku": "x"}, {"sku": null}, 3], " A": {}}'),
        message(1, b'{"a": "1", "lines": [], "b": [[true]]}', 5),
        message(2, b'{"a": 1} left over'),
        message(3, b"\xff"),
        message(4, None),
        message(5, b'{"a": 2.5, "\\ud800": %s}' % (b"9" * 500), 9),
    ]
    found = payload_schema(spark.createDataFrame(rows, MESSAGE_DDL)).collect()
    counts = {(r["path"], r["json_type"]): r["messages"] for r in found}
    assert counts == {
        ("a", "number"): 2, ("a", "string"): 1, (" A", "object"): 1, ("lines", "array"): 2,
        ("lines[]", "object"): 1, ("lines[]", "number"): 1, ("lines[].sku", "string"): 1,
        ("lines[].sku", "null"): 1, ("b", "array"): 1, ("b[]", "array"): 1, ("b[][]", "boolean"): 1,
        ("?", "number"): 1,
    }
    number = next(r for r in found if (r["path"], r["json_type"]) == ("a", "number"))
    assert (number["last_seen"] - number["first_seen"]) == dt.timedelta(minutes=9)
