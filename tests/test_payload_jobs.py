"""Jobs on orders, addresses, stock and devices.  All messages are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tidewater.operators.entities import addresses_at_order
from tidewater.operators.outages import device_outages
from tidewater.operators.stock import stock_cover
from tidewater.schemas import MESSAGE_DDL

UTC = dt.timezone.utc
NOW = dt.datetime(2026, 11, 1, tzinfo=UTC)


@pytest.fixture()
def log(spark):
    """Build a log from (topic, hours before NOW, key, payload); offsets count up."""

    def build(*messages):
        rows = []
        for offset, (topic, hours, key, payload) in enumerate(messages):
            value = payload if payload is None or isinstance(payload, bytes) else json.dumps(payload).encode()
            rows.append((key and key.encode(), value, topic, 0, offset, NOW - dt.timedelta(hours=hours), 0))
        return spark.createDataFrame(rows + rows[:2], MESSAGE_DDL)

    return build


def test_address_at_the_moment_of_an_order_and_days_later(log):
    found = addresses_at_order(
        log(
            ("orders", 100, None, {"orderId": "early", "userId": 7}),
            ("orders", 90, None, {"orderId": "same moment", "userId": 7}),
            ("addresses", 90, "7", {"city": "Ghent", "postCode": 9000}),
            ("orders", 10, None, {"orderId": "days later", "userId": 7}),
            ("orders", 1, None, {"orderId": "days later", "userId": 8}),
            ("addresses", 9, "7", None),
            ("orders", 8, None, {"orderId": "deleted", "userId": 7}),
            ("orders", 8, None, {"orderId": "no user", "userId": "7"}),
            ("addresses", 9, "order no user", {"city": "Nowhere"}),
            ("orders", 8, None, {"orderId": " ", "userId": 7}),
            ("orders", 8, None, b'{"orderId": "broken"'),
        ),
        "orders", "addresses",
    ).collect()
    sent = NOW - dt.timedelta(hours=90)
    rows = {r["order_id"]: (r["user_id"], r["city"], r["postCode"], r["address_sent_at"]) for r in found}
    assert len(found) == 5
    stored = {name: (*row[:3], row[3] and row[3].astimezone(UTC)) for name, row in rows.items()}
    assert stored == {
        "early": (7, None, None, None),
        "same moment": (7, "Ghent", None, sent),
        "days later": (7, "Ghent", None, sent),
        "deleted": (7, None, None, None),
        "no user": (None, None, None, None),
    }


def test_a_late_reading_splits_an_outage(log):
    readings = [
        ("telemetry", 100, None, {"deviceId": "Dev-1 ", "battery": 40}),
        ("telemetry", 40, None, {"deviceId": "dev-1", "battery": "low"}),
        ("telemetry", 16, None, {"deviceId": "dev-1"}),
        ("telemetry", 24, None, {"deviceId": "exactly a day"}),
    ]

    def outages(*messages):
        rows = device_outages(log(*messages), "telemetry", NOW).collect()
        return sorted((r["device_id"], r["silent_seconds"] // 3600, r["silent_until"] is None, r["battery"]) for r in rows)

    assert outages(*readings) == [("dev-1", 60, False, 40.0)]
    late = ("telemetry", 70, None, {"deviceId": "DEV-1", "battery": 3.5})
    assert outages(*readings, late) == [("dev-1", 30, False, 3.5), ("dev-1", 30, False, 40.0)]
    assert outages(*readings[:2]) == [("dev-1", 40, True, None), ("dev-1", 60, False, 40.0)]


def test_stock_counts_newest_reports_and_orders_only(log):
    found = stock_cover(
        log(
            ("stock", 5, None, {"warehouse": "A", "skus": [{"sku": "x", "qty": 20}, {"sku": "x", "qty": 1}, 3, {"sku": "y"}]}),
            ("stock", 9, None, {"warehouse": "A", "skus": [{"sku": "x", "qty": 999}]}),
            ("stock", 9, None, {"warehouse": "B", "skus": [{"sku": "x", "qty": 7}, {"sku": "z", "qty": 5}]}),
            ("orders", 5, None, {"orderId": "1", "lines": [{"sku": "x", "qty": 2}, {"sku": "w", "qty": 1}]}),
            ("orders", 6, None, {"orderId": "1", "lines": [{"sku": "x", "qty": 50}]}),
            ("orders", 5, None, {"orderId": "2", "status": " Cancelled", "lines": [{"sku": "x", "qty": 50}]}),
            ("orders", 24 * 15, None, {"orderId": "old", "lines": [{"sku": "x", "qty": 50}]}),
            ("orders", -1, None, {"orderId": "3", "lines": [{"sku": "x", "qty": 50}]}),
            ("orders", 5, None, {"orderId": "3", "lines": [{"sku": "x", "qty": 50}]}),
        ),
        "stock", "orders", NOW,
    ).collect()
    assert {tuple(r) for r in found} == {("x", 28, 2, 196.0), ("z", 5, 0, None), ("w", 0, 1, 0.0)}
