"""Topic reports and payload classification on hand-built logs."""

from __future__ import annotations

import datetime as dt

from tidewater.operators import reports
from tidewater.schemas import MESSAGE_DDL

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 10, 1, 12, tzinfo=UTC)


def log(spark, rows):
    """(topic, partition, offset, key, value, minutes after T0) as log rows."""
    return spark.createDataFrame(
        [(k, v, t, p, o, T0 + dt.timedelta(minutes=m), 0) for t, p, o, k, v, m in rows],
        MESSAGE_DDL,
    )


def test_payload_classification(spark):
    # made up for the test: deliberately broken payloads
    values = {
        0: None,
        1: b"",
        2: b"\xff\xfe{}",
        3: b'{"a": 1',
        4: b"[1, 2]",
        5: b'{"a": 1} trailing',
        6: b' \n{"a": {"b": [1]}}\t',
        7: b"{'a': 1}",
        8: b'{"a": NaN}',
        9: '{"name": "Ærø"}'.encode(),
    }
    df = log(spark, [("t", 0, o, b"k", v, 0) for o, v in values.items()] + [("t", 0, 9, b"k", values[9], 0)])
    got = {r["offset"]: (r["status"], r["reason"], r["value_bytes"])
           for r in reports.classify_payloads(df).collect()}
    assert got == {
        0: ("tombstone", None, 0),
        1: ("invalid", "empty", 0),
        2: ("invalid", "not_utf8", 4),
        3: ("invalid", "not_json", 7),
        4: ("invalid", "not_json", 6),
        5: ("invalid", "not_json", 17),
        6: ("valid", None, 20),
        7: ("invalid", "not_json", 8),
        8: ("invalid", "not_json", 10),
        9: ("valid", None, len(values[9])),
    }


def test_hot_keys_ranks_across_shards(spark):
    rows = []
    counts = {b"hot": 9, b"b": 4, b"a": 4, b"c": 2, b"d": 1, b"e": 1, b"f": 1}
    offset = 0
    for key, n in counts.items():
        for _ in range(n):
            rows.append(("t", offset % 3, offset, key, b"{}", 0))
            offset += 1
    rows.append(("t", 0, 999, None, b"{}", 0))
    rows.append(rows[0])
    got = [(r["rank"], r["key"], r["messages"]) for r in
           reports.hot_keys(log(spark, rows), top=5, shards=3).orderBy("rank").collect()]
    assert got == [(1, "hot", 9), (2, "a", 4), (3, "b", 4), (4, "c", 2), (5, "d", 1)]
    share = reports.hot_keys(log(spark, rows), top=1).first()["share"]
    assert abs(share - 9 / 23) < 1e-12


def test_compacted_view_latest_wins_and_tombstones_delete(spark):
    rows = [
        ("addr", 0, 0, b"u1", b"old", 0),
        ("addr", 1, 5, b"u1", b"new", 10),
        ("addr", 0, 1, b"u2", b"x", 0),
        ("addr", 0, 2, b"u2", None, 5),
        ("addr", 0, 3, b"u3", b"same-time-low-partition", 7),
        ("addr", 1, 1, b"u3", b"same-time-high-partition", 7),
        ("addr", 0, 4, None, b"no key", 99),
    ]
    got = {r["key"]: (r["value"], r["partition"], r["offset"])
           for r in reports.compacted_view(log(spark, rows)).collect()}
    assert got == {"u1": ("new", 1, 5), "u3": ("same-time-high-partition", 1, 1)}


def test_key_variants_and_daily_volume(spark):
    rows = [
        ("t", 0, 0, b"Dev-1", b"{}", 0),
        ("t", 0, 1, b"dev-1\t", b"{}", 0),
        ("t", 0, 2, b"dev-1", None, 0),
        ("t", 0, 2, b"dev-1", None, 0),
        ("t", 1, 0, b"other", b"abc", 60 * 24),
    ]
    df = log(spark, rows)
    variants = [tuple(r) for r in reports.key_variants(df).collect()]
    assert variants == [("t", "dev-1", 3, 3)]
    volume = {r["day"]: (r["messages"], r["distinct_keys"], r["value_bytes"], r["tombstones"])
              for r in reports.daily_volume(df).collect()}
    assert volume == {dt.date(2026, 10, 1): (3, 3, 4, 1), dt.date(2026, 10, 2): (1, 1, 3, 0)}


def test_distinct_keys_estimate_is_close(spark):
    rows = [("t", 0, i, f"key-{i % 500}".encode(), b"{}", 0) for i in range(3000)]
    rows += [("t", 0, 5000, None, b"{}", 0)]
    estimate = reports.distinct_keys_per_day(log(spark, rows)).first()["approx_keys"]
    assert abs(estimate - 500) <= 0.05 * 500
    few = reports.distinct_keys_per_day(log(spark, rows[:30])).first()["approx_keys"]
    assert abs(few - 30) <= 2

