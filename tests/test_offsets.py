"""Cursor arithmetic, commits and control lookups on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.operators import control as ctl
from tidewater.operators import offsets
from tidewater.operators.viewer import latest_messages
from tidewater.schemas import CONTROL_DDL, MESSAGE_DDL

UTC = dt.timezone.utc
NOW = dt.datetime(2026, 11, 1, tzinfo=UTC)


def control_rows(spark, rows):
    """Control documents with only the fields a test cares about set."""
    full = []
    for r in rows:
        doc = dict.fromkeys(
            [
                "_id", "topic_name", "product_grp", "from_offset", "till_offset", "brokers",
                "raw_table_name", "raw_table_path", "raw_table_retention",
                "last_processed_offset", "kafka_update_timestamp", "processed_update_timestamp",
            ]
        )
        doc.update(r)
        full.append(tuple(doc.values()))
    return spark.createDataFrame(full, CONTROL_DDL)


def messages(spark, rows):
    """(topic, partition, offset) triples as log rows with made-up payloads."""
    base = dt.datetime(2026, 10, 1, tzinfo=UTC)
    return spark.createDataFrame(
        [
            (b"k", b"{}", t, p, o, base + dt.timedelta(minutes=i), 0)
            for i, (t, p, o) in enumerate(rows)
        ],
        MESSAGE_DDL,
    )


def test_resume_rules(spark):
    stored = [-3, -2, -1, 0, 41]
    control = control_rows(
        spark, [{"_id": "t_g", "topic_name": "t", "product_grp": "g",
                 "till_offset": {str(i): v for i, v in enumerate(stored)}}]
    )
    log = messages(spark, [("t", 9, 1)])
    got = {r["partition"]: r["start_offset"] for r in offsets.resume_offsets(control, log).collect()}
    assert got == {0: -2, 1: -2, 2: -2, 3: 1, 4: 42, 9: -2}
    legacy = {
        r["partition"]: r["start_offset"]
        for r in offsets.resume_offsets_legacy(control).collect()
    }
    assert legacy == {0: -2, 1: -1, 2: 0, 3: 0, 4: 42}


def test_commit_keeps_idle_partitions_and_never_moves_back(spark):
    control = control_rows(
        spark, [{"_id": "t_g", "topic_name": "t", "product_grp": "g",
                 "till_offset": {"0": 5, "1": 7}, "brokers": "b:1"}]
    )
    batch = messages(spark, [("t", 0, o) for o in range(6, 10)] + [("t", 1, 3)])
    ranges = offsets.offset_ranges(batch, F.col("offset"))
    row = ctl.commit_ranges(control, ranges, NOW).first()
    assert row["till_offset"] == {"0": 9, "1": 7}
    assert row["from_offset"] == {"0": 6, "1": 3}
    assert row["brokers"] == "b:1"
    assert row["kafka_update_timestamp"] == NOW.replace(tzinfo=None)


def test_large_and_text_offsets(spark):
    raw = spark.createDataFrame(
        [("t", 0, "9"), ("t", 0, "10"), ("t", 0, "100"), ("t", 1, "2147483648"), ("t", 1, "x")],
        "topic STRING, `partition` INT, `offset` STRING",
    )
    got = {r["partition"]: (r["from_offset"], r["till_offset"], r["row_count"])
           for r in offsets.offset_ranges(raw).collect()}
    assert got == {0: (9, 100, 3), 1: (2147483648, 2147483648, 1)}
    log = messages(spark, [("t", 0, 9), ("t", 0, 10), ("t", 0, 100), ("t", 1, 100)])
    numeric = [r["offset"] for r in latest_messages(log, 2).collect()]
    text = [(r["offset"], r["partition"]) for r in latest_messages(log, 2, text_order=True).collect()]
    assert numeric == ["100", "100"]
    assert text == [("9", "0"), ("100", "0")]


def test_offset_maps_fold_per_topic(spark):
    raw = spark.createDataFrame(
        [("a", 0, "5"), ("a", 0, "7"), ("a", 10, "1"), ("b", 2, "4")],
        "topic STRING, `partition` INT, `offset` STRING",
    )
    rows = {r["_id"]: r for r in offsets.offset_maps(offsets.offset_ranges(raw), "G", NOW).collect()}
    assert rows["a_G"]["till_offset"] == {"0": 7, "10": 1}
    assert rows["a_G"]["from_offset"] == {"0": 5, "10": 1}
    assert rows["b_G"]["till_offset"] == {"2": 4}


def test_lookup_refuses_ambiguous_keys(spark):
    # made up for the test: the _id a_b_c can be read as (a_b, c) or (a, b_c)
    control = control_rows(
        spark, [{"_id": "a_b_c", "topic_name": "a_b", "product_grp": "c"}]
    )
    assert ctl.lookup_control(control, "a_b", "c")["_id"] == "a_b_c"
    with pytest.raises(ctl.ControlLookupError):
        ctl.lookup_control(control, "a", "b_c")
    with pytest.raises(ctl.ControlLookupError):
        ctl.lookup_control(control, "missing", "c")


def test_control_problems(spark):
    control = control_rows(
        spark,
        [
            {"_id": "ok_g", "topic_name": "ok", "product_grp": "g", "brokers": "h:1",
             "raw_table_name": "db.t", "raw_table_path": "/p", "till_offset": {"0": 1}},
            {"_id": "x", "topic_name": " ", "product_grp": None, "brokers": "\t",
             "raw_table_name": "a.b.c", "raw_table_path": "", "raw_table_retention": 0,
             "till_offset": {"0": 1, "-1": 2, "p1": 3}},
            {"_id": "y_g", "topic_name": "y", "product_grp": "g", "brokers": "h:1",
             "raw_table_name": ".t", "raw_table_path": "/p"},
        ],
    )
    found = {(r["_id"], r["problem"]) for r in ctl.control_problems(control).collect()}
    assert found == {
        ("x", "blank_topic"), ("x", "blank_group"), ("x", "blank_brokers"),
        ("x", "bad_table_name"), ("x", "blank_table_path"), ("x", "key_mismatch"),
        ("x", "bad_retention"), ("x", "bad_offset_map"), ("y_g", "bad_table_name"),
    }


def test_expired_cursors(spark):
    control = control_rows(
        spark, [{"_id": "t_g", "topic_name": "t", "product_grp": "g",
                 "till_offset": {"0": 5, "1": -1, "2": 3}}]
    )
    log = messages(spark, [("t", 0, 10), ("t", 0, 11), ("t", 1, 0), ("t", 2, 4)])
    got = [tuple(r) for r in offsets.expired_cursors(control, log).collect()]
    assert got == [("t_g", 0, 6, 10, 4)]


def test_latest_messages_with_repeated_copies(spark):
    rows = [("t", 0, 7), ("t", 0, 7), ("t", 0, 7), ("t", 1, 7), ("t", 1, 5), ("t", 2, 6), ("t", 2, 6)]
    log = messages(spark, rows)
    got = [(r["rank"], r["partition"], r["offset"]) for r in latest_messages(log, 3).orderBy("rank").collect()]
    assert got == [(1, "0", "7"), (2, "1", "7"), (3, "2", "6")]
    assert latest_messages(log, 10).count() == 4
