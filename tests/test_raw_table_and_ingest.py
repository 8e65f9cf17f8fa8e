"""Raw table lifecycle and the ingest job on a small log written by the test."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from tidewater.schemas import CONTROL_DDL, MESSAGE_DDL, RAW_DDL, AUDIT_DDL
from tidewater.sinks import ControlStore, RawTable, TopicSink, publish
from tidewater.sinks.topics import published_per_topic

UTC = dt.timezone.utc


def raw_rows(spark, stamps):
    return spark.createDataFrame(
        [("k", "v", "t", 0, str(i), "2026-01-01 00:00:00", ts) for i, ts in enumerate(stamps)],
        RAW_DDL,
    )


def files_under(path):
    return [os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")]


def test_retention_boundary_removes_files_and_is_idempotent(spark, scratch):
    stamps = [
        dt.datetime(2024, 1, 15, 23, 59, 59, tzinfo=UTC),
        dt.datetime(2024, 1, 16, 0, 0, 0, tzinfo=UTC),
        None,
    ]
    raw = RawTable(spark, f"{scratch}/raw", f"raw_{uuid.uuid4().hex[:8]}.landing")
    raw.append(raw_rows(spark, stamps))
    raw.register()
    assert raw.purge(dt.date(2024, 1, 30), 15) == 1
    kept = sorted(r["offset"] for r in raw.rows().collect())
    assert kept == ["1", "2"]
    assert not [f for f in files_under(f"{scratch}/raw") if "processed_date=2024-01-15" in f]
    assert raw.purge(dt.date(2024, 1, 30), 15) == 0
    assert sorted(r["offset"] for r in spark.table(raw.name).collect()) == ["1", "2"]


def test_purge_of_missing_table_is_a_noop(spark, scratch):
    raw = RawTable(spark, f"{scratch}/nothing", f"raw_{uuid.uuid4().hex[:8]}.landing")
    assert raw.purge(dt.date(2024, 1, 30), None) == 0
    assert raw.rows().count() == 0


def test_register_is_repeatable_and_sees_new_partitions(spark, scratch):
    raw = RawTable(spark, f"{scratch}/raw", f"raw_{uuid.uuid4().hex[:8]}.landing")
    day = dt.datetime(2024, 1, 1, tzinfo=UTC)
    raw.append(raw_rows(spark, [day, day]))
    raw.register()
    raw.register()
    raw.append(raw_rows(spark, [day + dt.timedelta(days=1)]))
    table = spark.table(raw.name)
    assert table.columns == ["key", "value", "topic", "partition", "offset", "timestamp",
                             "processed_timestamp"]
    assert table.count() == 3
    other = RawTable(spark, f"{scratch}/elsewhere", raw.name)
    with pytest.raises(ValueError):
        other.register()


def test_replace_topic_leaves_other_topics(spark, scratch):
    raw = RawTable(spark, f"{scratch}/raw", f"raw_{uuid.uuid4().hex[:8]}.landing")
    day = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [("k", "v", t, 0, str(i), "x", day + dt.timedelta(days=i)) for i, t in enumerate("aabb")]
    raw.append(spark.createDataFrame(rows + rows[2:3], RAW_DDL))
    fresh = spark.createDataFrame([("k2", "v2", "a", 1, "9", "y", day)], RAW_DDL)
    raw.replace_topic("a", fresh)
    got = sorted((r["topic"], r["offset"]) for r in raw.rows().collect())
    assert got == [("a", "9"), ("b", "2"), ("b", "2"), ("b", "3")]


def write_log(spark, folder, rows):
    spark.createDataFrame(rows, MESSAGE_DDL).coalesce(1).write.mode("append").parquet(folder)


def message(partition, offset, minute, value=b"{}"):
    moment = dt.datetime(2026, 10, 1, tzinfo=UTC) + dt.timedelta(minutes=minute)
    return (b"key", value, "orders", partition, offset, moment, 0)


def control_store(spark, scratch, till=None):
    # made up for the test: broker host, table name and path of one control
    store = ControlStore(spark, f"{scratch}/control")
    doc = ("orders_ETL", "orders", "ETL", None, till, "broker:9092", "raw.landing",
           "/lake/raw/landing", 30, None, None, None)
    store.save(spark.createDataFrame([doc], CONTROL_DDL))
    return store


def test_publish_counts_what_was_sent(spark, scratch):
    envelopes = spark.createDataFrame(
        [("a", "k", "v1"), ("a", None, None), ("b", "k", "v3")], "topic STRING, key STRING, value STRING"
    )
    sink = TopicSink(path=f"{scratch}/out")
    counts = {r["topic"]: r["messages_sent"] for r in published_per_topic(envelopes, sink).collect()}
    assert counts == {"a": 2, "b": 1}
    sent = spark.read.parquet(f"{scratch}/out")
    assert sent.where(F.col("key").isNull()).count() == 1
    assert sorted(bytes(r["value"]) for r in sent.where("value IS NOT NULL").collect()) == [b"v1", b"v3"]
    broken = spark.createDataFrame([(None, "k", "v")], "topic STRING, key STRING, value STRING")
    with pytest.raises(Exception):
        publish(broken, TopicSink(path=f"{scratch}/never"))
    assert not os.path.exists(f"{scratch}/never/_SUCCESS")
