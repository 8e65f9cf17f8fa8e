"""Failures, late files and concurrent jobs lose or repeat nothing."""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid

import pytest
from pyspark.sql import functions as F
from tidewater.plans import raw_maintenance
from tidewater.schemas import AUDIT_DDL, CONTROL_DDL, MESSAGE_DDL, RAW_DDL
from tidewater.sinks import ControlStore, RawTable
from tidewater.sinks.versioned import VersionConflict, VersionedTable
from tidewater.sources.topics import TopicSource

UTC = dt.timezone.utc
DAY = dt.datetime(2026, 10, 1, tzinfo=UTC)


def control(topic, table="raw.landing", till=None):
    # made up for the test: broker host, table name and path
    return (f"{topic}_ETL", topic, "ETL", None, till, "b:9092", table, f"/{table}", 30, None, None, None)


def store_of(spark, scratch, *documents):
    store = ControlStore(spark, f"{scratch}/control")
    store.save(spark.createDataFrame(list(documents), CONTROL_DDL))
    return store


def log_of(spark, scratch, *positions):
    rows = [(b"k", b"{}", topic, part, offset, DAY, 0) for topic, part, offset in positions]
    spark.createDataFrame(rows, MESSAGE_DDL).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
    return TopicSource(log_path=f"{scratch}/log")


def raw_of(spark, scratch, rows):
    raw = RawTable(spark, f"{scratch}/raw", f"raw_{uuid.uuid4().hex[:8]}.landing")
    raw.append(spark.createDataFrame(rows, RAW_DDL))
    raw.register()
    return raw


def test_a_write_over_an_unseen_version_is_refused(spark, scratch):
    first, second = (VersionedTable(spark, f"{scratch}/table", "n INT") for _ in range(2))
    first.write(spark.range(1).selectExpr("1 AS n"))
    first.read()
    second.write(second.read().selectExpr("n + 1 AS n"))
    with pytest.raises(VersionConflict):
        first.write(spark.range(1).selectExpr("9 AS n"))
    assert [r["n"] for r in first.read().collect()] == [2]


def test_failing_reload_leaves_the_old_rows(spark, scratch):
    old = [("k", "v", "a", 0, str(i), "x", DAY + dt.timedelta(days=i)) for i in range(5)]
    raw = raw_of(spark, scratch, old)
    new = spark.createDataFrame([("k", "new", "a", 0, str(i), "y", DAY) for i in range(8)], RAW_DDL)
    broken = new.withColumn("value", F.when(F.col("offset") == "7", F.raise_error(F.lit("broken"))).otherwise("new"))
    with pytest.raises(Exception, match="broken"):
        raw.replace_topic("a", broken)
    assert sorted(r["offset"] for r in raw.rows().where("value = 'v'").collect()) == list("01234")
    raw.replace_topic("a", new)
    assert sorted(r["offset"] for r in raw.rows().collect()) == list("01234567")


def test_reload_replaces_rows_without_a_processing_time_and_takes_the_cursor_from_landed_rows(spark, scratch):
    raw = raw_of(spark, scratch, [("k", "old", "a", 0, "0", "x", None), ("k", "v", "b", 0, "0", "x", None)])
    store = store_of(spark, scratch, control("a", till={"0": 99, "7": 3}))
    source = log_of(spark, scratch, ("a", 0, 4), ("a", 0, 5), ("a", 1, 0))
    got = raw_maintenance.full_reload(spark, source, store, raw, "a", DAY).collect()
    assert sorted((r["topic"], r["partition"], r["offset"]) for r in got) == [
        ("a", 0, "4"), ("a", 0, "5"), ("a", 1, "0"), ("b", 0, "0")
    ]
    assert store.lookup("a", "ETL")["till_offset"] == {"0": 5, "1": 0, "7": 3}


def test_erased_keys_lose_their_values_only_in_their_topic(spark, scratch):
    later = DAY + dt.timedelta(days=1)
    rows = [("gone", "v", "a", 0, "0", "x", DAY), ("gone", None, "a", 0, "1", "x", later),
            ("stays", "v", "a", 0, "2", "x", later), (None, "v", "a", 0, "3", "x", later),
            ("gone", "v", "a", 0, "4", "x", later), ("gone", "v", "b", 0, "5", "x", DAY)]
    raw = raw_of(spark, scratch, rows + rows[2:3])
    keys = spark.createDataFrame([("gone",), ("gone",), ("unknown",)], "key STRING")
    for _ in range(2):
        raw.erase("a", keys)
        assert sorted(r["offset"] for r in raw.rows().collect()) == ["1", "2", "2", "3", "5"]
