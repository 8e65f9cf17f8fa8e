"""Replays, recovery of expired messages and refreshes of a table copy.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.errors import PySparkException

from tidewater.plans import export
from tidewater.schemas import CONTROL_DDL, MESSAGE_DDL, RAW_DDL
from tidewater.sinks import ControlStore, Storage
from tidewater.sinks.versioned import VersionedTable
from tidewater.sources.topics import TopicSource

UTC = dt.timezone.utc
DAY = dt.datetime(2026, 10, 1, tzinfo=UTC)
LATER = DAY + dt.timedelta(days=30)


def control(topic, group, till, table):
    return (f"{topic}_{group}", topic, group, None, till, "b:9092", table, f"/{table}", 30, None, None, None)


@pytest.fixture()
def place(spark, scratch):
    """A control store and storage of the test's own."""

    def build(*documents):
        store = ControlStore(spark, f"{scratch}/control")
        store.save(spark.createDataFrame(list(documents), CONTROL_DDL))
        return store, Storage(root=f"{scratch}/tables", database_suffix=uuid.uuid4().hex[:8])

    return build


def log_of(spark, scratch, *messages):
    """A log of (topic, partition, offset, day) with every message stored twice."""
    rows = [(b"k", b"{}", t, p, o, DAY + dt.timedelta(days=d), 0) for t, p, o, d in messages]
    spark.createDataFrame(rows + rows, MESSAGE_DDL).coalesce(1).write.parquet(f"{scratch}/log")
    return TopicSource(log_path=f"{scratch}/log")


def test_a_refresh_reports_changes_once_and_survives_failure(spark, scratch):
    copy = VersionedTable(spark, f"{scratch}/copy")

    def refresh(*rows, ddl="id INT, name STRING, city STRING"):
        found = export.refresh_copy(spark.createDataFrame(list(rows), ddl), copy, "id").collect()
        return {r["id"]: (r["change"], r["changed_columns"]) for r in found}

    first = [(1, "a", None), (2, "b", "x"), (3, "c", "y")]
    assert refresh(*first) == {1: ("inserted", None), 2: ("inserted", None), 3: ("inserted", None)}
    assert refresh(*first) == {}
    changes = {1: ("updated", ["city"]), 2: ("updated", ["name", "city"]), 3: ("deleted", None), 4: ("inserted", None)}
    assert refresh((1, "a", "x"), (2, "B", None), (4, "d", None)) == changes

    broken = spark.range(3).selectExpr("CAST(id AS INT) id", "raise_error('made up') name", "'x' city")
    with pytest.raises(PySparkException):
        export.refresh_copy(broken, copy, "id")
    assert {r["id"] for r in copy.read().collect()} == {1, 2, 4}
    assert refresh((1, "a", 7), (2, "B", 8), (4, "d", 9), ddl="id INT, name STRING, floor INT") == {
        key: ("updated", columns) for key, columns in ((1, ["floor", "city"]), (2, ["floor"]), (4, ["floor"]))
    }
