"""Topics with far more partitions than a filter can name one by one.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from tidewater.plans import control_jobs, raw_maintenance
from tidewater.schemas import CONTROL_DDL, MESSAGE_DDL, RAW_DDL
from tidewater.sinks import ControlStore, Storage
from tidewater.sources.topics import TopicSource, topic_scan_from_offsets

UTC = dt.timezone.utc
DAY = dt.datetime(2026, 10, 1, tzinfo=UTC)
PARTITIONS = 3000
#: Each partition holds the offsets 3 to 6.  All but the last two were read through offset 4.
CURSORS = {str(p): 4 for p in range(PARTITIONS - 2)} | {str(PARTITIONS - 2): -3}
UNREAD = sorted(
    (p, o) for p in range(PARTITIONS) for o in range(3, 7) if o > 4 or p >= PARTITIONS - 2
)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """A log that holds every message twice."""
    path = str(tmp_path_factory.mktemp("run") / "log")
    rows = [(b"k", b"{}", "t", p, o, DAY, 0) for p in range(PARTITIONS) for o in range(3, 7)]
    spark.createDataFrame(rows + rows, MESSAGE_DDL).coalesce(2).write.parquet(path)
    return TopicSource(log_path=path)


@pytest.fixture()
def place(spark, scratch):
    """A control store and storage of the test's own."""
    document = ("t_ETL", "t", "ETL", None, CURSORS, "b:9092", "raw.own", "/own", 30, None, None, None)
    store = ControlStore(spark, f"{scratch}/control")
    store.save(spark.createDataFrame([document], CONTROL_DDL))
    return store, Storage(root=f"{scratch}/tables", database_suffix=uuid.uuid4().hex[:8])


def positions(rows):
    return sorted((r["partition"], int(r["offset"])) for r in rows.select("partition", "offset").collect())




def test_audit_record_of_a_pending_batch(spark, source, scratch, place):
    place[0].read().write.parquet(f"{scratch}/tables/offset_control.parquet")
    spark.read.parquet(source.log_path).write.parquet(f"{scratch}/tables/topic_messages.parquet")
    record = control_jobs.batch_audit(spark, f"{scratch}/tables", "t_ETL", DAY, audit_path=f"{scratch}/audit").first()
    assert record["kafka_data_count"] == len(UNREAD)
    assert record["from_offset"] == {str(p): 5 if p < PARTITIONS - 2 else 3 for p in range(PARTITIONS)}


def test_commit_moves_every_cursor(spark, source, place):
    committed = control_jobs.commit_batch(spark, source, place[0], "t_ETL", DAY).first()
    assert committed["till_offset"] == {str(p): 6 for p in range(PARTITIONS)}


def test_append_lands_the_batch(spark, source, place):
    store, storage = place
    control = store.lookup("t", "ETL")
    raw = storage.raw_table(spark, control)
    assert positions(raw_maintenance.append_batch(spark, source, control, raw, DAY)) == UNREAD


def test_snapshot_keeps_repeated_rows(spark, source, place):
    store, storage = place
    snapshot = raw_maintenance.snapshot_batch(spark, source, store.lookup("t", "ETL"), storage=storage)
    assert positions(snapshot) == sorted(UNREAD + UNREAD)
def test_scan_from_a_start_offset_for_each_partition(spark, source):
    starts = {int(p): c + 1 for p, c in CURSORS.items()}
    assert positions(topic_scan_from_offsets(spark, source, "t", starts)) == UNREAD
