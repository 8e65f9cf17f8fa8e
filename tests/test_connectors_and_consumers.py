"""Connector options (no broker, document database or SQL server runs here),
downstream consumers and Parquet export."""

from __future__ import annotations

import datetime as dt
import decimal
import json

import pytest

from tidewater.plans import consume
from tidewater.plans.consumers import consumer_read
from tidewater.plans.export import export_parquet
from tidewater.schemas import ACK_DDL, CONTROL_DDL, RAW_DDL
from tidewater.sinks import AppendLog
from tidewater.sources import relational
from tidewater.sources.documents import document_scan
from tidewater.sources.topics import TopicSource, topic_scan_from_offsets

UTC = dt.timezone.utc


class Recorder:
    """Stands in for ``spark.read``: records formats, options and loads."""

    def __init__(self):
        self.calls = []
        self.options_seen = {}

    @property
    def read(self):
        return self

    def format(self, name):
        self.calls.append(("format", name))
        return self

    def option(self, key, value):
        self.options_seen[key] = value
        return self

    def options(self, **values):
        self.options_seen.update(values)
        return self

    def schema(self, ddl):
        self.calls.append(("schema", ddl))
        return self

    def load(self, *args):
        self.calls.append(("load", args))
        return self

    def select(self, *columns):
        self.calls.append(("select", columns))
        return self

    def jdbc(self, url, table, **kwargs):
        self.calls.append(("jdbc", url, table, kwargs))
        return self


def test_broker_reads_name_every_partition():
    spark = Recorder()
    # made up for the test: broker hosts and security setting
    source = TopicSource(brokers="b1:9092,b2:9092", options={"kafka.security.protocol": "SSL"})
    topic_scan_from_offsets(spark, source, "orders", {0: 41, 1: -1}, partitions=[0, 1, 2])
    assert ("format", "kafka") in spark.calls
    assert spark.options_seen["kafka.bootstrap.servers"] == "b1:9092,b2:9092"
    assert spark.options_seen["failOnDataLoss"] == "false"
    assert spark.options_seen["endingOffsets"] == "latest"
    assert spark.options_seen["kafka.security.protocol"] == "SSL"
    assert json.loads(spark.options_seen["startingOffsets"]) == {"orders": {"0": 41, "1": -2, "2": -2}}


def test_document_database_read_options():
    spark = Recorder()
    # made up for the test: connection address, database and collection
    document_scan(spark, connection_uri="mongodb://db:27017", database="app", collection="docs")
    assert ("format", "mongodb") in spark.calls
    assert spark.options_seen == {
        "connection.uri": "mongodb://db:27017", "database": "app", "collection": "docs"
    }


def test_parallel_jdbc_read_covers_the_whole_key_range():
    spark = Recorder()
    # made up for the test: database address and user
    relational.jdbc_scan(spark, "jdbc:mysql://db/hr", "Worker", {"user": "u"},
                         split_column="worker_id", num_partitions=8, bounds=(100, 399))
    call = [c for c in spark.calls if c[0] == "jdbc"][-1]
    assert call[2] == "Worker"
    assert call[3]["column"] == "worker_id"
    assert (call[3]["lowerBound"], call[3]["upperBound"]) == (100, 400)
    assert call[3]["numPartitions"] == 8


def control_frame(spark, till, processed=None):
    doc = ("t_ETL", "t", "ETL", None, till, "b:1", "raw.t", "/raw", 30, processed, None, None)
    return spark.createDataFrame([doc], CONTROL_DDL)


def raw_frame(spark):
    stamp = dt.datetime(2026, 10, 1, tzinfo=UTC)
    rows = [("k", "v", "t", 0, str(o), "x", stamp) for o in range(1, 6)]
    rows.append(("k", "v", "t", 0, "3", "x", stamp + dt.timedelta(hours=1)))
    return spark.createDataFrame(rows, RAW_DDL)


def test_default_consumer_uses_last_processed_offset(spark):
    control = control_frame(spark, {"0": 4}, {"0": 1})
    got = sorted(r["offset"] for r in consumer_read(control, None, raw_frame(spark), "t_ETL", None).collect())
    assert got == ["2", "3", "4"]


def test_two_consumers_advance_independently(spark, scratch):
    control = control_frame(spark, {"0": 5})
    acks = AppendLog(spark, f"{scratch}/acks", ACK_DDL)
    # made up for the test: an earlier ack of consumer "alpha" written with other case and spaces
    acks.append(spark.createDataFrame(
        [(7, "t_ETL", " Alpha ", 0, 2, dt.datetime(2026, 10, 2, tzinfo=UTC))], ACK_DDL
    ))
    raw = raw_frame(spark)
    now = dt.datetime(2026, 10, 3, tzinfo=UTC)
    first = sorted(r["offset"] for r in consumer_read(control, acks.read(), raw, "t_ETL", "alpha").collect())
    assert first == ["3", "4", "5"]
    new = consume.acknowledge(spark, control, acks, raw, "t_ETL", "alpha", now).collect()
    assert [(r["ack_id"], r["partition"], r["processed_offset"]) for r in new] == [(8, 0, 5)]
    assert consumer_read(control, acks.read(), raw, "t_ETL", "alpha").count() == 0
    assert consumer_read(control, acks.read(), raw, "t_ETL", "beta").count() == 5


def test_export_refuses_an_existing_folder(spark, scratch):
    # made up for the test: one staff row with padded, non-ASCII text
    table = spark.createDataFrame(
        [(1, "  Åsa ", decimal.Decimal("10.50"))], "id BIGINT, name STRING, salary DECIMAL(12,2)"
    )
    first = export_parquet(table, f"{scratch}/out").collect()
    assert [tuple(r) for r in first] == [(1, "  Åsa ", decimal.Decimal("10.50"))]
    with pytest.raises(Exception):
        export_parquet(table.union(table), f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out").count() == 1
    assert str(spark.read.parquet(f"{scratch}/out").schema["salary"].dataType) == "DecimalType(12,2)"


def test_default_consumer_acknowledges_into_the_control(spark, scratch):
    from tidewater.sinks import ControlStore

    store = ControlStore(spark, f"{scratch}/control")
    store.save(control_frame(spark, {"0": 4, "1": 9}, {"0": 1, "7": 3}))
    raw = raw_frame(spark)
    now = dt.datetime(2026, 10, 3, tzinfo=UTC)
    after = consume.acknowledge_default(spark, store, raw, "t_ETL", now).first()
    assert after["last_processed_offset"] == {"0": 4, "7": 3}
    assert after["processed_update_timestamp"] == now.replace(tzinfo=None)
    assert after["till_offset"] == {"0": 4, "1": 9}
    assert consumer_read(store.read(), None, raw, "t_ETL", None).count() == 0


def test_step_labels_nest_and_restore(spark):
    from tidewater.session import describe

    context = spark.sparkContext
    context.setJobDescription("outer job")
    with describe(spark, "ingest x: snapshot"):
        assert context.getLocalProperty("spark.job.description") == "ingest x: snapshot"
        with describe(spark, "inner"):
            assert context.getLocalProperty("spark.job.description") == "inner"
        assert context.getLocalProperty("spark.job.description") == "ingest x: snapshot"
    assert context.getLocalProperty("spark.job.description") == "outer job"
    context.setJobDescription(None)
