"""Jobs that read and render one topic: scans, decoding and the viewer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import control as ctl
from tidewater.operators import envelope, viewer
from tidewater.operators.offsets import start_dict
from tidewater.sources.tables import log_source, read_table
from tidewater.sources import topics as topic_reads
from tidewater.sources.topics import topic_rows, topic_scan

UTC = dt.timezone.utc

#: Default query of :func:`sql_over_messages`: per-partition traffic of the batch.
PARTITION_SUMMARY_SQL = """
SELECT topic, `partition`,
       count(*) AS messages,
       min(CAST(`offset` AS BIGINT)) AS first_offset,
       max(CAST(`offset` AS BIGINT)) AS last_offset,
       count(*) - count(value) AS tombstones
FROM kafka_messages
GROUP BY topic, `partition`
"""


def topic_scan_full(spark: SparkSession, tables_dir: str, topic: str = "payments") -> DataFrame:
    """Every message of one topic, earliest to end, broker source schema."""
    return topic_scan(spark, log_source(tables_dir), topic)


def topic_scan_from_offsets(
    spark: SparkSession,
    tables_dir: str,
    topic: str = "orders_eu",
    starts: dict[int, int] | None = None,
    group: str = "search_idx",
) -> DataFrame:
    """Messages of ``topic`` from a start offset per partition to the end.

    Without ``starts`` the start offsets are those the control of ``topic``
    and ``group`` would resume from.  Expired start offsets read from the
    first kept message instead of failing.
    """
    if starts is None:
        control = ctl.lookup_control(read_table(spark, tables_dir, "offset_control"), topic, group)
        starts = start_dict(control.get("till_offset"))
    return topic_reads.topic_scan_from_offsets(spark, log_source(tables_dir), topic, starts)


def envelope_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message in the raw table's text form."""
    return envelope.decode_envelope(read_table(spark, tables_dir, "topic_messages"))


def envelope_decode_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message in the viewer's all-text form."""
    return envelope.decode_envelope_strings(read_table(spark, tables_dir, "topic_messages"))


def stamp_processed(
    spark: SparkSession,
    tables_dir: str,
    now: dt.datetime = dt.datetime(2026, 11, 1, tzinfo=UTC),
) -> DataFrame:
    """Every decoded message stamped with one processing time."""
    decoded = envelope.decode_envelope(read_table(spark, tables_dir, "topic_messages"))
    return envelope.stamp_processed(decoded, now)


def latest_messages(
    spark: SparkSession, tables_dir: str, topic: str = "orders_eu", n: int = 20
) -> DataFrame:
    """The newest ``n`` messages of a topic, offsets ordered as numbers."""
    return viewer.latest_messages(topic_rows(spark, log_source(tables_dir), topic), n)


def latest_messages_text_order(
    spark: SparkSession, tables_dir: str, topic: str = "orders_eu", n: int = 20
) -> DataFrame:
    """The newest ``n`` messages of a topic, offsets ordered as text."""
    return viewer.latest_messages(
        topic_rows(spark, log_source(tables_dir), topic), n, text_order=True
    )


def sql_over_messages(
    spark: SparkSession,
    tables_dir: str,
    query: str = PARTITION_SUMMARY_SQL,
    view_name: str = "kafka_messages",
) -> DataFrame:
    """Run SQL over the whole log, decoded to text and registered as a view."""
    decoded = envelope.decode_envelope(read_table(spark, tables_dir, "topic_messages"))
    return viewer.sql_over_messages(spark, decoded, view_name, query)


def envelope_encode(
    spark: SparkSession,
    tables_dir: str,
    topic: str = "cust.address.v1",
    key: str = "address-sync",
) -> DataFrame:
    """Each pending address record as a JSON message with constant topic and key."""
    records = read_table(spark, tables_dir, "address_changes")
    return envelope.encode_envelope(records, topic, key)

