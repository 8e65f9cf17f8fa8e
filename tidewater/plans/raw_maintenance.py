"""Raw table maintenance: append, register, retention and full reloads."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.envelope import decode_envelope, stamp_processed
from tidewater.operators.control import find_control, merge_fields
from tidewater.operators.entities import deleted_keys
from tidewater.operators.offsets import cursor_dict, offset_ranges, rows_above_cursor
from tidewater.plans.ingest import RANGES_DDL, landing_date, read_batch, stage_snapshot
from tidewater.sinks.control_store import ControlStore
from tidewater.sinks.raw_table import RawTable
from tidewater.sinks.storage import Storage
from tidewater.sources.topics import TopicSource, topic_rows, topic_scan

log = logging.getLogger(__name__)


def append_batch(
    spark: SparkSession,
    source: TopicSource,
    control: dict,
    raw: RawTable,
    now: dt.datetime,
) -> DataFrame:
    """Append the control's batch (messages after its cursor), stamped ``now``.

    Returns the raw table afterwards.  An empty batch appends nothing and
    creates nothing.
    """
    batch = read_batch(spark, source, control)
    if batch.isEmpty():
        return raw.rows()
    raw.append(stamp_processed(decode_envelope(batch), now), [(landing_date(now), control["topic_name"])])
    return raw.rows()


def register(raw: RawTable) -> DataFrame:
    """Register the raw table by name (idempotent) and read it through the catalog."""
    raw.register()
    return raw.spark.table(raw.name)


def purge(raw: RawTable, as_of: dt.date, days: int | None = 15) -> DataFrame:
    """Apply retention and return the rows that remain."""
    raw.purge(as_of, days)
    return raw.rows()


def compact(raw: RawTable) -> DataFrame:
    """Merge the small files of each topic and processing date; returns the raw table afterwards."""
    raw.compact()
    return raw.rows()


def erase_deleted_keys(spark: SparkSession, source: TopicSource, raw: RawTable, topic: str) -> DataFrame:
    """Carry a compacted topic's deletion markers through to the raw table.

    Values of deleted keys are removed from storage, the markers stay.
    Returns the raw table afterwards.
    """
    raw.erase(topic, deleted_keys(topic_rows(spark, source, topic), topic))
    return raw.rows()


def snapshot_batch(
    spark: SparkSession,
    source: TopicSource,
    control: dict,
    every_row: bool = True,
    storage: Storage = Storage(),
) -> DataFrame:
    """Freeze a control's batch in its staging copy and read it back.

    With ``every_row`` the copy holds the log rows after the cursor as
    delivered, repeats included, which is what a broker read returns;
    otherwise one row per log position.  The batch is counted from the copy.
    """
    if every_row and not source.is_broker:
        delivered = topic_rows(spark, source, control["topic_name"])
        batch = rows_above_cursor(delivered, cursor_dict(control.get("till_offset")))
    else:
        batch = read_batch(spark, source, control)
    snapshot = stage_snapshot(spark, batch, storage.snapshot_path(control))
    log.info("%s: %s messages in the staging copy", control["_id"], snapshot.count())
    return snapshot


def full_reload(
    spark: SparkSession,
    source: TopicSource,
    controls: ControlStore,
    raw: RawTable,
    topic: str,
    now: dt.datetime,
    group: str = "ETL",
) -> DataFrame:
    """Rebuild ``topic``'s raw rows from everything the topic still holds.

    Only that topic's partitions are replaced; other topics' rows stay as
    they are, repeats included.  The topic's ``group`` control then points
    at each partition's last offset.  Returns the raw table afterwards.
    """
    messages = topic_scan(spark, source, topic)
    raw.replace_topic(topic, stamp_processed(decode_envelope(messages), now))
    # from the landed rows: a second read of a live topic would see later messages
    landed = raw.stored().where(F.col("topic") == F.lit(topic))
    ranges = spark.createDataFrame(offset_ranges(landed, F.col("offset_num")).collect(), RANGES_DDL)
    last = ranges.groupBy(F.col("topic").alias("_topic")).agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.col("partition").cast("string"), F.col("till_offset")))
        ).alias("new_till")
    )

    def pointed(documents: DataFrame) -> DataFrame:
        own = find_control(documents, topic, group)
        fields = own.join(last, own["topic_name"] == last["_topic"]).select(
            "_id",
            F.map_zip_with(
                F.coalesce("till_offset", F.create_map().cast("map<string,bigint>")),
                "new_till",
                lambda _k, old, new: F.coalesce(new, old),
            ).alias("till_offset"),
            F.lit(now).cast("timestamp").alias("kafka_update_timestamp"),
        )
        return merge_fields(documents, fields)

    controls.change(pointed)
    return raw.rows()
