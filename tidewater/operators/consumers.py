"""Downstream consumers of the raw table: cursors, incremental reads, lag.

A named consumer's cursor is the ``processed_offset`` of its latest
acknowledgement per control and partition; the default consumer's cursor
is the control's ``last_processed_offset`` map.  Reads are bounded above by
the control's committed ``till_offset``, which hides rows of an ingest run
that has not committed yet.  Reading never moves a cursor; appending an
acknowledgement does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import normal_form
from tidewater.operators.lag import messages_above
from tidewater.operators.raw import earliest_landings, with_offset_number
from tidewater.operators.sizing import small_side
from tidewater.schemas import ACK_COLUMNS


def consumer_name(name: Column) -> Column:
    """Consumer identity: the name stripped and lower-cased."""
    return normal_form(name)


def latest_acks(acks: DataFrame, with_offset_only: bool = True) -> DataFrame:
    """Latest acknowledgement per (control, consumer, partition).

    Latest means the largest ``acked_at``, then the largest ``ack_id``.
    With ``with_offset_only`` acks without an offset are ignored.  The pick
    is a max over a struct, so it partially aggregates.
    """
    rows = acks.distinct()
    if with_offset_only:
        rows = rows.where(F.col("processed_offset").isNotNull())
    return (
        rows.groupBy(
            "control_id", consumer_name(F.col("consumer")).alias("consumer"), "partition"
        )
        .agg(F.max(F.struct("acked_at", "ack_id", "processed_offset")).alias("a"))
        .select(
            "control_id",
            "consumer",
            "partition",
            F.col("a.processed_offset").alias("acked_offset"),
            F.col("a.acked_at").alias("last_acked_at"),
        )
    )


def read_bounds(
    control_row: DataFrame, acks: DataFrame | None, consumer: str | None
) -> DataFrame:
    """Per partition of one control: (topic, partition, lower, upper).

    ``upper`` is the committed ``till_offset``; ``lower`` the consumer's
    cursor (exclusive), null meaning from the first message.  Partitions
    without an upper bound give nothing, so they are left out.
    """
    upper = control_row.select(
        "_id",
        F.col("topic_name").alias("topic"),
        "last_processed_offset",
        F.explode("till_offset").alias("pkey", "upper"),
    ).select(
        "_id",
        "topic",
        F.col("pkey").try_cast("int").alias("partition"),
        "upper",
        F.try_element_at("last_processed_offset", F.col("pkey")).alias("default_lower"),
    )
    if consumer is None:
        return upper.select("topic", "partition", F.col("default_lower").alias("lower"), "upper")
    cursors = latest_acks(acks).where(
        F.col("consumer") == consumer_name(F.lit(consumer))
    ).select(F.col("control_id").alias("_id"), "partition", F.col("acked_offset").alias("lower"))
    return upper.join(cursors, ["_id", "partition"], "left").select(
        "topic", "partition", "lower", "upper"
    )


def incremental_rows(raw: DataFrame, bounds: DataFrame) -> DataFrame:
    """Raw rows with ``lower < offset <= upper`` per partition, one per message.

    The bounds are one row per partition of one topic; they are broadcast
    after a size check, and the topic filter reaches the scan (a directory
    filter on the stored raw table).  A message landed more than once is
    returned once, with its earliest landing.
    """
    topics = [r["topic"] for r in bounds.select("topic").distinct().collect()]
    rows = with_offset_number(raw.where(F.col("topic").isin(topics)))
    b = small_side(bounds)
    joined = rows.join(b, ["topic", "partition"]).where(
        (F.col("lower").isNull() | (F.col("offset_num") > F.col("lower")))
        & (F.col("offset_num") <= F.col("upper"))
    )
    return earliest_landings(joined.drop("lower", "upper"))


def acknowledgements(
    read: DataFrame,
    control_id: str,
    consumer: str,
    acked_at: dt.datetime,
    first_ack_id: int,
) -> DataFrame:
    """One new acknowledgement per partition read, at the highest offset read.

    Ack ids count up from ``first_ack_id`` in partition order; the number of
    rows is the number of partitions read.
    """
    per_partition = read.groupBy("partition").agg(
        F.max(F.col("offset").try_cast("bigint")).alias("processed_offset")
    )
    order = Window.orderBy("partition")
    return per_partition.select(
        (F.lit(first_ack_id) + F.row_number().over(order) - 1).cast("bigint").alias("ack_id"),
        F.lit(control_id).alias("control_id"),
        F.lit(consumer).alias("consumer"),
        F.col("partition").cast("int").alias("partition"),
        "processed_offset",
        F.lit(acked_at).cast("timestamp").alias("acked_at"),
    ).select(*ACK_COLUMNS)


def downstream_lag(acks: DataFrame, raw: DataFrame, control: DataFrame) -> DataFrame:
    """Landed raw messages each named consumer has not acknowledged, per partition.

    Every (control, consumer, partition) seen in the acks is reported, even
    when none of its acks carries an offset.  Raw messages are counted once
    per position, by :func:`~tidewater.operators.lag.messages_above`.
    """
    seen = (
        acks.distinct()
        .select("control_id", consumer_name(F.col("consumer")).alias("consumer"), "partition")
        .distinct()
    )
    latest = latest_acks(acks)
    cursors = (
        seen.join(latest, ["control_id", "consumer", "partition"], "left")
        .join(
            small_side(control.select(F.col("_id").alias("control_id"), F.col("topic_name").alias("topic"))),
            "control_id",
            "left",
        )
    )
    messages = with_offset_number(raw).select("topic", "partition", F.col("offset_num").alias("offset"))
    named = cursors.where(F.col("topic").isNotNull())
    pending = messages_above(messages, named.withColumnRenamed("acked_offset", "cursor"))
    return cursors.join(
        pending,
        (cursors["topic"] == pending["topic"])
        & (cursors["partition"] == pending["partition"])
        & cursors["acked_offset"].eqNullSafe(pending["cursor"]),
        "left",
    ).select(
        "control_id",
        "consumer",
        cursors["partition"],
        "acked_offset",
        "last_acked_at",
        F.coalesce("above", F.lit(0)).cast("bigint").alias("unacked_messages"),
    )


def cursor_resets(acks: DataFrame) -> DataFrame:
    """Acknowledgements that move a consumer's cursor backwards.

    Per control, consumer (stripped, lower case) and partition, acks with an
    offset are taken in (acked_at, ack_id) order; a row is reported when its
    offset is below the previous ack's.  The window holds one consumer
    partition's acknowledgement history, one row per consumer run.
    """
    rows = acks.distinct().where(F.col("processed_offset").isNotNull()).select(
        "control_id",
        consumer_name(F.col("consumer")).alias("consumer"),
        "partition",
        "ack_id",
        "acked_at",
        "processed_offset",
    )
    order = Window.partitionBy("control_id", "consumer", "partition").orderBy("acked_at", "ack_id")
    paired = rows.withColumn("previous_offset", F.lag("processed_offset").over(order))
    return paired.where(F.col("processed_offset") < F.col("previous_offset")).select(
        "control_id",
        "consumer",
        "partition",
        "ack_id",
        "acked_at",
        "previous_offset",
        "processed_offset",
        (F.col("previous_offset") - F.col("processed_offset")).alias("moved_back"),
    )


def catchup_estimate(acks: DataFrame, raw: DataFrame, control: DataFrame) -> DataFrame:
    """How long each named consumer needs to catch up, at its recent pace.

    Per (control, consumer, partition): ``offsets_per_hour`` is the offset
    advance between the consumer's last two acknowledgements with an offset
    divided by the hours between them (null without two such acks, or when
    the cursor did not advance); ``hours_to_catch_up`` is the unacknowledged
    messages divided by that pace, 0 when nothing is pending.  The window
    holds one consumer partition's acknowledgement history.
    """
    rows = acks.distinct().where(F.col("processed_offset").isNotNull()).select(
        "control_id",
        consumer_name(F.col("consumer")).alias("consumer"),
        "partition",
        "ack_id",
        "acked_at",
        "processed_offset",
    )
    order = Window.partitionBy("control_id", "consumer", "partition").orderBy("acked_at", "ack_id")
    paired = rows.select(
        "control_id",
        "consumer",
        "partition",
        "processed_offset",
        "acked_at",
        F.lag("processed_offset").over(order).alias("previous_offset"),
        F.lag("acked_at").over(order).alias("previous_at"),
        F.row_number().over(order.orderBy(F.col("acked_at").desc(), F.col("ack_id").desc())).alias("recency"),
    ).where(F.col("recency") == 1)
    hours = (F.unix_micros("acked_at") - F.unix_micros("previous_at")) / F.lit(3_600_000_000.0)
    advance = F.col("processed_offset") - F.col("previous_offset")
    pace = paired.select(
        "control_id",
        "consumer",
        "partition",
        F.when((hours > 0) & (advance > 0), advance / hours).alias("offsets_per_hour"),
    )
    lag = downstream_lag(acks, raw, control)
    pending = F.col("unacked_messages")
    return lag.join(pace, ["control_id", "consumer", "partition"], "left").select(
        "control_id",
        "consumer",
        "partition",
        "unacked_messages",
        "offsets_per_hour",
        F.when(pending == 0, F.lit(0.0))
        .otherwise(pending / F.col("offsets_per_hour"))
        .alias("hours_to_catch_up"),
    )
