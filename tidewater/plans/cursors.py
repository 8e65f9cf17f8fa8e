"""Jobs over the control table's cursors (``offset_control`` of a dataset folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.maps import cursor_value
from tidewater.operators import control as ctl
from tidewater.operators import offsets
from tidewater.operators.sizing import small_side
from tidewater.sources.tables import read_table


def committed_offsets(
    spark: SparkSession, tables_dir: str, topic: str = "orders_eu", group: str = "ETL"
) -> DataFrame:
    """The whole control document of one topic and group (error unless exactly one)."""
    return ctl.committed_control(read_table(spark, tables_dir, "offset_control"), topic, group)


def committed_offsets_exploded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per control and partition of its committed map."""
    return offsets.exploded_cursors(read_table(spark, tables_dir, "offset_control"))


def resume_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next start offset per control and partition, new partitions included."""
    return offsets.resume_offsets(
        read_table(spark, tables_dir, "offset_control"),
        read_table(spark, tables_dir, "topic_messages"),
    )


def broker_start_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start positions that each control hands to a broker read."""
    return offsets.broker_start_offsets(
        read_table(spark, tables_dir, "offset_control"),
        read_table(spark, tables_dir, "topic_messages"),
    )


def resume_offsets_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next start offsets by the original rule."""
    return offsets.resume_offsets_legacy(read_table(spark, tables_dir, "offset_control"))


def expired_cursor_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cursors whose next read starts below the first message still kept."""
    return offsets.expired_cursors(
        read_table(spark, tables_dir, "offset_control"),
        read_table(spark, tables_dir, "topic_messages"),
    )


def control_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every problem found in every control document."""
    return ctl.control_problems(read_table(spark, tables_dir, "offset_control"))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each control's committed cursor trails the end of each partition.

    The log is reduced to distinct positions once; per partition the end
    offset comes from that set, and pending messages from joining it to the
    control cursors of its topic (broadcast after a size check), so each
    message is compared with a handful of cursors, never collected.
    """
    control = read_table(spark, tables_dir, "offset_control")
    positions = (
        read_table(spark, tables_dir, "topic_messages")
        .select("topic", "partition", "offset")
        .distinct()
    )
    ends = positions.groupBy("topic", "partition").agg(F.max("offset").alias("log_end_offset"))
    cursors = small_side(
        control.select("_id", "topic_name", "till_offset").where(F.col("topic_name").isNotNull())
    )
    paired = positions.join(cursors, positions["topic"] == cursors["topic_name"]).withColumn(
        "committed_offset", cursor_value(F.col("till_offset"), F.col("partition"))
    )
    pending = paired.groupBy("_id", "topic", "partition", "committed_offset").agg(
        F.count_if(
            F.col("committed_offset").isNull() | (F.col("offset") > F.col("committed_offset"))
        ).alias("pending_messages")
    )
    return pending.join(ends, ["topic", "partition"]).select(
        "_id",
        "partition",
        "committed_offset",
        "log_end_offset",
        (F.col("log_end_offset") - F.col("committed_offset")).alias("offset_lag"),
        "pending_messages",
    )
