"""Audit records of ingest and workflow runs, and checks built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tidewater.functions.maps import hashable, name_value_pairs
from tidewater.functions.text import job_id_text, offset_number, utc_date
from tidewater.schemas import AUDIT_COLUMNS


def distinct_audit_rows(audit: DataFrame) -> DataFrame:
    """Audit rows with identical copies removed.

    Maps cannot be grouped on, so they are compared through their sorted
    entries.
    """
    maps = [f.name for f in audit.schema.fields if isinstance(f.dataType, MapType)]
    keyed = audit.select("*", *[hashable(F.col(c)).alias(f"_k_{c}") for c in maps])
    keys = [c for c in audit.columns if c not in maps] + [f"_k_{c}" for c in maps]
    return keyed.dropDuplicates(keys).select(*audit.columns)


def batch_audit_record(
    control_row: DataFrame,
    ranges: DataFrame,
    started_at: dt.datetime,
    workflow: str,
) -> DataFrame:
    """One audit row for a run: identity, control, offset ranges, table, count.

    ``control_row`` is the control document (one row); ``ranges`` the
    per-partition ranges of the landed batch (see ``offset_ranges``),
    joined to the control on its topic.  An empty batch gives no row.
    """
    folded = ranges.groupBy(F.col("topic").alias("_topic")).agg(
        F.map_from_entries(
            F.transform(
                F.array_sort(F.collect_list(F.struct("partition", "from_offset"))),
                lambda e: F.struct(e["partition"].cast("string"), e["from_offset"]),
            )
        ).alias("from_offset"),
        F.map_from_entries(
            F.transform(
                F.array_sort(F.collect_list(F.struct("partition", "till_offset"))),
                lambda e: F.struct(e["partition"].cast("string"), e["till_offset"]),
            )
        ).alias("till_offset"),
        F.sum("row_count").cast("bigint").alias("kafka_data_count"),
    ).where(F.col("kafka_data_count") > 0)
    now = F.lit(started_at).cast("timestamp")
    identity = control_row.select(
        "_id", "topic_name", "product_grp", "raw_table_name", "raw_table_path"
    )
    return identity.join(folded, identity["topic_name"] == folded["_topic"]).select(
        job_id_text(now).alias("job_id"),
        now.alias("job_start_time"),
        F.col("_id").alias("batch_ctrl_key"),
        "topic_name",
        "product_grp",
        name_value_pairs(
            [
                ("workflow", F.lit(workflow)),
                ("topic_name", F.col("topic_name")),
                ("product_grp", F.col("product_grp")),
            ]
        ).alias("attributes"),
        "from_offset",
        "till_offset",
        now.alias("kafka_update_timestamp"),
        "raw_table_name",
        "raw_table_path",
        "kafka_data_count",
    ).select(*AUDIT_COLUMNS)


def daily_summary(audit: DataFrame) -> DataFrame:
    """Runs, landed messages and partitions touched per control and UTC day."""
    runs = distinct_audit_rows(audit).withColumn("day", utc_date("job_start_time"))
    totals = runs.groupBy("batch_ctrl_key", "day").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("kafka_data_count").cast("bigint").alias("messages"),
        F.max("job_start_time").alias("last_run"),
    )
    touched = (
        runs.select("batch_ctrl_key", "day", F.explode(F.map_keys("till_offset")).alias("p"))
        .groupBy("batch_ctrl_key", "day")
        .agg(F.count_distinct("p").alias("partitions"))
    )
    return totals.join(touched, ["batch_ctrl_key", "day"], "left").select(
        "batch_ctrl_key",
        "day",
        "runs",
        "messages",
        F.coalesce("partitions", F.lit(0)).cast("bigint").alias("partitions"),
        "last_run",
    )


def raw_reconciliation(audit: DataFrame, raw: DataFrame, block_bits: int = 16) -> DataFrame:
    """How many messages each recorded run reported, and how many are still raw.

    A run's messages are the offsets from its ``from_offset`` to its
    ``till_offset`` value per partition.  Matching raw offsets to ranges is
    a range join; both sides are cut into offset blocks and joined on
    (topic, partition, block) before the range test, so a raw message only
    meets the few runs whose range covers its block, not every run of its
    partition.
    """
    run_key = ["job_id", "batch_ctrl_key", "job_start_time"]
    runs = distinct_audit_rows(audit.where(F.col("raw_table_name").isNotNull()))
    ranges = runs.select(
        *run_key,
        "topic_name",
        F.explode("from_offset").alias("pkey", "lo"),
        "till_offset",
    ).select(
        *run_key,
        F.col("topic_name").alias("topic"),
        F.col("pkey").try_cast("int").alias("partition"),
        "lo",
        F.try_element_at("till_offset", F.col("pkey")).alias("hi"),
    ).where(F.col("hi").isNotNull() & F.col("partition").isNotNull() & (F.col("hi") >= F.col("lo")))
    covered = ranges.withColumn(
        "block",
        F.explode(
            F.sequence(F.shiftright("lo", block_bits), F.shiftright("hi", block_bits))
        ),
    )
    messages = (
        raw.select("topic", "partition", offset_number("offset").alias("offset"))
        .where(F.col("offset").isNotNull())
        .distinct()
        .withColumn("block", F.shiftright("offset", block_bits))
    )
    found = (
        messages.join(covered, ["topic", "partition", "block"])
        .where(F.col("offset").between(F.col("lo"), F.col("hi")))
        .groupBy(*run_key)
        .agg(F.count(F.lit(1)).alias("found_in_raw"))
    )
    return runs.join(found, run_key, "left").select(
        "job_id",
        "batch_ctrl_key",
        "job_start_time",
        F.col("kafka_data_count").alias("reported"),
        F.coalesce("found_in_raw", F.lit(0)).cast("bigint").alias("found_in_raw"),
        (F.col("kafka_data_count") - F.coalesce("found_in_raw", F.lit(0))).alias("difference"),
    )


def range_continuity(audit: DataFrame) -> DataFrame:
    """Overlaps and gaps between successive audited runs of a control partition.

    Runs of one control and partition should cover adjacent offset ranges.
    ``overlap`` means a run re-landed offsets an earlier run had reported
    (typical after a run that failed before its audit row); ``gap`` means
    offsets no audited run covers (a run without an audit row).  ``offsets``
    is the size of the overlap or gap.  The window holds the audit history
    of one control partition: one row per run, not per message.
    """
    runs = distinct_audit_rows(audit).select(
        "batch_ctrl_key",
        "job_id",
        "job_start_time",
        "till_offset",
        F.explode("from_offset").alias("pkey", "from_offset"),
    ).select(
        "batch_ctrl_key",
        "job_id",
        "job_start_time",
        F.col("pkey").try_cast("int").alias("partition"),
        "from_offset",
        F.try_element_at("till_offset", F.col("pkey")).alias("till_offset"),
    )
    order = Window.partitionBy("batch_ctrl_key", "partition").orderBy(
        "job_start_time", "job_id", "from_offset", "till_offset"
    )
    # the highest offset so far: a run may re-land a small range inside an earlier one
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    paired = runs.withColumn("previous_till_offset", F.max("till_offset").over(earlier))
    expected = F.col("previous_till_offset") + 1
    status = F.when(F.col("from_offset") < expected, F.lit("overlap")).when(
        F.col("from_offset") > expected, F.lit("gap")
    )
    return paired.where(status.isNotNull()).select(
        "batch_ctrl_key",
        "partition",
        "job_id",
        "job_start_time",
        "previous_till_offset",
        "from_offset",
        status.alias("status"),
        F.abs(F.col("from_offset") - expected).alias("offsets"),
    )
