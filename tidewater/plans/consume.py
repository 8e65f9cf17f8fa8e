"""Write-side jobs of downstream consumers: acknowledgements and workflow runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.maps import name_value_pairs
from tidewater.functions.text import job_id_text
from tidewater.operators import consumers
from tidewater.operators.offsets import merge_cursor_maps
from tidewater.plans.consumers import consumer_read
from tidewater.session import ensure_checkpoint_dir
from tidewater.sinks.control_store import ControlStore
from tidewater.sinks.logs import AppendLog


def next_ack_id(acks: DataFrame) -> int:
    """One above the largest acknowledgement id logged so far."""
    top = acks.agg(F.max("ack_id").alias("m")).first()["m"]
    return 1 if top is None else int(top) + 1


def acknowledge(
    spark: SparkSession,
    control: DataFrame,
    ack_log: AppendLog,
    raw: DataFrame,
    control_id: str,
    consumer: str,
    now: dt.datetime,
    read: DataFrame | None = None,
) -> DataFrame:
    """Acknowledge what ``consumer`` has read: one ack per partition read.

    ``read`` is the rows that the consumer processed.  Pass them whenever an
    ingest may have committed since they were read; without them the read is
    repeated here and covers what has landed by now.  Each
    acknowledgement carries the highest offset read in its partition and a
    new ``ack_id``.  The acks are appended to the log; reading alone never
    moves a cursor.  Returns the new acknowledgements.
    """
    acks = ack_log.read()
    if read is None:
        read = consumer_read(control, acks, raw, control_id, consumer)
    new = consumers.acknowledgements(read, control_id, consumer, now, next_ack_id(acks))
    ack_log.append(new)
    return ack_log.read().where(
        (F.col("control_id") == F.lit(control_id))
        & (F.col("consumer") == F.lit(consumer))
        & (F.col("acked_at") == F.lit(now).cast("timestamp"))
    )


def workflow_run(
    spark: SparkSession,
    control: DataFrame,
    ack_log: AppendLog,
    audit_log: AppendLog,
    raw: DataFrame,
    control_id: str,
    consumer: str,
    workflow: str,
    now: dt.datetime,
) -> DataFrame:
    """A downstream workflow run: read new rows, acknowledge them, audit the run.

    The read is checkpointed once (to the shared checkpoint folder) so the
    acknowledgements and the statistics come from the same rows.  Returns the run's audit entry.
    """
    acks = ack_log.read()
    ensure_checkpoint_dir(spark)
    read = consumer_read(control, acks, raw, control_id, consumer).checkpoint(eager=True)
    stats = read.groupBy(F.col("topic").alias("_topic")).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_distinct("partition").alias("partitions_read"),
    )
    new = consumers.acknowledgements(read, control_id, consumer, now, next_ack_id(acks))
    ack_log.append(new)
    doc = control.where(F.col("_id") == F.lit(control_id)).select("topic_name", "product_grp")
    stamp = F.lit(now).cast("timestamp")
    entry = doc.join(stats, doc["topic_name"] == stats["_topic"], "left").select(
        job_id_text(stamp).alias("job_id"),
        stamp.alias("job_start_time"),
        name_value_pairs(
            [
                ("workflow", F.lit(workflow)),
                ("topic_name", F.col("topic_name")),
                ("product_grp", F.col("product_grp")),
            ]
        ).alias("attributes"),
        F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce("partitions_read", F.lit(0)).cast("bigint").alias("partitions_read"),
    )
    audit_log.append(entry)
    return audit_log.read().where(F.col("job_start_time") == stamp)



def acknowledge_default(
    spark: SparkSession,
    controls: ControlStore,
    raw: DataFrame,
    control_id: str,
    now: dt.datetime,
) -> DataFrame:
    """Acknowledge what the default consumer has read.

    The default consumer's cursor is the control document's
    ``last_processed_offset``.  The highest offset read per partition is
    merged into it (a cursor never moves back) and
    ``processed_update_timestamp`` is set; no other field changes.  Returns
    the control document afterwards.
    """
    read = consumer_read(controls.read(), None, raw, control_id, None)
    ranges = read.groupBy("partition").agg(
        F.max(F.col("offset").try_cast("bigint")).alias("till_offset")
    ).collect()
    if not ranges:
        return controls.row(control_id)
    new = {str(r["partition"]): r["till_offset"] for r in ranges}
    current = controls.row(control_id)
    update = current.select(
        "_id",
        merge_cursor_maps(
            F.col("last_processed_offset"),
            F.create_map(*[x for k, v in sorted(new.items()) for x in (F.lit(k), F.lit(v).cast("bigint"))]),
        ).alias("last_processed_offset"),
        F.lit(now).cast("timestamp").alias("processed_update_timestamp"),
    )
    controls.merge(update)
    return controls.row(control_id)
