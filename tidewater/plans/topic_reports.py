"""Jobs that report on a topic log (``topic_messages`` of a dataset folder)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import payload_fields, reports, sequence
from tidewater.schemas import MESSAGE_KEY
from tidewater.session import ensure_checkpoint_dir, run_folder
from tidewater.sources.tables import read_table

UTC = dt.timezone.utc


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def late_message_report(
    spark: SparkSession, tables_dir: str, threshold: dt.timedelta = dt.timedelta(hours=1)
) -> DataFrame:
    """Messages more than ``threshold`` older than an earlier offset of their partition."""
    return sequence.late_messages(_log(spark, tables_dir), threshold)


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes in the offset sequence of every topic partition."""
    return sequence.offset_gaps(_log(spark, tables_dir))


def topic_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily messages, distinct keys, payload bytes and tombstones per topic."""
    return reports.daily_volume(_log(spark, tables_dir))


def hot_key_report(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """The busiest keys of each topic and their share of its traffic."""
    return reports.hot_keys(_log(spark, tables_dir), top)


def distinct_keys_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct keys per topic and day."""
    return reports.distinct_keys_per_day(_log(spark, tables_dir))


def compacted_address_view(
    spark: SparkSession, tables_dir: str, topic: str = "cust.address.v1"
) -> DataFrame:
    """Current value per key of a compacted topic."""
    log = _log(spark, tables_dir).where(F.col("topic") == F.lit(topic))
    return reports.compacted_view(log)


def key_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that split one entity by case or surrounding white space."""
    return reports.key_variants(_log(spark, tables_dir))


def payload_json_quarantine(
    spark: SparkSession, tables_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Classify every message's payload and quarantine the invalid ones.

    Invalid messages are written with their original bytes to
    ``quarantine_path`` (default: a new folder below the shared checkpoint
    folder), appended so earlier quarantines stay.  The classification is
    checkpointed once, keeping payload bytes only for invalid rows, so the
    quarantine write and the returned report share one scan and one parse.
    """
    target = quarantine_path or run_folder(spark, "quarantine")
    classified = reports.classify_payloads(_log(spark, tables_dir))
    ensure_checkpoint_dir(spark)
    classified = classified.checkpoint(eager=True)
    (
        classified.where(F.col("status") == F.lit("invalid"))
        .select(*MESSAGE_KEY, "key", "value", "timestamp", "reason")
        .write.mode("append")
        .partitionBy("topic")
        .parquet(target)
    )
    return classified.select("topic", "partition", "offset", "status", "reason", "value_bytes")


def ingest_backfill_runs(
    spark: SparkSession,
    tables_dir: str,
    topic: str = "device.telemetry",
    first_run: dt.datetime = dt.datetime(2026, 9, 2, tzinfo=UTC),
    runs: int = 61,
    interval: dt.timedelta = dt.timedelta(days=1),
) -> DataFrame:
    """What daily ingest runs from an empty cursor land per run and partition.

    The schedule is derived from the log itself (see
    ``sequence.backfill_schedule``): one pass, no per-run jobs.
    """
    log = _log(spark, tables_dir).where(F.col("topic") == F.lit(topic))
    return sequence.backfill_schedule(log, first_run, runs, interval)


def partition_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How evenly each topic's messages spread over its partitions."""
    return reports.partition_skew(_log(spark, tables_dir))


def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of each topic's payloads, to notice when a producer changes its format."""
    return payload_fields.payload_schema(_log(spark, tables_dir))
