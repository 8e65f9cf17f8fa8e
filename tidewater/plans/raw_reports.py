"""Jobs that report on the raw table and the audit log of a dataset folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import audit, offsets, raw
from tidewater.sources.tables import read_table

UTC = dt.timezone.utc


def raw_duplicate_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages landed in the raw table more than once."""
    return raw.duplicate_landings(read_table(spark, tables_dir, "raw_landing"))


def raw_topic_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw table against topic log, per topic partition of the raw table."""
    return raw.topic_reconciliation(
        read_table(spark, tables_dir, "raw_landing"), read_table(spark, tables_dir, "topic_messages")
    )


def audit_raw_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported against still-present raw messages for every recorded run."""
    return audit.raw_reconciliation(
        read_table(spark, tables_dir, "audit_runs"), read_table(spark, tables_dir, "raw_landing")
    )


def raw_landing_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate landing-delay quantiles per topic."""
    return raw.latency_quantiles(read_table(spark, tables_dir, "raw_landing"))


def audit_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily run history per control."""
    return audit.daily_summary(read_table(spark, tables_dir, "audit_runs"))


def offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric offset range and row count per topic partition of the raw table."""
    return offsets.offset_ranges(read_table(spark, tables_dir, "raw_landing"))


def offset_maps(
    spark: SparkSession,
    tables_dir: str,
    product_group: str = "ETL",
    now: dt.datetime = dt.datetime(2026, 11, 1, tzinfo=UTC),
) -> DataFrame:
    """Commit record per topic of the raw table taken as one batch."""
    ranges = offsets.offset_ranges(read_table(spark, tables_dir, "raw_landing"))
    return offsets.offset_maps(ranges, product_group, now)


def audit_range_continuity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping or missing offset ranges between successive audited runs."""
    return audit.range_continuity(read_table(spark, tables_dir, "audit_runs"))


def retention_preview(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = dt.date(2026, 11, 1),
    days: int | None = 15,
) -> DataFrame:
    """Rows per topic and processing date that a purge would delete."""
    return raw.retention_preview(read_table(spark, tables_dir, "raw_landing"), as_of, days)
