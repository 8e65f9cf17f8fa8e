"""Physical plans: filters reach the scans, no Python or all-pairs operators."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from support import dataset
from tidewater.operators.offsets import above_cursor
from tidewater.schemas import MESSAGE_KEY, RAW_DDL
from tidewater.sinks import RawTable
from tidewater.sources.tables import log_source
from tidewater.sources.topics import topic_scan_from_offsets
from tidewater.plans import consumers, cursors, documents, raw_reports, topic_reports, viewer

UTC = dt.timezone.utc

READ_JOBS = {
    "late_message_report": topic_reports.late_message_report,
    "offset_gap_report": topic_reports.offset_gap_report,
    "topic_daily_volume": topic_reports.topic_daily_volume,
    "hot_key_report": topic_reports.hot_key_report,
    "distinct_keys_approx": topic_reports.distinct_keys_approx,
    "compacted_address_view": topic_reports.compacted_address_view,
    "key_variant_report": topic_reports.key_variant_report,
    "ingest_backfill_runs": topic_reports.ingest_backfill_runs,
    "audit_daily_summary": raw_reports.audit_daily_summary,
    "audit_raw_reconciliation": raw_reports.audit_raw_reconciliation,
    "raw_topic_reconciliation": raw_reports.raw_topic_reconciliation,
    "raw_landing_latency_quantiles": raw_reports.raw_landing_latency_quantiles,
    "consumer_lag": cursors.consumer_lag,
    "resume_offsets": cursors.resume_offsets,
    "raw_consume_incremental": consumers.raw_consume_incremental,
    "downstream_consumer_lag": consumers.downstream_consumer_lag,
    "consumer_catchup_estimate": consumers.consumer_catchup_estimate,
    "ack_cursor_resets": consumers.ack_cursor_resets,
    "audit_range_continuity": raw_reports.audit_range_continuity,
    "partition_skew_report": topic_reports.partition_skew_report,
    "latest_messages": viewer.latest_messages,
    "envelope_decode": viewer.envelope_decode,
    "document_tag_counts": documents.document_tag_counts,
    "rows_to_json": documents.rows_to_json,
}

FORBIDDEN = (
    "BatchEvalPython",
    "ArrowEvalPython",
    "PythonUDF",
    "BroadcastNestedLoopJoin",
    "CartesianProduct",
)


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(READ_JOBS))
def test_no_python_or_all_pairs_operators(spark, name):
    plan = physical(READ_JOBS[name](spark, dataset("sf0.01")))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_offset_ranges_reach_the_parquet_scan(spark):
    df = topic_scan_from_offsets(spark, log_source(dataset("sf0.01")), "orders_eu", {0: 100, 3: 7})
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = physical(df)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters: ")[1].split(", ReadSchema")[0]
    assert "EqualTo(topic,orders_eu)" in pushed
    assert "GreaterThanOrEqual(offset,100)" in pushed and "GreaterThanOrEqual(offset,7)" in pushed
    assert "SortAggregate" not in plan


def test_raw_table_reads_prune_topic_directories(spark, scratch):
    raw = RawTable(spark, f"{scratch}/raw", f"raw_{uuid.uuid4().hex[:8]}.landing")
    stamp = dt.datetime(2026, 10, 1, tzinfo=UTC)
    raw.append(
        spark.createDataFrame(
            [("k", "v", t, 0, str(o), "x", stamp) for t in ("a", "b") for o in range(3)], RAW_DDL
        )
    )
    df = raw.stored().where(F.col("topic") == "a").where(above_cursor({0: 1}, F.col("offset_num")))
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = physical(df)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PartitionFilters: [isnotnull(topic" in plan and "(topic" in plan
    assert "offset_num" in plan.split("PushedFilters:")[1].split("]")[0]
    assert sorted(r["offset"] for r in df.collect()) == ["2"]


def test_ordered_scans_shuffle_the_log_once(spark):
    # adaptive execution applies exchange reuse at run time; the static plan shows it up front
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical(topic_reports.late_message_report(spark, dataset("sf0.01")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan parquet") == 1
    assert "ReusedExchange" in plan


def test_registered_raw_table_prunes_in_the_catalog(spark, scratch):
    raw = RawTable(spark, f"{scratch}/raw", f"raw_{uuid.uuid4().hex[:8]}.landing")
    stamp = dt.datetime(2026, 10, 1, tzinfo=UTC)
    raw.append(
        spark.createDataFrame(
            [("k", "v", t, 0, str(o), "x", stamp + dt.timedelta(days=o)) for t in ("a", "b") for o in range(3)],
            RAW_DDL,
        )
    )
    raw.register()
    df = raw.stored().where((F.col("topic") == "a") & (F.col("processed_date") > dt.date(2026, 10, 1)))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "PartitionFilters: [" in plan and "processed_date" in plan.split("PartitionFilters: [")[1]
    assert sorted(r["offset"] for r in df.collect()) == ["1", "2"]


def test_positions_alone_are_read_for_offset_ranges(spark):
    df = topic_scan_from_offsets(spark, log_source(dataset("sf0.01")), "orders_eu", {0: 100}, columns=MESSAGE_KEY)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in plan


def test_latest_messages_read_only_the_payloads_they_return(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = physical(viewer.latest_messages(spark, dataset("sf0.01")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "Window" not in plan
    assert "In(offset, [" in plan.split("PushedFilters: ")[1].split(", ReadSchema")[0]
