"""Command line for scheduled runs.

Run it as ``python -m tidewater.cli ...`` or ``spark-submit tidewater/cli.py ...``.

Subcommands:

``ingest``   one ingest run for every control of a product group
``purge``    apply retention to a raw table
``report``   run a read-side report over a folder of Parquet tables and
             write its result as Parquet

Every subcommand uses the active Spark configuration (master, shared
checkpoint folder, catalog) and prints a one-line summary.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from tidewater.plans import consumers, cursors, documents, entities, ingest, raw_reports, topic_reports
from tidewater.schemas import AUDIT_DDL
from tidewater.session import build_session
from tidewater.sinks import AppendLog, ControlStore, RawTable, Storage
from tidewater.sources.topics import TopicSource

#: Read-side reports the ``report`` subcommand can run, by name.
REPORTS = {
    "topic_daily_volume": topic_reports.topic_daily_volume,
    "hot_key_report": topic_reports.hot_key_report,
    "partition_skew_report": topic_reports.partition_skew_report,
    "distinct_keys_approx": topic_reports.distinct_keys_approx,
    "late_message_report": topic_reports.late_message_report,
    "offset_gap_report": topic_reports.offset_gap_report,
    "key_variant_report": topic_reports.key_variant_report,
    "compacted_address_view": topic_reports.compacted_address_view,
    "consumer_lag": cursors.consumer_lag,
    "expired_cursor_detection": cursors.expired_cursor_detection,
    "control_validation": cursors.control_validation,
    "raw_duplicate_landings": raw_reports.raw_duplicate_landings,
    "raw_topic_reconciliation": raw_reports.raw_topic_reconciliation,
    "audit_raw_reconciliation": raw_reports.audit_raw_reconciliation,
    "audit_range_continuity": raw_reports.audit_range_continuity,
    "audit_daily_summary": raw_reports.audit_daily_summary,
    "raw_landing_latency_quantiles": raw_reports.raw_landing_latency_quantiles,
    "downstream_consumer_lag": consumers.downstream_consumer_lag,
    "ack_cursor_resets": consumers.ack_cursor_resets,
    "consumer_catchup_estimate": consumers.consumer_catchup_estimate,
    "document_tag_counts": documents.document_tag_counts,
    "order_payment_reconciliation": entities.order_payment_reconciliation,
    "order_delivery_addresses": entities.order_delivery_addresses,
    "device_outages": entities.device_outages,
    "stock_cover": entities.stock_cover,
}


def _now(text: str | None) -> dt.datetime:
    if not text:
        return dt.datetime.now(dt.timezone.utc)
    moment = dt.datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)


def _source(args: argparse.Namespace) -> TopicSource:
    if args.brokers:
        return TopicSource(brokers=args.brokers)
    return TopicSource(log_path=args.log_path)


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="tidewater", description="Scheduled tidewater jobs.")
    sub = top.add_subparsers(dest="command", required=True)

    run = sub.add_parser("ingest", help="ingest every control of a product group")
    where = run.add_mutually_exclusive_group(required=True)
    where.add_argument("--brokers", help="bootstrap servers of the broker cluster")
    where.add_argument("--log-path", help="Parquet export of the topic log")
    run.add_argument("--controls", required=True, help="control table location")
    run.add_argument("--audit", required=True, help="audit log location")
    run.add_argument("--group", required=True, help="product group")
    run.add_argument("--storage-root", help="prefix for the raw table paths of the controls")
    run.add_argument("--now", help="run clock, ISO-8601 (default: now, UTC)")

    purge = sub.add_parser("purge", help="apply retention to a raw table")
    purge.add_argument("--path", required=True)
    purge.add_argument("--name", required=True, help="catalog name database.table")
    purge.add_argument("--days", type=int, default=15)
    purge.add_argument("--as-of", help="date, ISO-8601 (default: today, UTC)")

    report = sub.add_parser("report", help="run a read-side report")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--tables", required=True, help="folder of <table>.parquet inputs")
    report.add_argument("--out", required=True, help="Parquet folder for the result")
    return top


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session(app_name=f"tidewater-{args.command}")
    if args.command == "ingest":
        outcome = ingest.ingest_group(
            spark,
            _source(args),
            ControlStore(spark, args.controls),
            args.group,
            _now(args.now),
            AppendLog(spark, args.audit, AUDIT_DDL),
            storage=Storage(root=args.storage_root),
        )
        summary = [row.asDict() for row in outcome.collect()]
    elif args.command == "purge":
        as_of = dt.date.fromisoformat(args.as_of) if args.as_of else dt.datetime.now(dt.timezone.utc).date()
        removed = RawTable(spark, args.path, args.name).purge(as_of, args.days)
        summary = {"partitions_removed": removed}
    else:
        REPORTS[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.out)
        summary = {"report": args.name, "out": args.out}
    print(json.dumps(summary, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
