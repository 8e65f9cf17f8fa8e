"""Jobs that change or summarise control documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import audit as audit_ops
from tidewater.operators import control as ctl
from tidewater.operators.offsets import offset_ranges
from tidewater.plans.ingest import collect_ranges, commit_run, read_batch
from tidewater.schemas import AUDIT_DDL, CONTROL_COLUMNS, CONTROL_DDL, MESSAGE_KEY
from tidewater.session import run_folder
from tidewater.sinks.control_store import ControlStore
from tidewater.sinks.logs import AppendLog
from tidewater.sources.tables import log_source, read_table
from tidewater.sources.topics import TopicSource, read_log

UTC = dt.timezone.utc


def commit_batch(
    spark: SparkSession,
    source: TopicSource,
    controls: ControlStore,
    control_id: str,
    now: dt.datetime,
) -> DataFrame:
    """Commit the ranges of a control's pending batch; return the control after.

    The batch is every message after the cursor.  ``till_offset`` never
    moves back and keeps partitions absent from the batch; only the offset
    maps and ``kafka_update_timestamp`` change.  An empty batch is an error.
    """
    control = controls.row(control_id).first()
    if control is None:
        raise ctl.ControlLookupError(f"no control document {control_id!r}")
    batch = read_batch(spark, source, control.asDict(recursive=True), MESSAGE_KEY)
    commit_run(controls, control_id, collect_ranges(spark, batch), now)
    return controls.row(control_id)


def seed_group(
    spark: SparkSession,
    source: TopicSource,
    controls: ControlStore,
    group: str,
    table_name: str,
    table_path: str,
    retention: int = 30,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Create or reset the controls of ``group`` for every topic in the log.

    Each topic's document is replaced whole, so every partition present is
    read from the first kept message.  Other documents are untouched and the
    previous control table stays readable if the write fails.
    """
    now = now or dt.datetime.now(UTC)
    partitions = read_log(spark, source).select("topic", "partition").distinct()
    seeded = ctl.seed_controls(
        partitions, controls.read(), group, table_name, table_path, retention, now
    )
    controls.replace(seeded)
    return controls.read().select(*CONTROL_COLUMNS)


def batch_audit(
    spark: SparkSession,
    tables_dir: str,
    control_id: str = "orders_eu_ETL",
    now: dt.datetime = dt.datetime(2026, 11, 1, tzinfo=UTC),
    workflow: str = "raw_ingest_etl",
    audit_path: str | None = None,
) -> DataFrame:
    """Audit record of the run that would land a control's pending batch.

    The record is appended to the audit log at ``audit_path`` (default: a
    new folder below the shared checkpoint folder) and returned.  An empty
    batch records nothing.
    """
    control = read_table(spark, tables_dir, "offset_control").where(
        F.col("_id") == F.lit(control_id)
    )
    doc = control.first()
    if doc is None:
        raise ctl.ControlLookupError(f"no control document {control_id!r}")
    batch = read_batch(spark, log_source(tables_dir), doc.asDict(recursive=True), MESSAGE_KEY)
    record = audit_ops.batch_audit_record(control, offset_ranges(batch, F.col("offset")), now, workflow)
    log = AppendLog(spark, audit_path or run_folder(spark, "audit"), AUDIT_DDL)
    log.append(record)
    written = log.read().where(
        (F.col("batch_ctrl_key") == F.lit(control_id))
        & (F.col("job_start_time") == F.lit(now).cast("timestamp"))
    )
    return written


def control_recovery(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Rebuild lost control documents from the audit records and store them.

    They go to a new control store at ``store_path`` (default: a new folder
    below the shared one).  Settings that audit records lack are null.
    """
    rebuilt = ctl.controls_from_audit(read_table(spark, tables_dir, "audit_runs"))
    store = ControlStore(spark, store_path or run_folder(spark, "recovered_controls"))
    store.save(spark.createDataFrame([], CONTROL_DDL).unionByName(rebuilt, allowMissingColumns=True))
    return store.read().select(*rebuilt.columns)
