"""Jobs that change a document collection kept in buckets by ``_id``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import documents as docs_ops
from tidewater.schemas import DOCUMENT_COLUMNS
from tidewater.sinks.bucketed import BucketedTable
from tidewater.sinks.logs import AppendLog

#: Rows of update records that were skipped, with the reason.
REJECT_DDL = "upd_seq BIGINT, doc STRING, received_at TIMESTAMP, reason STRING, run_id STRING"


def _report_rejects(
    spark: SparkSession, parsed: DataFrame, need_id: bool, rejects_path: str | None, run_id: str
) -> None:
    if rejects_path:
        rejected = docs_ops.rejected_updates(parsed, need_id).withColumn("run_id", F.lit(run_id))
        AppendLog(spark, rejects_path, REJECT_DDL).append(rejected)


def insert_from_updates(
    spark: SparkSession,
    collection: BucketedTable,
    updates: DataFrame,
    rejects_path: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Insert every update record without ``_id`` as a new document.

    New documents get fresh ids (see ``insert_documents``); the job fails if
    an id already exists rather than overwrite a document.  The new rows are
    added beside the stored ones; malformed records are reported to
    ``rejects_path``, not raised.  Returns the collection afterwards.
    """
    run_id = run_id or uuid.uuid4().hex
    parsed = docs_ops.parse_updates(updates)
    current = collection.read()
    new_docs = docs_ops.insert_documents(current, parsed, run_id)
    if not new_docs.join(current.select("_id"), "_id", "left_semi").isEmpty():
        raise RuntimeError("a generated document id is already in use; rerun with another run id")
    _report_rejects(spark, parsed.where(~F.col("ok") | (~F.array_contains("keys", "_id") & (F.size("mistyped") > 0))), False, rejects_path, run_id)
    collection.add(new_docs)
    return collection.read().select(*DOCUMENT_COLUMNS)


def upsert_collection(
    spark: SparkSession,
    collection: BucketedTable,
    updates: DataFrame,
    mode: str,
    rejects_path: str | None = None,
) -> DataFrame:
    """Apply update records by ``_id``, rewriting only the buckets they fall into.

    ``mode="replace"`` replaces whole documents (omitted fields vanish);
    ``mode="merge"`` overwrites only the supplied fields.  The old version
    stays current until the new one is written, so a failed write loses
    nothing.  Records that are not JSON objects or lack ``_id`` are skipped
    and reported, and so are fields of a wrong type.  Returns the collection afterwards.
    """
    parsed = docs_ops.parse_updates(updates)
    edits = {"replace": docs_ops.replace_documents, "merge": docs_ops.merge_documents}
    if mode not in edits:
        raise ValueError(f"mode must be replace or merge, not {mode!r}")
    _report_rejects(spark, parsed, True, rejects_path, uuid.uuid4().hex)
    named = parsed.where("ok AND u._id IS NOT NULL").select("u._id")
    collection.change(named, lambda current: edits[mode](current, parsed))
    return collection.read().select(*DOCUMENT_COLUMNS)
