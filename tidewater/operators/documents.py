"""Document collection queries and upserts.

A collection is a DataFrame keyed by ``_id`` with nested fields.  Updates
arrive as JSON text; they are parsed with built-in JSON functions and
applied with joins and aggregations keyed by ``_id``, so several updates of
one document are folded with partial aggregation rather than collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.payload import json_object_text
from tidewater.functions.text import normal_form
from tidewater.schemas import DOCUMENT_COLUMNS, DOCUMENT_UPDATABLE, DOCUMENT_UPDATE_DDL


def match_documents(docs: DataFrame, field: str | None = None, value: Any = None) -> DataFrame:
    """Documents whose ``field`` equals ``value`` exactly; no field keeps all.

    Equality is exact (case and white space included); a null field never
    matches.  The filter is a plain predicate, so it reaches the scan.
    """
    if not field:
        return docs
    return docs.where(F.col(field) == F.lit(value))


def project_documents(docs: DataFrame, exclude: Sequence[str] = ("_id",)) -> DataFrame:
    """Every document with the named fields left out."""
    return docs.drop(*exclude)


def first_document(
    docs: DataFrame, field: str | None = None, value: Any = None, order_by: str = "_id"
) -> DataFrame:
    """The document with the smallest ``order_by`` after an optional filter."""
    return match_documents(docs, field, value).orderBy(F.col(order_by).asc()).limit(1)


def count_documents(docs: DataFrame, field: str = "lang", value: Any = "fr") -> DataFrame:
    """One row: all documents and those whose ``field`` equals ``value``, in one pass."""
    return docs.agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.coalesce(F.col(field) == F.lit(value), F.lit(False))).alias("matching"),
    )


def tag_counts(docs: DataFrame) -> DataFrame:
    """Documents and list entries per tag, tags compared stripped and lower-cased.

    Null and empty tags are ignored; a document repeating a tag counts once
    in ``documents`` and every time in ``occurrences``.
    """
    tags = (
        docs.select("_id", F.explode("tags").alias("tag"))
        .select("_id", normal_form("tag").alias("tag"))
        .where(F.col("tag").isNotNull() & (F.col("tag") != ""))
    )
    per_doc = tags.groupBy("tag", "_id").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("tag").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("n").cast("bigint").alias("occurrences")
    )


def parse_updates(updates: DataFrame) -> DataFrame:
    """Parse update records once: validity, field presence and typed fields.

    Adds ``ok`` (the text is one JSON object), ``u`` (the typed fields of the
    collection), ``mistyped`` (fields whose value has another type) and
    ``keys`` (the names of all other top-level fields).  Rows that
    share an ``upd_seq`` are copies and are kept once.
    """
    parsed = updates.distinct().withColumn(
        "ok", F.coalesce(json_object_text(F.col("doc")), F.lit(False))
    )
    parsed = parsed.withColumn("u", F.when(F.col("ok"), F.from_json("doc", DOCUMENT_UPDATE_DDL)))
    mistyped = F.array_compact(
        F.array(
            *(
                F.when(F.col(f"u.{name}").isNull() & F.get_json_object("doc", f"$.{name}").isNotNull(), F.lit(name))
                for name in DOCUMENT_UPDATABLE
            )
        )
    )
    return parsed.withColumn("mistyped", F.when(F.col("ok"), mistyped)).withColumn(
        "keys", F.when(F.col("ok"), F.array_except(F.json_object_keys("doc"), "mistyped"))
    )


def _has(field: str) -> Column:
    return F.coalesce(F.array_contains(F.col("keys"), field), F.lit(False))


def rejected_updates(parsed: DataFrame, need_id: bool = True) -> DataFrame:
    """Update rows that are skipped, or have a skipped field, with the reason."""
    reason = F.when(~F.col("ok"), F.lit("not_a_json_object"))
    if need_id:
        reason = reason.when(~_has("_id") | F.col("u._id").isNull(), F.lit("no_id"))
    reason = reason.when(F.size("mistyped") > 0, F.concat(F.lit("mistyped:"), F.array_join("mistyped", ",")))
    return parsed.select("upd_seq", "doc", "received_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def _as_document(fields: Column) -> list[Column]:
    """Collection columns built from a parsed update; the rest are null."""
    out = [fields["_id"].alias("_id")]
    out += [fields[name].alias(name) for name in DOCUMENT_UPDATABLE]
    out += [
        F.lit(None).cast("timestamp").alias("created_at"),
        F.lit(None).cast("string").alias("lang"),
        F.lit(None).cast("struct<name:string,handle:string>").alias("author"),
    ]
    return out


def insert_documents(docs: DataFrame, parsed: DataFrame, run_id: str) -> DataFrame:
    """New documents from updates that carry no ``_id``.

    Each gets a fresh ``_id`` of 24 lower-case hex digits derived from the
    run id and its ``upd_seq``: deterministic, so a retried task writes the
    same ids, and distinct per update, so equal content inserted twice gives
    two documents.  Ids already in ``docs`` are rejected with an error.
    """
    new = parsed.where(F.col("ok") & ~_has("_id")).select(
        F.substring(F.sha2(F.concat_ws(":", F.lit(run_id), F.col("upd_seq").cast("string")), 256), 1, 24).alias("new_id"),
        "u",
    )
    rows = new.select(*_as_document(F.col("u").withField("_id", F.col("new_id"))))
    return rows.select(*DOCUMENT_COLUMNS)


def replace_documents(docs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Replace whole documents by ``_id`` or insert them.

    Per ``_id`` only the update with the largest ``upd_seq`` applies; the
    document becomes exactly that update, so omitted fields (and the fields
    updates cannot set) become null.  Documents without an update stay.
    """
    latest = (
        parsed.where(F.col("ok") & _has("_id") & F.col("u._id").isNotNull())
        .groupBy(F.col("u._id").alias("_id"))
        .agg(F.max(F.struct("upd_seq", "u")).alias("latest"))
    )
    replaced = latest.select(*_as_document(F.col("latest.u")))
    kept = docs.join(latest.select("_id"), "_id", "left_anti")
    return kept.select(*DOCUMENT_COLUMNS).unionByName(replaced.select(*DOCUMENT_COLUMNS))


def merge_documents(docs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Overwrite only the fields the updates supply, or insert new documents.

    Updates of one ``_id`` apply in rising ``upd_seq``: for each field the
    latest update that names it (even as an explicit null) wins; fields no
    update names keep their stored value.  A presence flag rather than
    ``coalesce`` decides, so an explicit null clears a field.  Applying the
    same updates twice equals applying them once.
    """
    applicable = parsed.where(F.col("ok") & _has("_id") & F.col("u._id").isNotNull())
    latest_per_field = [
        F.max(F.when(_has(name), F.struct(F.col("upd_seq"), F.col(f"u.{name}").alias("v")))).alias(
            f"set_{name}"
        )
        for name in DOCUMENT_UPDATABLE
    ]
    changes = applicable.groupBy(F.col("u._id").alias("_id")).agg(*latest_per_field)
    stored = docs.withColumn("_stored", F.lit(True))
    joined = stored.join(changes, "_id", "full_outer")
    merged = [F.col("_id")]
    for name in DOCUMENT_UPDATABLE:
        flag = F.col(f"set_{name}")
        merged.append(F.when(flag.isNotNull(), flag["v"]).otherwise(F.col(name)).alias(name))
    merged += [F.col("created_at"), F.col("lang"), F.col("author")]
    return joined.select(*merged).select(*DOCUMENT_COLUMNS)
