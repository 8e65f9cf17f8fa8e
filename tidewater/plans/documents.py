"""Jobs over a document collection (``doc_collection`` of a dataset folder)."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import documents as docs_ops
from tidewater.operators import envelope
from tidewater.sources.documents import document_scan as scan_collection
from tidewater.sources.relational import parquet_scan as scan_parquet
from tidewater.sources.tables import read_table, table_path


def _collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_collection(spark, table_path(tables_dir, "doc_collection"))


def document_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole collection, nested fields and lists unchanged."""
    return _collection(spark, tables_dir)


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection's Parquet files read with the schema stored in them."""
    return scan_parquet(spark, table_path(tables_dir, "doc_collection"))


def document_match(
    spark: SparkSession, tables_dir: str, field: str | None = "lang", value: Any = "de"
) -> DataFrame:
    """Documents whose ``field`` equals ``value``; no field keeps all."""
    return docs_ops.match_documents(_collection(spark, tables_dir), field, value)


def document_project(
    spark: SparkSession, tables_dir: str, exclude: tuple[str, ...] = ("_id",)
) -> DataFrame:
    """Every document without the named fields."""
    return docs_ops.project_documents(_collection(spark, tables_dir), exclude)


def rows_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as one JSON object text."""
    return envelope.rows_to_json(_collection(spark, tables_dir))


def first_document(
    spark: SparkSession, tables_dir: str, field: str | None = None, value: Any = None
) -> DataFrame:
    """The document with the smallest ``_id``, optionally after a filter."""
    return docs_ops.first_document(_collection(spark, tables_dir), field, value)


def document_count(
    spark: SparkSession, tables_dir: str, field: str = "lang", value: Any = "fr"
) -> DataFrame:
    """Total documents and those matching ``field = value``."""
    return docs_ops.count_documents(_collection(spark, tables_dir), field, value)


def document_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and occurrences per normalised tag."""
    return docs_ops.tag_counts(_collection(spark, tables_dir))


def document_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested schema covering every field and list seen, per source and merged.

    Update records are parsed as semi-structured values and the stored
    documents are converted to them; ``schema_of_variant_agg`` merges the
    per-row schemas inside the aggregation (partial aggregation, no rows
    collected).  Rows whose text is not JSON are counted as ``malformed``.
    """
    updates = read_table(spark, tables_dir, "doc_updates").distinct()
    from_updates = updates.select(
        F.lit("doc_updates").alias("source"), F.try_parse_json("doc").alias("v")
    )
    stored = _collection(spark, tables_dir)
    from_documents = stored.select(
        F.lit("doc_collection").alias("source"),
        F.to_variant_object(F.struct(*[F.col(c) for c in stored.columns])).alias("v"),
    )
    values = from_updates.unionByName(from_documents)

    def summary(frame: DataFrame, label: Any) -> DataFrame:
        return frame.agg(
            F.count(F.lit(1)).alias("documents"),
            F.count_if(F.col("v").isNull()).alias("malformed"),
            F.schema_of_variant_agg("v").alias("schema"),
        ).select(F.lit(label).alias("source"), "documents", "malformed", "schema")

    per_source = values.groupBy("source").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("v").isNull()).alias("malformed"),
        F.schema_of_variant_agg("v").alias("schema"),
    )
    return per_source.unionByName(summary(values, "combined"))
