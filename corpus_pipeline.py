"""Turn the documents of a dataset folder into packed training sequences.

Each stage reads what the one before it wrote.  All stages but the last keep
the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import exact_dedup, language_id, near_dedup, packing, secrets
from tidewater.llm.staging import stage
from tidewater.operators.sizing import small_side
from tidewater.sources.tables import read_table


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps.

    ``judge`` gets the documents with an id of their own for every row, and
    returns that as ``doc_id`` beside ``kept``.  ``doc_id`` serves as this id
    unless one is missing or repeated; then the rows are numbered in a copy.
    """
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 OR doc_id IS NULL")
    if repeated.isEmpty():
        rows = docs.withColumn("_row", F.col("doc_id"))
    else:
        rows = stage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    dropped = stage(judge(rows).where("NOT kept").select(F.col("doc_id").alias("_row")), "dropped")
    return rows.join(small_side(dropped), "_row", "left_anti").select(*docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts in no known language and name the language where it is missing."""
    model = language_id.train(docs)
    found = docs.withColumn("_found", model.predict(F.col("text"))).where("_found.accepted")
    return found.withColumn("lang", F.coalesce("lang", "_found.language")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with equal texts."""
    return _kept(docs, lambda rows: exact_dedup.exact_duplicates(rows, id_col="_row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return _kept(docs, lambda rows: near_dedup.near_duplicates(rows, words=5, percent=80, id_col="_row"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.cut_documents(docs, tokenizer, end_id=2))


STAGES = [
    ("language", identify_language),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result is the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name)
    return docs
