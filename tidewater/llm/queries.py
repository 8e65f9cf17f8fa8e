"""Jobs over the text tables of a dataset folder (``<folder>/<table>.parquet``).

Each job applies one operator of this package to a whole table and reports
digests of what the operator returned, so that results can be compared
without moving texts.  ``tokenizers`` is the folder of tokenizer files; it
defaults to the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    bpe_tree,
    exact_dedup,
    language_id,
    lexical_search,
    near_dedup,
    packing,
    secrets,
    token_files,
    unigram_counts,
    url_filter,
)
from tidewater.llm.url_examples import labelled_urls
from tidewater.session import run_folder
from tidewater.sources.tables import read_table


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the smallest id with an equal text, apart from white space."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def byte_bpe_round_trip(
    spark: SparkSession, tables_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode every document with a byte-level vocabulary and decode the ids again."""
    ranks = _tokenizer(tokenizers, "byte_bpe_50k.tiktoken")
    coded = bpe_tree.encode_documents(read_table(spark, tables_dir, "documents"), ranks)
    return bpe_tree.decode_documents(coded, ranks).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_sequences(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    pieces = packing.cut_documents(
        read_table(spark, tables_dir, "documents"), _tokenizer(tokenizers, "word_bpe_49k.json"), end_id=2
    )
    digest = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(digest).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def write_token_ids(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token-id files of all documents and report what reading them returns."""
    tokens = token_files.token_ids(
        read_table(spark, tables_dir, "documents"), _tokenizer(tokenizers, "word_bpe_49k.json"), end_id=1
    )
    path = run_folder(spark, "token-files")
    token_files.write_token_files(tokens, path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share at least 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(
        read_table(spark, tables_dir, "documents"), words=3, percent=85
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    strong = [kind for kind, *_ in secrets.STRONG]

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in strong],
        F.sha2(listed(of_kind(*strong)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.train(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found")
    ).select(
        "doc_id",
        "held_out",
        F.col("found.language").alias("lang_pred"),
        "found.score",
        "found.accepted",
    )


def unigram_token_counts(
    spark: SparkSession, tables_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Words and unigram tokens of every document."""
    return unigram_counts.token_counts(
        read_table(spark, tables_dir, "documents"), _tokenizer(tokenizers, "piece_bpe_32k.model")
    )


def ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that fit the terms of each benchmark item best."""
    return lexical_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


#: Hosts and paths whose pages are judged already.
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def page_verdicts(
    spark: SparkSession, tables_dir: str, rules: Sequence[tuple[str, str]] = URL_RULES
) -> DataFrame:
    """Whether each page may be used, by its address alone: ``allow`` or ``block``."""
    url = F.col("url")
    model = url_filter.train(labelled_urls(spark))
    return url_filter.judge(
        read_table(spark, tables_dir, "pages").select("page_id", url_filter.host_of(url).alias("host"), url_filter.path_of(url).alias("path")),
        model,
        rules,
    )
