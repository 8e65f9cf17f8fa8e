"""Readers: topic logs, document collections, relational and Parquet tables."""

from tidewater.sources.documents import document_scan
from tidewater.sources.relational import jdbc_scan, parquet_scan
from tidewater.sources.tables import read_table, table_path
from tidewater.sources.topics import (
    TopicSource,
    distinct_messages,
    read_log,
    start_predicate,
    topic_scan,
    topic_scan_from_offsets,
)

__all__ = [
    "TopicSource",
    "distinct_messages",
    "document_scan",
    "jdbc_scan",
    "parquet_scan",
    "read_log",
    "read_table",
    "start_predicate",
    "table_path",
    "topic_scan",
    "topic_scan_from_offsets",
]
