"""Named Parquet tables of one dataset folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater import schemas
from tidewater.sources.topics import TopicSource

#: Declared schemas of the service's own tables; others are read as stored.
_DECLARED = {
    "topic_messages": schemas.MESSAGE_DDL,
    "raw_landing": schemas.RAW_DDL,
    "offset_control": schemas.CONTROL_DDL,
    "audit_runs": schemas.AUDIT_DDL,
    "consumer_acks": schemas.ACK_DDL,
    "doc_collection": schemas.DOCUMENT_DDL,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a dataset folder, with its declared schema when known."""
    reader = spark.read
    if name in _DECLARED:
        reader = reader.schema(_DECLARED[name])
    return reader.parquet(table_path(folder, name))


def log_source(folder: str) -> TopicSource:
    """The Parquet log export ``topic_messages`` of a dataset folder as a topic source."""
    return TopicSource(log_path=table_path(folder, "topic_messages"))
