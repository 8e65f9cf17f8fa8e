"""Schemas of the message envelope, raw table, control table and logs.

The DDL strings are the single source of truth; declared schemas avoid
inference, which for example reads an offset map such as ``{"0": -3}`` as a
struct with a field named ``0`` instead of a map.
"""

from __future__ import annotations

#: Message as the broker source delivers it.
MESSAGE_DDL = (
    "key BINARY, value BINARY, topic STRING, `partition` INT, `offset` BIGINT, "
    "`timestamp` TIMESTAMP, timestampType INT"
)
MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

#: A message is identified by its log position.
MESSAGE_KEY = ["topic", "partition", "offset"]

#: Raw table: the decoded message text plus the landing time.
RAW_DDL = (
    "key STRING, value STRING, topic STRING, `partition` INT, `offset` STRING, "
    "`timestamp` STRING, processed_timestamp TIMESTAMP"
)
RAW_COLUMNS = [
    "key",
    "value",
    "topic",
    "partition",
    "offset",
    "timestamp",
    "processed_timestamp",
]

#: Stored form of the raw table: the seven raw columns, the offset as a
#: number for range pruning, and the directory partition columns.
RAW_STORE_DDL = (
    "key STRING, value STRING, `partition` INT, `offset` STRING, `timestamp` STRING, "
    "processed_timestamp TIMESTAMP, offset_num BIGINT, processed_date DATE, topic STRING, file_set STRING"
)
RAW_PARTITION_COLUMNS = ["processed_date", "topic", "file_set"]
RAW_STORE_COLUMNS = [
    "key",
    "value",
    "partition",
    "offset",
    "timestamp",
    "processed_timestamp",
    "offset_num",
    *RAW_PARTITION_COLUMNS,
]

#: One control document per (topic, product group).
CONTROL_DDL = (
    "_id STRING, topic_name STRING, product_grp STRING, "
    "from_offset MAP<STRING, BIGINT>, till_offset MAP<STRING, BIGINT>, brokers STRING, "
    "raw_table_name STRING, raw_table_path STRING, raw_table_retention INT, "
    "last_processed_offset MAP<STRING, BIGINT>, kafka_update_timestamp TIMESTAMP, "
    "processed_update_timestamp TIMESTAMP"
)
CONTROL_COLUMNS = [
    "_id",
    "topic_name",
    "product_grp",
    "from_offset",
    "till_offset",
    "brokers",
    "raw_table_name",
    "raw_table_path",
    "raw_table_retention",
    "last_processed_offset",
    "kafka_update_timestamp",
    "processed_update_timestamp",
]

#: Audit record of one ingest run.
AUDIT_DDL = (
    "job_id STRING, job_start_time TIMESTAMP, batch_ctrl_key STRING, topic_name STRING, "
    "product_grp STRING, attributes ARRAY<STRUCT<name: STRING, value: STRING>>, "
    "from_offset MAP<STRING, BIGINT>, till_offset MAP<STRING, BIGINT>, "
    "kafka_update_timestamp TIMESTAMP, raw_table_name STRING, raw_table_path STRING, "
    "kafka_data_count BIGINT"
)
AUDIT_COLUMNS = [
    "job_id",
    "job_start_time",
    "batch_ctrl_key",
    "topic_name",
    "product_grp",
    "attributes",
    "from_offset",
    "till_offset",
    "kafka_update_timestamp",
    "raw_table_name",
    "raw_table_path",
    "kafka_data_count",
]

#: Audit record of one downstream workflow run.
WORKFLOW_AUDIT_DDL = (
    "job_id STRING, job_start_time TIMESTAMP, "
    "attributes ARRAY<STRUCT<name: STRING, value: STRING>>, rows_read BIGINT, "
    "partitions_read BIGINT"
)

#: Acknowledgement log of named downstream consumers.
ACK_DDL = (
    "ack_id BIGINT, control_id STRING, consumer STRING, `partition` INT, "
    "processed_offset BIGINT, acked_at TIMESTAMP"
)
ACK_COLUMNS = ["ack_id", "control_id", "consumer", "partition", "processed_offset", "acked_at"]

#: Document collection.
DOCUMENT_DDL = (
    "_id STRING, title STRING, description STRING, tags ARRAY<STRING>, viewers BIGINT, "
    "created_at TIMESTAMP, lang STRING, author STRUCT<name: STRING, handle: STRING>"
)
DOCUMENT_COLUMNS = [
    "_id",
    "title",
    "description",
    "tags",
    "viewers",
    "created_at",
    "lang",
    "author",
]
#: Fields an update document may set.
DOCUMENT_UPDATABLE = ["title", "description", "tags", "viewers"]
DOCUMENT_UPDATE_DDL = "_id STRING, title STRING, description STRING, tags ARRAY<STRING>, viewers BIGINT"

#: Outgoing envelope.
ENVELOPE_DDL = "topic STRING, key STRING, value STRING"
