"""Writers: raw table, control store, versioned tables, logs and topic sinks."""

from tidewater.sinks.bucketed import BucketedTable
from tidewater.sinks.control_store import ControlStore
from tidewater.sinks.logs import AppendLog
from tidewater.sinks.raw_table import RawTable
from tidewater.sinks.storage import Storage
from tidewater.sinks.topics import TopicSink, publish, published_per_topic
from tidewater.sinks.versioned import VersionedTable

__all__ = [
    "AppendLog",
    "BucketedTable",
    "ControlStore",
    "RawTable",
    "Storage",
    "TopicSink",
    "VersionedTable",
    "publish",
    "published_per_topic",
]
