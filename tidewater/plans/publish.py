"""Producer jobs: publish envelope rows and pending records to topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.envelope import encode_envelope
from tidewater.session import run_folder
from tidewater.sinks.topics import TopicSink, publish, published_per_topic
from tidewater.sources.tables import read_table


def topic_publish(
    spark: SparkSession, tables_dir: str, sink: TopicSink | None = None
) -> DataFrame:
    """Send the raw table's envelopes (topic, key, value) back to their topics.

    Every row becomes one message, routed by its own ``topic``; a row with
    a null topic fails the whole publish.  ``sink`` defaults to a Parquet
    topic folder below the shared checkpoint folder.  Returns
    ``messages_sent`` per topic.
    """
    sink = sink or TopicSink(path=run_folder(spark, "published"))
    envelopes = read_table(spark, tables_dir, "raw_landing").select("topic", "key", "value")
    return published_per_topic(envelopes, sink)


def publish_address_changes(
    spark: SparkSession,
    tables_dir: str,
    topic: str = "cust.address.v1",
    key: str = "address-sync",
    sink: TopicSink | None = None,
) -> DataFrame:
    """Publish each pending address record as one JSON message under a constant key.

    The count reported is observed while sending, not re-read from the
    source.
    """
    sink = sink or TopicSink(path=run_folder(spark, "published"))
    records = read_table(spark, tables_dir, "address_changes")
    sent = publish(encode_envelope(records, topic, key), sink)
    return spark.createDataFrame([(topic, sent)], "topic STRING, messages_sent BIGINT")
