"""Publishing envelope rows to topics."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TopicSink:
    """Where envelopes go: a broker cluster or a Parquet folder per topic.

    The Parquet form (``<path>/topic=<name>/``, key and value as bytes) is
    how published messages are archived and how publishing runs offline.
    """

    brokers: str | None = None
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if bool(self.brokers) == bool(self.path):
            raise ValueError("give exactly one of brokers or path")


def _as_messages(envelopes: DataFrame) -> DataFrame:
    """Key and value as UTF-8 bytes; a null topic fails the whole publish."""
    topic = F.when(
        F.col("topic").isNull(), F.raise_error(F.lit("envelope without a topic"))
    ).otherwise(F.col("topic"))
    return envelopes.select(
        topic.cast("string").alias("topic"),
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
    )


def publish(envelopes: DataFrame, sink: TopicSink) -> int:
    """Send every ``topic, key, value`` row as one message; returns the count sent.

    The count is observed while the write runs, so it is what was sent and
    not a second read of the source.  Each row is routed by its own
    ``topic``.  On Parquet a failed job commits nothing.
    """
    observation = Observation("published")
    messages = _as_messages(envelopes).observe(observation, F.count(F.lit(1)).alias("sent"))
    if sink.brokers:
        (
            messages.write.format("kafka")
            .option("kafka.bootstrap.servers", sink.brokers)
            .options(**sink.options)
            .save()
        )
    else:
        messages.write.mode("append").partitionBy("topic").options(**sink.options).parquet(sink.path)
    return int(observation.get["sent"])


def published_per_topic(envelopes: DataFrame, sink: TopicSink) -> DataFrame:
    """Publish, then report ``messages_sent`` per topic.

    The counts per topic read the topic column alone, once, and must add up
    to what the write observed.
    """
    total = publish(envelopes, sink)
    counts = envelopes.groupBy("topic").agg(F.count(F.lit(1)).alias("messages_sent")).collect()
    if sum(row["messages_sent"] for row in counts) != total:
        raise RuntimeError("published count differs from the envelope count")
    return envelopes.sparkSession.createDataFrame(counts, "topic STRING, messages_sent BIGINT")
