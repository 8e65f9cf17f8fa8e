"""Bounded reads of a topic log.

A :class:`TopicSource` is either a broker cluster (Spark's ``kafka`` source)
or a Parquet dataset holding the log with the broker source schema, which is
how logs are archived and how the jobs are exercised offline.  Both return
the same seven columns, so everything downstream is source-agnostic.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.offsets import LITERAL_PARTITIONS, without_offsets
from tidewater.schemas import MESSAGE_COLUMNS, MESSAGE_DDL

#: Start offset meaning "the first message still in the log".
EARLIEST = -2


@dataclass(frozen=True)
class TopicSource:
    """Where topic messages come from.

    ``brokers`` selects the broker source (comma-separated bootstrap
    servers); ``log_path`` selects a Parquet log export.  ``options`` are
    passed to the reader, for example security settings of the brokers.
    """

    brokers: str | None = None
    log_path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if bool(self.brokers) == bool(self.log_path):
            raise ValueError("give exactly one of brokers or log_path")

    @property
    def is_broker(self) -> bool:
        return bool(self.brokers)


def read_log(spark: SparkSession, source: TopicSource) -> DataFrame:
    """All messages of a Parquet log export, every topic, as stored."""
    if source.is_broker:
        raise ValueError("read_log reads Parquet log exports; use topic_scan for brokers")
    return spark.read.options(**source.options).schema(MESSAGE_DDL).parquet(source.log_path)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per log position (topic, partition, offset).

    Repeated rows of an exported log are identical copies, so removing
    duplicate rows is exact; a plain ``distinct`` runs as a hash aggregation
    (keeping "any one row per key" would force a sort-based aggregation once
    payload bytes ride along).  Narrow the columns before calling this: the
    de-duplication shuffles whatever columns are left.
    """
    return messages.distinct()


def _broker_reader(spark: SparkSession, source: TopicSource, topic: str, starting: str,
                   fail_on_data_loss: bool) -> DataFrame:
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", source.brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("endingOffsets", "latest")
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
        .options(**source.options)
        .load()
        .select(*MESSAGE_COLUMNS)
    )


def topic_scan(spark: SparkSession, source: TopicSource, topic: str) -> DataFrame:
    """Every message of one topic, from the earliest kept offset to the end.

    Topic names match exactly, case included.  Repeated rows of an exported
    log count once.
    """
    if source.is_broker:
        return _broker_reader(spark, source, topic, "earliest", False)
    return distinct_messages(read_log(spark, source).where(F.col("topic") == F.lit(topic)))


def topic_rows(spark: SparkSession, source: TopicSource, topic: str) -> DataFrame:
    """Every row of one topic as delivered, repeated copies of an export included."""
    if source.is_broker:
        return _broker_reader(spark, source, topic, "earliest", False)
    return read_log(spark, source).where(F.col("topic") == F.lit(topic))


def start_predicate(starts: Mapping[int, int] | None, offset: Column | None = None) -> Column:
    """Filter for ``offset >= start`` per partition, as plain literals.

    Negative starts and partitions without a start read everything.  The
    predicate is an OR of literal ranges, which Parquet scans push down to
    row-group statistics.
    """
    offset = F.col("offset") if offset is None else offset
    bounded = {int(p): int(s) for p, s in (starts or {}).items() if s is not None and s >= 0}
    if not bounded:
        return F.lit(True)
    unbounded = ~F.col("partition").isin(list(bounded))
    ranges = [
        (F.col("partition") == F.lit(p)) & (offset >= F.lit(s)) for p, s in sorted(bounded.items())
    ]
    return reduce(lambda a, b: a | b, ranges, unbounded)


def broker_partitions(spark: SparkSession, source: TopicSource, topic: str) -> list[int]:
    """Partitions that ``topic`` has on the broker, asked of its admin client.

    ``kafka.`` options of the source (security settings for example) apply.
    """
    settings = spark._jvm.java.util.Properties()
    settings.setProperty("bootstrap.servers", source.brokers)
    for name, value in source.options.items():
        if name.startswith("kafka."):
            settings.setProperty(name.removeprefix("kafka."), str(value))
    admin = spark._jvm.org.apache.kafka.clients.admin.AdminClient.create(settings)
    try:
        topics = spark._jvm.java.util.Collections.singletonList(topic)
        found = admin.describeTopics(topics).allTopicNames().get().get(topic)
        return sorted(p.partition() for p in found.partitions())
    finally:
        admin.close()


def broker_starts(topic: str, starts: Mapping[int, int] | None, partitions: Iterable[int]) -> str:
    """``startingOffsets`` of the broker source: exactly the topic's ``partitions``.

    The source refuses a list that leaves one out or names another.  A
    partition without a start, or with a negative one, begins at the first
    message still kept.
    """
    known = {p: s for p, s in (starts or {}).items() if s is not None and s >= 0}
    return json.dumps({topic: {str(p): int(known.get(p, EARLIEST)) for p in sorted(set(partitions))}})


def topic_scan_from_offsets(
    spark: SparkSession,
    source: TopicSource,
    topic: str,
    starts: Mapping[int, int] | None,
    partitions: Iterable[int] | None = None,
    fail_on_data_loss: bool = False,
    columns: Sequence[str] = MESSAGE_COLUMNS,
) -> DataFrame:
    """Messages of ``topic`` from an inclusive start offset per partition.

    ``-2`` (or any negative start, or no start at all) means the first
    message still kept.  A start below the first kept offset reads from that
    offset unless ``fail_on_data_loss`` is set; a start beyond the end reads
    nothing.  ``partitions`` are those of a broker's topic, asked of the
    broker when not given.  Jobs that count messages only name the
    ``columns`` of their position, so that no payload of an exported log is
    shuffled to drop repeated copies.  A broker has no copies, so its reads
    keep all columns.
    """
    starts = dict(starts or {})
    if source.is_broker:
        if partitions is None:
            partitions = broker_partitions(spark, source, topic)
        starting = broker_starts(topic, starts, partitions)
        return _broker_reader(spark, source, topic, starting, fail_on_data_loss)

    log = read_log(spark, source).where(F.col("topic") == F.lit(topic))
    bounded = {p: s for p, s in starts.items() if s is not None and s >= 0}
    if fail_on_data_loss and bounded:
        firsts = (
            log.where(F.col("partition").isin(list(bounded)))
            .groupBy("partition")
            .agg(F.min("offset").alias("first"))
            .collect()
        )
        lost = [r["partition"] for r in firsts if bounded[r["partition"]] < r["first"]]
        if lost:
            raise RuntimeError(f"offsets of {topic} partitions {sorted(lost)} have expired")
    if len(bounded) <= LITERAL_PARTITIONS:
        wanted = log.where(start_predicate(bounded))
    else:
        passed = {p: s - 1 for p, s in bounded.items()}
        wanted = without_offsets(log, passed, F.col("offset") <= F.col("_bound"))
    return distinct_messages(wanted.select(*columns))
