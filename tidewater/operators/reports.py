"""Reports over a topic log: traffic, skew, payload health and compaction.

All inputs are logs with the broker source schema.  Wherever a report needs
distinct messages, the columns are narrowed to what the report uses before
the de-duplication shuffle, so a 20 KB payload never travels when only its
length is needed.  Repeated rows of a log are identical copies, so the
de-duplication is a plain ``distinct`` (a hash aggregation).  Keyed aggregations rely on Spark's map-side partial
aggregation, so a hot key (one device can hold a tenth of a topic) is
collapsed inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.payload import INVALID, payload_classification
from tidewater.functions.text import normal_form, utc_date, utf8_text
from tidewater.schemas import MESSAGE_KEY


def daily_volume(messages: DataFrame) -> DataFrame:
    """Per topic and UTC day: messages, distinct keys, payload bytes, tombstones.

    Keys are compared byte for byte; null keys are not counted as keys.  The
    distinct-key count is computed in two aggregation levels, first per
    (topic, day, key) and then per (topic, day), so no row is duplicated for
    a distinct aggregate and a hot key is collapsed map-side in the first
    level.
    """
    rows = messages.select(
        *MESSAGE_KEY,
        "key",
        utc_date("timestamp").alias("day"),
        F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.col("value").isNull().cast("int").alias("tombstone"),
    ).distinct()
    per_key = rows.groupBy("topic", "day", "key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("value_bytes").alias("value_bytes"),
        F.sum("tombstone").alias("tombstones"),
    )
    return per_key.groupBy("topic", "day").agg(
        F.sum("messages").cast("bigint").alias("messages"),
        F.count("key").alias("distinct_keys"),
        F.sum("value_bytes").cast("bigint").alias("value_bytes"),
        F.sum("tombstones").cast("bigint").alias("tombstones"),
    )


def hot_keys(messages: DataFrame, top: int = 5, shards: int = 64) -> DataFrame:
    """The ``top`` busiest keys of each topic with their share of its traffic.

    Counting per key uses partial aggregation.  Ranking then runs in two
    rounds so that no task sees all keys of a topic: first the top keys of
    each of ``shards`` hash shards of a topic, then the top among those
    candidates (at most ``shards * top`` per topic).  Ties go to the smaller
    key bytes.  Null keys count in the topic total but are not ranked.
    """
    distinct = messages.select(*MESSAGE_KEY, "key").distinct()
    per_key = distinct.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("messages"))
    totals = distinct.groupBy("topic").agg(F.count(F.lit(1)).alias("topic_messages"))
    # The null key sorts after every real key and is dropped after ranking,
    # so both branches share one per-key aggregation.
    order = [F.col("key").isNull().asc(), F.col("messages").desc(), F.col("key").asc()]
    shard_rank = Window.partitionBy("topic", "shard").orderBy(*order)
    candidates = (
        per_key.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)))
        .withColumn("shard_rank", F.row_number().over(shard_rank))
        .where(F.col("shard_rank") <= top)
    )
    topic_rank = Window.partitionBy("topic").orderBy(*order)
    ranked = (
        candidates.withColumn("rank", F.row_number().over(topic_rank))
        .where((F.col("rank") <= top) & F.col("key").isNotNull())
    )
    return ranked.join(totals, "topic").select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        utf8_text("key").alias("key"),
        "messages",
        (F.col("messages") / F.col("topic_messages")).alias("share"),
    )


def distinct_keys_per_day(messages: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct non-null keys per topic and UTC day (HyperLogLog++).

    Repeated rows cannot change a distinct count, so no de-duplication
    shuffle is needed; the sketches merge map-side.  With the default 1%
    relative standard deviation a 5% error is a five-sigma event.
    """
    return messages.groupBy("topic", utc_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("key", rsd=relative_error).cast("bigint").alias("approx_keys")
    )


def compacted_view(messages: DataFrame) -> DataFrame:
    """Latest message per key of a compacted topic; a null value deletes the key.

    The latest message is the one with the largest (timestamp, partition,
    offset).  Picking it is a max over a struct, which partially aggregates,
    so a key with millions of updates is reduced inside each map task.
    """
    latest = (
        messages.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.max(F.struct("timestamp", "partition", "offset", "value")).alias("m"))
        .where(F.col("m.value").isNotNull())
    )
    return latest.select(
        utf8_text("key").alias("key"),
        utf8_text(F.col("m.value")).alias("value"),
        F.col("m.partition").alias("partition"),
        F.col("m.offset").alias("offset"),
        F.col("m.timestamp").alias("timestamp"),
    )


def classify_payloads(messages: DataFrame) -> DataFrame:
    """Every distinct message as valid, tombstone or invalid, with the reason.

    Invalid rows keep their original ``value`` bytes for a quarantine; of all
    others the value is null, so that no payload is shuffled with them.
    """
    kind = payload_classification(F.col("value"))
    return (
        messages.withColumn("c", kind)
        .select(
            *MESSAGE_KEY,
            "key",
            F.when(F.col("c.status") == INVALID, F.col("value")).alias("value"),
            "timestamp",
            F.col("c.status").alias("status"),
            F.col("c.reason").alias("reason"),
            F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint").alias("value_bytes"),
        )
        .distinct()
    )


def key_variants(messages: DataFrame) -> DataFrame:
    """Keys that differ only by case or surrounding white space.

    One row per topic and normal form with two or more distinct raw keys:
    ``variants`` counts the raw keys (byte for byte), ``messages`` the
    distinct messages under that normal form.
    """
    distinct = (
        messages.where(F.col("key").isNotNull())
        .select(*MESSAGE_KEY, "key")
        .distinct()
    )
    per_raw = distinct.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_raw.groupBy("topic", normal_form(utf8_text("key")).alias("normal_key"))
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("n").cast("bigint").alias("messages"),
        )
        .where(F.col("variants") >= 2)
    )


def partition_skew(messages: DataFrame) -> DataFrame:
    """Distinct messages per topic partition, with its share of the topic and
    its ratio to the topic's mean partition (1.0 means perfectly even)."""
    per_partition = (
        messages.select(*MESSAGE_KEY)
        .distinct()
        .groupBy("topic", "partition")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    totals = per_partition.groupBy("topic").agg(
        F.sum("messages").alias("topic_messages"), F.count(F.lit(1)).alias("partitions")
    )
    return per_partition.join(totals, "topic").select(
        "topic",
        "partition",
        "messages",
        (F.col("messages") / F.col("topic_messages")).alias("share"),
        (F.col("messages") * F.col("partitions") / F.col("topic_messages")).alias("to_mean"),
    )
