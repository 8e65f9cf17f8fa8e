"""Ordered scans along the offsets of each topic partition.

A window over a whole topic partition would put that partition, which can
hold a large share of a topic, into one task.  These operators cut offsets
into fixed blocks (``offset >> block_bits``), scan inside each block with a
window, and carry the result across blocks with a second window over one
summary row per block.  A task then holds at most ``2**block_bits`` offsets
plus the block summaries of one partition, which grow with the offset
range divided by the block size.

The rows are hash-partitioned once on (topic, partition, block); the
de-duplication, the in-block window, the block summary and the join back
all reuse that partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Offsets per block is ``2 ** BLOCK_BITS``.
BLOCK_BITS = 16

_PART = ["topic", "partition"]
_BLOCK = ["topic", "partition", "block"]


def blocked_positions(messages: DataFrame, columns: list[str], block_bits: int) -> DataFrame:
    """Distinct log positions with ``columns``, partitioned by block.

    The explicit null filters make every branch built on these rows plan the
    same scan and exchange, so Spark reuses one shuffle for all of them.
    """
    keep = list(dict.fromkeys(["topic", "partition", "offset", *columns]))
    rows = (
        messages.select(*keep)
        .where(F.col("topic").isNotNull() & F.col("partition").isNotNull() & F.col("offset").isNotNull())
        .withColumn("block", F.shiftright(F.col("offset"), block_bits))
        .where(F.col("block").isNotNull())
    )
    return rows.repartition(*_BLOCK).dropDuplicates([*_BLOCK, "offset"])


def late_messages(
    messages: DataFrame,
    threshold: dt.timedelta = dt.timedelta(hours=1),
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Messages whose time lies more than ``threshold`` before the latest
    time of any earlier offset of the same partition.

    ``prior_max_timestamp`` is that latest earlier time; ``lateness_seconds``
    the difference in whole seconds, rounded down.
    """
    rows = blocked_positions(messages, ["timestamp"], block_bits)
    in_block = Window.partitionBy(*_BLOCK).orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows = rows.withColumn("prior_in_block", F.max("timestamp").over(in_block))
    earlier = Window.partitionBy(*_PART).orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = (
        rows.groupBy(*_BLOCK)
        .agg(F.max("timestamp").alias("block_max"))
        .select(*_BLOCK, F.max("block_max").over(earlier).alias("prior_blocks"))
    )
    prior = F.greatest(F.col("prior_in_block"), F.col("prior_blocks"))
    gap = F.unix_micros(F.col("prior_max_timestamp")) - F.unix_micros(F.col("timestamp"))
    limit = int(threshold.total_seconds() * 1_000_000)
    return (
        rows.join(blocks, _BLOCK)
        .withColumn("prior_max_timestamp", prior)
        .where(gap > F.lit(limit))
        .select(
            "topic",
            "partition",
            "offset",
            "timestamp",
            "prior_max_timestamp",
            F.expr("(unix_micros(prior_max_timestamp) - unix_micros(timestamp)) div 1000000")
            .cast("bigint")
            .alias("lateness_seconds"),
        )
    )


def offset_gaps(messages: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Holes between consecutive present offsets of every topic partition.

    ``gap_from``/``gap_to`` are the first and last missing offsets.  Offsets
    below the first present one are not a gap.  Gaps inside a block come
    from the in-block window; gaps that cross a block boundary come from the
    block summaries alone, so no row is joined back.
    """
    rows = blocked_positions(messages, [], block_bits)
    in_block = Window.partitionBy(*_BLOCK).orderBy("offset")
    inner = (
        rows.withColumn("prev", F.lag("offset").over(in_block))
        .where(F.col("offset") - F.col("prev") > 1)
        .select("topic", "partition", "prev", "offset")
    )
    earlier = Window.partitionBy(*_PART).orderBy("block")
    across = (
        rows.groupBy(*_BLOCK)
        .agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
        .withColumn("prev", F.lag("hi").over(earlier))
        .where(F.col("lo") - F.col("prev") > 1)
        .select("topic", "partition", "prev", F.col("lo").alias("offset"))
    )
    return inner.unionByName(across).select(
        "topic",
        "partition",
        (F.col("prev") + 1).alias("gap_from"),
        (F.col("offset") - 1).alias("gap_to"),
        (F.col("offset") - F.col("prev") - 1).alias("missing"),
    )


def backfill_schedule(
    messages: DataFrame,
    first_run: dt.datetime,
    runs: int,
    interval: dt.timedelta = dt.timedelta(days=1),
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """What a series of periodic ingest runs, starting from an empty cursor,
    lands per run and partition.

    At run time C a partition's visible log is every message at or below the
    highest offset whose time is before C; each run lands what became
    visible since the previous run and moves the cursor to the highest
    landed offset.  A message therefore lands in the first run after its
    *visibility time*: the earliest time among it and all later offsets of
    its partition (a suffix minimum, computed blockwise like the other
    scans).  Runs are ``first_run + r * interval`` for r in 0..runs-1.
    """
    rows = blocked_positions(messages, ["timestamp"], block_bits)
    suffix_in_block = Window.partitionBy(*_BLOCK).orderBy(F.col("offset").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = rows.withColumn("visible_in_block", F.min("timestamp").over(suffix_in_block))
    later = Window.partitionBy(*_PART).orderBy(F.col("block").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = (
        rows.groupBy(*_BLOCK)
        .agg(F.min("timestamp").alias("block_min"))
        .select(*_BLOCK, F.min("block_min").over(later).alias("visible_later"))
    )
    step = int(interval.total_seconds() * 1_000_000)
    start = F.unix_micros(F.lit(first_run).cast("timestamp"))
    visible = F.unix_micros(F.least(F.col("visible_in_block"), F.col("visible_later")))
    run = F.when(F.unix_micros(F.col("visible_at")) < start, F.lit(0)).otherwise(
        F.expr(f"(unix_micros(visible_at) - {_micros(first_run)}) div {step}") + 1
    )
    landed = (
        rows.join(blocks, _BLOCK)
        .withColumn("visible_at", F.timestamp_micros(visible))
        .withColumn("run", run.cast("int"))
        .where(F.col("run") < F.lit(runs))
    )
    return landed.groupBy("run", "partition").agg(
        F.min("offset").alias("from_offset"),
        F.max("offset").alias("till_offset"),
        F.count(F.lit(1)).alias("row_count"),
    ).select(
        F.timestamp_micros(start + F.col("run").cast("bigint") * F.lit(step)).alias("run_at"),
        "partition",
        "from_offset",
        "till_offset",
        "row_count",
    )


def _micros(moment: dt.datetime) -> int:
    if moment.tzinfo is None:
        raise ValueError("give an aware datetime")
    return (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
