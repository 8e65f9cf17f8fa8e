"""How many messages lie above each cursor of a topic partition.

Comparing every message with every cursor takes messages times cursors.  Here
offsets are cut into blocks.  Blocks above a cursor's own count as a whole, by
running totals, and only messages in a block with a cursor are compared one by
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.sequence import BLOCK_BITS, blocked_positions
from tidewater.operators.sizing import small_side

_BLOCK = ["topic", "partition", "block"]


def messages_above(messages: DataFrame, cursors: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """(topic, partition, cursor, above): distinct messages with an offset above each cursor.

    ``cursors`` has the columns topic, partition and cursor, an offset or null
    for one that has read nothing.  Each distinct row gives one row, also
    where its partition has no messages.
    """
    rows = blocked_positions(messages, [], block_bits)
    # below every offset where nothing was read
    at = F.greatest(F.coalesce("cursor", F.lit(-1)), F.lit(-1)).cast("bigint")
    cursors = small_side(
        cursors.select("topic", "partition", F.col("cursor").cast("bigint").alias("cursor"))
        .distinct()
        .withColumn("at", at)
        .withColumn("block", F.shiftright("at", block_bits))
    )
    higher = Window.partitionBy("topic", "partition").orderBy(F.col("block").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = (
        rows.groupBy(*_BLOCK).agg(F.count(F.lit(1)).alias("n"))
        .unionByName(cursors.select(*_BLOCK, F.lit(0).cast("bigint").alias("n")))
        .groupBy(*_BLOCK).agg(F.sum("n").alias("n"))
        .select(*_BLOCK, F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("n"))
    )
    own_block = rows.join(cursors, _BLOCK).where(F.col("offset") > F.col("at"))
    counts = own_block.groupBy("topic", "partition", "cursor").agg(F.count(F.lit(1)).alias("n"))
    whole_blocks = totals.join(cursors, _BLOCK).select("topic", "partition", "cursor", "n")
    return counts.unionByName(whole_blocks).groupBy("topic", "partition", "cursor").agg(F.sum("n").alias("above"))
