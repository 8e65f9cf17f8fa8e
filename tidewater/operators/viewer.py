"""Topic viewer: the newest messages of a topic and ad-hoc SQL over a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.envelope import decode_envelope_strings


def latest_messages(messages: DataFrame, n: int = 20, text_order: bool = False) -> DataFrame:
    """The ``n`` messages with the largest offsets across all partitions.

    Offsets compare as numbers by default; ``text_order`` compares their
    decimal text character by character instead, so ``999`` ranks above
    ``2624``.  Ties go to the smaller partition.  ``rank`` 1 is the first.

    ``messages`` may hold repeated copies of a message (an exported log):
    copies share their (offset, partition) and so their dense rank.  Positions
    are ranked alone, with a group limit in every task; then the ``n``
    messages are read by a filter on their offsets that reaches the scan.
    """
    order_key = F.col("offset").cast("string") if text_order else F.col("offset")
    ordering = Window.orderBy(F.col("_order").desc(), F.col("partition").asc())
    ranked = (
        messages.select("partition", "offset", order_key.alias("_order"))
        .withColumn("rank", F.dense_rank().over(ordering).cast("int"))
        .where(F.col("rank") <= n)
        .select("partition", "offset", "rank")
        .distinct()
        .collect()
    )
    places = messages.sparkSession.createDataFrame(ranked, "`partition` INT, `offset` BIGINT, rank INT")
    top = (
        messages.where(F.col("offset").isin([row["offset"] for row in ranked]))
        .join(F.broadcast(places), ["partition", "offset"])
        .dropDuplicates(["rank"])
    )
    return decode_envelope_strings(top, keep=["rank"]).select(
        "rank", "key", "value", "topic", "partition", "offset", "timestamp"
    )


def sql_over_messages(
    spark: SparkSession, batch: DataFrame, view_name: str, query: str
) -> DataFrame:
    """Register ``batch`` as a temporary view and run caller-supplied SQL over it."""
    batch.createOrReplaceTempView(view_name)
    return spark.sql(query)
