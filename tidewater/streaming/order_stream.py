"""Keep a typed order table current from the raw table.

The stream's checkpoint remembers which raw files were read, so a refresh
reads only what landed since the last one.  The newest message of an order
applies, whatever order messages land in; merging a micro-batch a second
time changes nothing.  A refresh rewrites only the buckets of its orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.payload import json_cents, json_fields, json_object_text, json_text, json_whole
from tidewater.functions.text import is_blank, offset_number, strip_space, utc_instant
from tidewater.schemas import RAW_COLUMNS, RAW_DDL
from tidewater.sinks.bucketed import BucketedTable

ORDER_COLUMNS = ("order_id", "user_id", "amount", "currency", "status", "lines", "ordered_at")
#: What decides between messages of one order; stored beside the order's columns.
_RECENCY = ("ordered_at", "partition", "offset_num", "value")
_ORDER_DDL = (
    "order_id STRING, user_id BIGINT, amount DECIMAL(12,2), currency STRING, status STRING,"
    " lines ARRAY<STRUCT<sku: STRING, qty: BIGINT>>, ordered_at TIMESTAMP,"
    " partition INT, offset_num BIGINT, value STRING"
)


def order_table(spark: SparkSession, path: str) -> BucketedTable:
    """The stored order table at ``path``."""
    return BucketedTable(spark, path, _ORDER_DDL, ["order_id"])


def _line(line: Column) -> Column:
    fields = F.struct(json_text(line, "$.sku").alias("sku"), json_whole(line, "$.qty").alias("qty"))
    return F.when(F.schema_of_variant(line).startswith("OBJECT"), fields)


def typed_orders(raw: DataFrame) -> DataFrame:
    """Raw rows with the typed columns of the order each holds.

    ``order_id`` is null where the value is no JSON object with a non-blank
    text as ``orderId``.  Other fields of an unexpected type are null.
    """
    payload = F.col("payload")
    fields = ", ".join(f"{name} VARIANT" for name in ("orderId", "userId", "amount", "currency", "status", "lines"))
    order_id = json_text(payload["orderId"])
    return raw.withColumn(
        "payload", F.when(json_object_text(F.col("value")), json_fields(F.col("value"), fields))
    ).select(
        *RAW_COLUMNS,
        F.when(~is_blank(order_id), order_id).alias("order_id"),
        json_whole(payload["userId"]).alias("user_id"),
        json_cents(payload["amount"]).alias("amount"),
        F.upper(strip_space(json_text(payload["currency"]))).alias("currency"),
        F.upper(strip_space(json_text(payload["status"]))).alias("status"),
        F.transform(F.try_variant_get(payload["lines"], "$", "array<variant>"), _line).alias("lines"),
        utc_instant("timestamp").alias("ordered_at"),
        offset_number("offset").alias("offset_num"),
    )


def newest_orders(orders: DataFrame) -> DataFrame:
    """One row per order: the one whose message is newest."""
    fields = [name for name in ORDER_COLUMNS if name not in ("order_id", "ordered_at")]
    newest = F.max(F.struct(*_RECENCY, *fields)).alias("m")
    return orders.groupBy("order_id").agg(newest).select("order_id", "m.*")


def order_stream(
    spark: SparkSession,
    raw_path: str,
    topic: str,
    table: BucketedTable,
    quarantine_path: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Merge newly landed orders into ``table`` and stop.

    Rows that hold no order go to ``<quarantine_path>/batch_id=<n>``.
    ``options`` go to the file stream reader.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = typed_orders(batch).persist()
        try:
            unusable = rows.where("order_id IS NULL").select(*RAW_COLUMNS)
            unusable.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
            landed = newest_orders(rows.where("order_id IS NOT NULL"))
            table.change(landed.select("order_id"), lambda current: newest_orders(current.unionByName(landed)))
        finally:
            rows.unpersist()

    reader = spark.readStream.schema(RAW_DDL).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (
        reader.parquet(raw_path)
        .where(F.col("topic") == F.lit(topic))
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
