"""Orders, payments and addresses read from the payloads of a topic log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.payload import (
    TOMBSTONE,
    VALID,
    json_cents,
    json_fields,
    json_text,
    json_whole,
    payload_classification,
)
from tidewater.functions.text import is_blank, normal_form, utc_date, utf8_text

_POSITION = ("timestamp", "partition", "offset")
#: Payload fields of orders, payments and addresses.
_FIELDS = ("orderId", "userId", "paymentId", "status", "amount", "addressLine1", "city", "postCode")


def parsed_messages(log: DataFrame, topic: str, fields: tuple[str, ...] = _FIELDS) -> DataFrame:
    """Messages of ``topic`` with their payload ``status`` and the ``fields`` of their ``payload``."""
    rows = log.where(F.col("topic") == F.lit(topic))
    return rows.withColumn("status", payload_classification(F.col("value"))["status"]).withColumn(
        "payload",
        F.when(
            F.col("status") == VALID,
            json_fields(F.col("value").cast("string"), ", ".join(f"{name} VARIANT" for name in fields)),
        ),
    )


def _latest(messages: DataFrame, id_field: str, **fields) -> DataFrame:
    """The newest message of each id; copies of a message fall together."""
    return (
        messages.where(F.col("status") == VALID)
        .select(json_text(F.col("payload")[id_field]).alias("id"), *_POSITION,
                *(column.alias(name) for name, column in fields.items()))
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(F.struct(*_POSITION, *fields)).alias("m"))
        .select("id", *(f"m.{name}" for name in fields))
    )


def order_payments(log: DataFrame, order_topic: str, payment_topic: str) -> DataFrame:
    """What was captured for each order against the order's amount.

    One row per order id that an order or a payment names, so unpaid, overpaid
    and unknown orders all appear.  Every step is an aggregation that starts
    before its shuffle, so an order with very many payments is no hot spot.
    """
    payload = F.col("payload")
    orders = _latest(
        parsed_messages(log, order_topic), "orderId",
        order_status=json_text(payload["status"]), order_amount=json_cents(payload["amount"]),
    ).withColumnRenamed("id", "order_id")
    payments = _latest(
        parsed_messages(log, payment_topic), "paymentId",
        order_id=json_text(payload["orderId"]), state=json_text(payload["status"]),
        amount=json_cents(payload["amount"]),
    )
    captured = F.when(normal_form("state") == "captured", F.col("amount"))
    paid = (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum(captured).alias("paid_amount"))
    )
    joined = orders.join(paid, "order_id", "full_outer").withColumn(
        "paid_amount", F.coalesce("paid_amount", F.lit(0)).cast("decimal(22,2)")
    )
    return joined.select(
        "order_id",
        "order_status",
        "order_amount",
        F.coalesce("payments", F.lit(0)).alias("payments"),
        "paid_amount",
        (F.col("paid_amount") - F.col("order_amount")).cast("decimal(22,2)").alias("difference"),
    )


def _address() -> Column:
    """The address in a parsed payload."""
    payload = F.col("payload")
    return F.struct(*(json_text(payload[f]).alias(f) for f in ("addressLine1", "city", "postCode")))


def address_periods(log: DataFrame, topic: str) -> DataFrame:
    """Every address of every key and the period in which it applied.

    Equal addresses in a row form one period; a deletion marker ends it.
    Repeats are dropped within each day of a key first, so that only changes
    and one row a day reach the window over a key's whole history.
    """
    states = (
        parsed_messages(log, topic)
        .where(F.col("key").isNotNull() & F.col("status").isin(VALID, TOMBSTONE))
        .withColumn("address", F.when(F.col("status") == VALID, _address()))
        .groupBy("key", "timestamp")
        .agg(F.max(F.struct("partition", "offset", "address")).alias("m"))
        .select("key", "timestamp", "m.address", utc_date("timestamp").alias("day"))
    )

    def changes(rows: DataFrame, *keys: str) -> DataFrame:
        before = Window.partitionBy(*keys).orderBy("timestamp")
        return (
            rows.withColumn("_n", F.row_number().over(before))
            .withColumn("_before", F.lag("address").over(before))
            .where((F.col("_n") == 1) | ~F.col("address").eqNullSafe(F.col("_before")))
            .drop("_n", "_before")
        )

    periods = changes(changes(states, "key", "day"), "key").withColumn(
        "valid_to", F.lead("timestamp").over(Window.partitionBy("key").orderBy("timestamp"))
    )
    return periods.where(F.col("address").isNotNull()).select(
        utf8_text("key").alias("user_key"), F.col("timestamp").alias("valid_from"), "valid_to", "address.*"
    )


def addresses_at_order(log: DataFrame, order_topic: str, address_topic: str) -> DataFrame:
    """The address that applied to each order's user when the order was placed.

    An order's first message says when that was.  Orders and addresses are
    sorted together within each day of a user.  Only the last address of a day
    is carried to later days, so a user with very many orders is spread over
    their days.
    """
    order_id = json_text(F.col("payload.orderId"))
    user_id = json_whole(F.col("payload.userId"))
    orders = (
        parsed_messages(log, order_topic)
        .where((F.col("status") == VALID) & ~is_blank(order_id))
        .groupBy(order_id.alias("order_id"))
        .agg(F.min(F.struct(*_POSITION, user_id.alias("user_id"))).alias("m"))
        .select("order_id", "m.user_id", "m.timestamp")
        # an order without a user gets a key of its own, which no address has
        .withColumn("key", F.coalesce(F.col("user_id").cast("string"), F.concat(F.lit("order "), "order_id")))
    )
    sent = F.struct(
        F.when(F.col("status") == VALID, F.struct(_address().alias("address"), F.col("timestamp").alias("sent_at"))).alias("s")
    )
    addresses = (
        parsed_messages(log, address_topic)
        .withColumn("key", F.col("key").cast("string"))
        .where(F.col("key").rlike("^-?[0-9]+$") & F.col("status").isin(VALID, TOMBSTONE))
        .select("key", *_POSITION, sent.alias("state"))
    )
    both = addresses.unionByName(orders, allowMissingColumns=True).withColumn("day", utc_date("timestamp"))
    # addresses sent at the moment of an order come before it
    in_order = Window.partitionBy("key", "day").orderBy(
        "timestamp", F.col("order_id").isNotNull(), "partition", "offset"
    )
    placed = both.withColumn("today", F.last("state", ignorenulls=True).over(in_order)).where("order_id IS NOT NULL")
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        both.groupBy("key", "day")
        .agg(F.max(F.when(F.col("order_id").isNull(), F.struct(*_POSITION, "state"))).alias("last"))
        .select("key", "day", F.last("last.state", ignorenulls=True).over(earlier).alias("before"))
    )
    applied = F.coalesce("today", "before")["s"]
    return placed.join(days, ["key", "day"]).select(
        "order_id",
        "user_id",
        F.col("timestamp").alias("ordered_at"),
        applied["address"]["addressLine1"].alias("addressLine1"),
        applied["address"]["city"].alias("city"),
        applied["address"]["postCode"].alias("postCode"),
        applied["sent_at"].alias("address_sent_at"),
    )


def deleted_keys(log: DataFrame, topic: str) -> DataFrame:
    """Keys (as text) whose latest message in ``topic`` is a deletion marker."""
    return (
        log.where((F.col("topic") == F.lit(topic)) & F.col("key").isNotNull())
        .groupBy(utf8_text("key").alias("key"))
        .agg(F.max(F.struct(*_POSITION, F.col("value").isNull().alias("deleted"))).alias("m"))
        .where("m.deleted")
        .select("key")
    )
