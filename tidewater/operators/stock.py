"""Stock reported by warehouses against the orders that draw on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.payload import VALID, json_text, json_whole
from tidewater.functions.text import normal_form
from tidewater.operators.entities import parsed_messages
from tidewater.operators.sizing import small_side

_POSITION = ("timestamp", "partition", "offset")


def _quantities(items: Column) -> Column:
    """The elements of a payload's list that name an article and a whole quantity."""
    typed = F.transform(
        F.try_variant_get(items, "$", "array<variant>"),
        lambda item: F.struct(json_text(item, "$.sku").alias("sku"), json_whole(item, "$.qty").alias("qty")),
    )
    return F.filter(typed, lambda item: item["sku"].isNotNull() & item["qty"].isNotNull())


def stock_cover(
    log: DataFrame, stock_topic: str, order_topic: str, now: dt.datetime, days: int = 14
) -> DataFrame:
    """How many days each article's stock lasts at the rate of orders of the last ``days`` days.

    The newest report of a warehouse is its whole stock, and the newest
    message of an order says what was ordered.  Cancelled orders don't count.
    ``days_left`` is null for articles that nobody ordered.

    Stock reports are long.  The newest are found by position alone, and only
    those are then taken apart.
    """
    warehouse = json_text(F.col("payload.warehouse"))
    newest = (
        parsed_messages(log, stock_topic, ("warehouse",))
        .where((F.col("status") == VALID) & warehouse.isNotNull())
        .groupBy(warehouse.alias("warehouse"))
        .agg(F.max(F.struct(*_POSITION)).alias("m"))
        .select("m.*")
    )
    reports = log.join(small_side(newest), list(_POSITION), "left_semi")
    stock = (
        parsed_messages(reports, stock_topic, ("skus",))
        .dropDuplicates(["partition", "offset"])
        .select(F.inline(_quantities(F.col("payload.skus"))))
        .select("sku", F.col("qty").alias("stock"), F.lit(0).cast("bigint").alias("ordered"))
    )

    # an order whose newest message is older doesn't count, so older messages decide nothing
    since = F.lit(now - dt.timedelta(days=days)).cast("timestamp")
    state = F.struct(
        *_POSITION,
        json_text(F.col("payload.status")).alias("state"),
        _quantities(F.col("payload.lines")).alias("lines"),
    )
    order_id = json_text(F.col("payload.orderId"))
    ordered = (
        parsed_messages(log.where(F.col("timestamp") >= since), order_topic, ("orderId", "status", "lines"))
        .where((F.col("status") == VALID) & order_id.isNotNull())
        .groupBy(order_id.alias("order_id"))
        .agg(F.max(state).alias("m"))
        .where(F.col("m.timestamp") < F.lit(now).cast("timestamp"))
        .where(~normal_form(F.col("m.state")).eqNullSafe("cancelled"))
        .select(F.inline("m.lines"))
        .select("sku", F.lit(0).cast("bigint").alias("stock"), F.col("qty").alias("ordered"))
    )
    return (
        stock.unionByName(ordered)
        .groupBy("sku")
        .agg(F.sum("stock").alias("stock"), F.sum("ordered").alias("ordered"))
        .withColumn("days_left", F.try_divide(F.col("stock") * F.lit(float(days)), F.col("ordered")))
    )
