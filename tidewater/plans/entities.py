"""Jobs on the orders, payments, addresses, stock and devices that a dataset folder's topics carry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import entities, outages, stock
from tidewater.sources.tables import read_table

UTC = dt.timezone.utc


def order_payment_reconciliation(
    spark: SparkSession, tables_dir: str, order_topic: str = "orders_eu", payment_topic: str = "payments"
) -> DataFrame:
    """Find unpaid, overpaid and unknown orders."""
    return entities.order_payments(read_table(spark, tables_dir, "topic_messages"), order_topic, payment_topic)


def address_history(spark: SparkSession, tables_dir: str, topic: str = "cust.address.v1") -> DataFrame:
    """Every address a user has had and when it applied."""
    return entities.address_periods(read_table(spark, tables_dir, "topic_messages"), topic)


def order_delivery_addresses(
    spark: SparkSession, tables_dir: str, order_topic: str = "orders_eu", address_topic: str = "cust.address.v1"
) -> DataFrame:
    """The address each customer had when placing an order, to settle questions about deliveries."""
    return entities.addresses_at_order(read_table(spark, tables_dir, "topic_messages"), order_topic, address_topic)


def device_outages(
    spark: SparkSession,
    tables_dir: str,
    topic: str = "device.telemetry",
    now: dt.datetime = dt.datetime(2026, 11, 1, tzinfo=UTC),
    limit: dt.timedelta = dt.timedelta(hours=24),
) -> DataFrame:
    """When devices fell silent and with what battery level, to tell empty batteries from lost connections."""
    return outages.device_outages(read_table(spark, tables_dir, "topic_messages"), topic, now, limit)


def stock_cover(
    spark: SparkSession,
    tables_dir: str,
    stock_topic: str = "inventory_snapshots",
    order_topic: str = "orders_eu",
    now: dt.datetime = dt.datetime(2026, 11, 1, tzinfo=UTC),
    days: int = 14,
) -> DataFrame:
    """How many days each article's stock lasts at the current rate of orders, to reorder in time."""
    return stock.stock_cover(read_table(spark, tables_dir, "topic_messages"), stock_topic, order_topic, now, days)
