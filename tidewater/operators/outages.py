"""Periods in which a device sent nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.payload import VALID, json_number, json_text
from tidewater.functions.text import is_blank, normal_form
from tidewater.operators.entities import parsed_messages


def device_outages(log: DataFrame, topic: str, now: dt.datetime, limit: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Silences of more than ``limit`` between a device's readings, or from its last one until ``now``.

    ``silent_until`` is null for a silence that still lasts.  ``battery`` is
    the level that the last reading before the silence reported.  Readings
    count by their own time, so a late one shortens, splits or removes the
    silence it falls into.

    Time is cut into spans of ``limit``.  No silence fits into one span, so
    each device's first and last reading per span are enough: a busy device is
    reduced to one row a span before anything is sorted by device.
    """
    device = json_text(F.col("payload.deviceId"))
    micros = limit // dt.timedelta(microseconds=1)
    spans = (
        parsed_messages(log, topic, ("deviceId", "battery"))
        .where((F.col("status") == VALID) & ~is_blank(device))
        .groupBy(normal_form(device).alias("device_id"), F.floor(F.unix_micros("timestamp") / micros).alias("span"))
        .agg(
            F.min("timestamp").alias("first_at"),
            F.max(
                F.struct("timestamp", "partition", "offset", json_number(F.col("payload.battery")).alias("battery"))
            ).alias("last"),
        )
    )
    by_time = Window.partitionBy("device_id").orderBy("span")
    silences = spans.select(
        "device_id",
        F.col("last.timestamp").alias("silent_from"),
        F.lead("first_at").over(by_time).alias("silent_until"),
        "last.battery",
    )
    silent = F.unix_micros(F.coalesce("silent_until", F.lit(now).cast("timestamp"))) - F.unix_micros("silent_from")
    return silences.where(silent > micros).select(
        "device_id",
        "silent_from",
        "silent_until",
        F.floor(silent / 1_000_000).alias("silent_seconds"),
        "battery",
    )
