"""Read-side jobs of downstream consumers over the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import consumers
from tidewater.sources.tables import read_table


def consumer_read(
    control: DataFrame,
    acks: DataFrame | None,
    raw: DataFrame,
    control_id: str,
    consumer: str | None,
) -> DataFrame:
    """Rows a consumer has not processed yet, up to the committed cursor.

    ``consumer=None`` is the default consumer (the control's
    ``last_processed_offset``); a name uses its latest acknowledgements.
    Nothing is written: reading never moves a cursor.
    """
    row = control.where(F.col("_id") == F.lit(control_id))
    bounds = consumers.read_bounds(row, acks, consumer)
    return consumers.incremental_rows(raw, bounds)


def raw_consume_incremental(
    spark: SparkSession,
    tables_dir: str,
    control_id: str = "orders_eu_ETL",
    consumer: str | None = "fraud_scoring",
) -> DataFrame:
    """Raw rows landed after a consumer's cursor, up to the committed cursor."""
    return consumer_read(
        read_table(spark, tables_dir, "offset_control"),
        read_table(spark, tables_dir, "consumer_acks"),
        read_table(spark, tables_dir, "raw_landing"),
        control_id,
        consumer,
    )


def downstream_consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed raw messages each named consumer has not acknowledged."""
    return consumers.downstream_lag(
        read_table(spark, tables_dir, "consumer_acks"),
        read_table(spark, tables_dir, "raw_landing"),
        read_table(spark, tables_dir, "offset_control"),
    )


def ack_cursor_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acknowledgements that moved a consumer's cursor backwards."""
    return consumers.cursor_resets(read_table(spark, tables_dir, "consumer_acks"))


def consumer_catchup_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours each named consumer needs to catch up at its recent pace."""
    return consumers.catchup_estimate(
        read_table(spark, tables_dir, "consumer_acks"),
        read_table(spark, tables_dir, "raw_landing"),
        read_table(spark, tables_dir, "offset_control"),
    )
