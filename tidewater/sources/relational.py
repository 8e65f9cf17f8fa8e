"""Relational and Parquet table reads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet dataset with the schema stored in its files."""
    return spark.read.parquet(path)


def jdbc_bounds(
    spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str]
) -> tuple[int, int] | None:
    """Minimum and maximum of a numeric column, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    split_column: str | None = None,
    num_partitions: int = 8,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read a whole relational table, over parallel connections when split.

    With ``split_column`` the key range (from ``bounds`` or the column's
    minimum and maximum) is cut into ``num_partitions`` strides, one query
    per stride.  Spark's first stride also takes rows whose key is null, so
    every row is read exactly once whatever the split count.
    """
    props = dict(properties)
    if not split_column:
        return spark.read.jdbc(url, table, properties=props)
    if bounds is None:
        bounds = jdbc_bounds(spark, url, table, split_column, props)
    if bounds is None:
        return spark.read.jdbc(url, table, properties=props)
    lower, upper = bounds
    return spark.read.jdbc(
        url,
        table,
        column=split_column,
        lowerBound=lower,
        upperBound=upper + 1,
        numPartitions=max(1, num_partitions),
        properties=props,
    )
