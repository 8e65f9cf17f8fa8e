"""Relational table export to Parquet, and refreshes of the exported copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import run_folder
from tidewater.sinks.versioned import VersionedTable
from tidewater.sources.relational import parquet_scan
from tidewater.sources.tables import read_table


def export_parquet(table: DataFrame, target: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``table`` to a Parquet folder and return the rows read back.

    By default an existing folder is an error, so a second export fails and
    leaves the first untouched.  Column names and types (decimal precision
    and scale included) are kept as they are.
    """
    table.write.mode(mode).parquet(target)
    return parquet_scan(table.sparkSession, target)


def relational_export_parquet(
    spark: SparkSession, tables_dir: str, target: str | None = None
) -> DataFrame:
    """Copy the staff table (``workers``) to a new Parquet folder.

    The source is any DataFrame of the relational table: a ``jdbc_scan`` in
    production, the dataset folder's Parquet copy here.
    """
    return export_parquet(read_table(spark, tables_dir, "workers"), target or run_folder(spark, "export"))


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows added, changed or removed between two states of a table.

    ``key`` is unique and never null in both.  ``changed_columns`` names the
    differing columns of an updated row in table order; two nulls are equal.
    A column that one state lacks counts as null there.
    """
    columns = [c for c in dict.fromkeys([*after.columns, *before.columns]) if c != key]

    def side(rows: DataFrame, name: str) -> DataFrame:
        present = set(rows.columns)
        values = [(F.col(f"`{c}`") if c in present else F.lit(None)).alias(c) for c in columns]
        return rows.select(F.col(f"`{key}`").alias(key), F.struct(F.lit(True).alias("present"), *values).alias(name))

    old, new = F.col("_old"), F.col("_new")
    differing = F.array_compact(F.array(*(F.when(~old[c].eqNullSafe(new[c]), F.lit(c)) for c in columns)))
    change = F.when(old.isNull(), F.lit("inserted")).when(new.isNull(), F.lit("deleted")).otherwise(F.lit("updated"))
    return (
        side(before, "_old").join(side(after, "_new"), key, "full_outer")
        .select(key, change.alias("change"), F.when(old.isNotNull() & new.isNotNull(), differing).alias("changed_columns"))
        .where("changed_columns IS NULL OR size(changed_columns) > 0")
    )


def refresh_copy(source: DataFrame, copy: VersionedTable, key: str) -> DataFrame:
    """Bring the exported ``copy`` up to date with ``source`` and report the changes.

    The source is read once: what is compared with the earlier copy is the new
    one.  A refresh that fails leaves the earlier copy current.
    """
    before = copy.read() if copy.exists() else source.limit(0)
    copy.write(source)
    return table_changes(before, copy.read(), key)
