"""Expressions over partition-keyed offset maps and record lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def cursor_value(offset_map: Column, partition: Column) -> Column:
    """The consumed-through offset a map holds for a partition.

    Map keys are partition numbers written as decimal text.  A null map, a
    missing key or a negative value (nothing consumed yet) all give null,
    which callers read as "from the first message".
    """
    value = F.try_element_at(offset_map, partition.cast("string"))
    return F.when(value >= 0, value)


def hashable(column: Column) -> Column:
    """A groupable stand-in for a map column: its entries sorted by key.

    Spark cannot group or de-duplicate on map columns; two equal maps give
    equal sorted entry arrays.
    """
    return F.array_sort(F.map_entries(column))


def name_value_pairs(pairs: Sequence[tuple[str, Column]]) -> Column:
    """``array<struct<name, value>>`` from (name, value) pairs, in order."""
    return F.array(
        *[
            F.struct(F.lit(name).alias("name"), value.cast("string").alias("value"))
            for name, value in pairs
        ]
    )
