"""Offset ranges, commit maps and cursor arithmetic.

Offsets are 64-bit numbers everywhere.  Raw-table offsets are stored as
decimal text and are compared only after conversion, so ``999 < 2624`` and
values above 2,147,483,647 keep their value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import offset_number
from tidewater.operators.sizing import small_side

#: Most partitions whose offset ranges are written out in a filter, where Parquet
#: scans can use them.  A plan that names more of them gets too deep to run.
LITERAL_PARTITIONS = 32


def offset_ranges(batch: DataFrame, offset: Column | None = None) -> DataFrame:
    """Lowest and highest offset and row count per topic partition of a batch.

    ``offset`` defaults to the batch's ``offset`` column converted to a
    number (raw text or broker long alike).  Rows whose offset is null or
    not a number are not counted.  One aggregation with map-side partial
    aggregation, so a hot partition never reaches one task whole.
    """
    offset = offset_number(F.col("offset").cast("string")) if offset is None else offset
    return (
        batch.select("topic", "partition", offset.alias("offset_num"))
        .where(F.col("offset_num").isNotNull())
        .groupBy("topic", "partition")
        .agg(
            F.min("offset_num").alias("from_offset"),
            F.max("offset_num").alias("till_offset"),
            F.count(F.lit(1)).alias("row_count"),
        )
    )


def _partition_map(value: str) -> Column:
    """Map from partition number as text to ``value``, keys in numeric order."""
    entries = F.array_sort(
        F.collect_list(F.struct(F.col("partition").alias("p"), F.col(value).alias("v")))
    )
    return F.map_from_entries(
        F.transform(entries, lambda e: F.struct(e["p"].cast("string"), e["v"]))
    )


def offset_maps(ranges: DataFrame, product_group: str, now: dt.datetime) -> DataFrame:
    """Fold per-partition ranges into one commit record per topic.

    ``till_offset`` and ``from_offset`` map partition number (decimal text)
    to the highest and lowest offset; both hold exactly the partitions in
    the batch.  ``_id`` is ``<topic>_<group>`` and ``kafka_update_timestamp``
    the run's clock.  The per-topic list is bounded by the topic's partition
    count.
    """
    return ranges.groupBy("topic").agg(
        _partition_map("till_offset").alias("till_offset"),
        _partition_map("from_offset").alias("from_offset"),
    ).select(
        F.concat(F.col("topic"), F.lit("_"), F.lit(product_group)).alias("_id"),
        "till_offset",
        "from_offset",
        F.lit(now).cast("timestamp").alias("kafka_update_timestamp"),
    )


def exploded_cursors(control: DataFrame) -> DataFrame:
    """One row per control and key of its ``till_offset`` map.

    ``partition`` is the key read as an integer; ``from_offset`` and
    ``last_processed_offset`` come from the same key of those maps.
    """
    return control.select(
        "_id",
        "topic_name",
        "product_grp",
        "from_offset",
        "last_processed_offset",
        F.explode("till_offset").alias("pkey", "till_offset"),
    ).select(
        "_id",
        "topic_name",
        "product_grp",
        F.col("pkey").try_cast("int").alias("partition"),
        "till_offset",
        F.try_element_at("from_offset", F.col("pkey")).alias("from_offset"),
        F.try_element_at("last_processed_offset", F.col("pkey")).alias("last_processed_offset"),
    )


def next_start(stored: Column) -> Column:
    """Start offset of the next read: one past a consumed offset, else earliest (-2)."""
    return F.when(stored >= 0, stored + 1).otherwise(F.lit(-2).cast("bigint"))


def legacy_next_start(stored: Column) -> Column:
    """The original rule: a stored 0 stays 0 and any other value gains 1.

    It reads offset 0 twice and maps -3 to -2 (earliest), -2 to -1 (latest)
    and -1 to 0.
    """
    return F.when(stored == 0, F.lit(0).cast("bigint")).otherwise(stored + 1)


def log_partitions(messages: DataFrame) -> DataFrame:
    """Distinct (topic, partition) pairs present in a log, with the first offset."""
    return messages.groupBy("topic", "partition").agg(F.min("offset").alias("first_offset"))


def control_partitions(control: DataFrame, messages: DataFrame) -> DataFrame:
    """Every (control, partition) named by its cursor map or present in its topic's log.

    ``stored_offset`` is the map value, null when the partition is absent
    from the map.  Controls and partitions are metadata-sized; the log side
    is reduced to its partitions before the join.
    """
    keyed = exploded_cursors(control).select(
        "_id", "partition", F.col("till_offset").alias("stored_offset")
    )
    present = log_partitions(messages).select("topic", "partition")
    ctl = small_side(control.select("_id", "topic_name"))
    seen = ctl.join(present, ctl["topic_name"] == present["topic"]).select(
        "_id", "partition"
    )
    return keyed.join(seen, ["_id", "partition"], "full_outer")


def resume_offsets(control: DataFrame, messages: DataFrame) -> DataFrame:
    """Start offsets of each control's next read, new partitions included."""
    return control_partitions(control, messages).select(
        "_id",
        "partition",
        "stored_offset",
        next_start(F.col("stored_offset")).alias("start_offset"),
    )


def broker_start_offsets(control: DataFrame, messages: DataFrame) -> DataFrame:
    """Start offsets of each control as a map that names exactly its topic's partitions.

    Controls whose topic has no partition give no row.
    """
    partitions = messages.select("topic", "partition").distinct()
    controls = small_side(control.select("_id", "topic_name", F.col("till_offset").alias("stored")))
    start = next_start(F.try_element_at("stored", F.col("partition").cast("string")))
    return (
        partitions.join(controls, F.col("topic") == F.col("topic_name"))
        .select("_id", "topic_name", "partition", start.alias("start"))
        .groupBy("_id", "topic_name")
        .agg(_partition_map("start").alias("start_offsets"))
    )


def resume_offsets_legacy(control: DataFrame) -> DataFrame:
    """Start offsets by the original rule, for partitions named in the map only."""
    return exploded_cursors(control).select(
        "_id",
        "partition",
        F.col("till_offset").alias("stored_offset"),
        legacy_next_start(F.col("till_offset")).alias("start_offset"),
    )


def above_cursor(cursors: dict[int, int | None], offset: Column | None = None) -> Column:
    """Literal filter: offsets above each partition's consumed-through offset.

    Partitions without a non-negative cursor keep every message.  Being an
    OR of literal ranges, it is pushed down to Parquet scans.
    """
    offset = F.col("offset") if offset is None else offset
    bounded = {p: c for p, c in cursors.items() if c is not None and c >= 0}
    if not bounded:
        return F.lit(True)
    cond = ~F.col("partition").isin(list(bounded))
    for p, c in sorted(bounded.items()):
        cond = cond | ((F.col("partition") == F.lit(p)) & (offset > F.lit(c)))
    return cond


def before_first(first: dict[int, int], offset: Column) -> Column:
    """Literal filter: offsets below the ``first`` one that each partition still has.

    Partitions that have none keep every message.  Like :func:`above_cursor`,
    it is pushed down to Parquet scans.
    """
    cond = ~F.col("partition").isin(list(first)) if first else F.lit(True)
    for p, kept in sorted(first.items()):
        cond = cond | ((F.col("partition") == F.lit(p)) & (offset < F.lit(kept)))
    return cond


def without_offsets(rows: DataFrame, bounds: dict[int, int], unwanted: Column) -> DataFrame:
    """Rows minus the ``unwanted`` ones, whatever the number of partitions in ``bounds``.

    ``unwanted`` compares an offset with ``_bound``, the value that ``bounds``
    has for the row's partition.  As with literal ranges, other partitions keep
    every row, and rows without an offset are dropped from those in ``bounds``.
    """
    held = rows.sparkSession.createDataFrame(sorted(bounds.items()), "_partition BIGINT, _bound BIGINT")
    dropped = (F.col("partition") == F.col("_partition")) & F.coalesce(unwanted, F.lit(True))
    return rows.where(F.col("partition").isNotNull()).join(F.broadcast(held), dropped, "left_anti")


def rows_above_cursor(rows: DataFrame, cursors: dict[int, int | None], offset: str = "offset") -> DataFrame:
    """Rows above each partition's consumed-through offset, for any number of partitions.

    Few cursors are compared as in :func:`above_cursor`, more are joined.
    """
    bounded = {p: c for p, c in cursors.items() if c is not None and c >= 0}
    if len(bounded) <= LITERAL_PARTITIONS:
        return rows.where(above_cursor(bounded, F.col(offset)))
    return without_offsets(rows, bounded, F.col(offset) <= F.col("_bound"))


def rows_before_first(rows: DataFrame, first: dict[int, int], offset: str = "offset") -> DataFrame:
    """Rows below the ``first`` offset that each partition still has, for any number of partitions."""
    if len(first) <= LITERAL_PARTITIONS:
        return rows.where(before_first(first, F.col(offset)))
    return without_offsets(rows, first, F.col(offset) >= F.col("_bound"))


def cursor_dict(offset_map: dict | None) -> dict[int, int]:
    """A control map as {partition: consumed-through offset} (non-negative only)."""
    out: dict[int, int] = {}
    for key, value in (offset_map or {}).items():
        try:
            part = int(key)
        except (TypeError, ValueError):
            continue
        if value is not None and value >= 0:
            out[part] = int(value)
    return out


def start_dict(offset_map: dict | None) -> dict[int, int]:
    """A control map as {partition: inclusive start offset of the next read}."""
    return {p: c + 1 for p, c in cursor_dict(offset_map).items()}


def merge_cursor_maps(old: Column, new: Column) -> Column:
    """Per-partition maximum of two cursor maps; a cursor never moves back.

    Partitions only in one map keep their value; a null map counts as empty.
    """
    empty = F.create_map().cast("map<string,bigint>")
    return F.map_zip_with(
        F.coalesce(old, empty), F.coalesce(new, empty), lambda _k, a, b: F.greatest(a, b)
    )


def expired_cursors(control: DataFrame, messages: DataFrame) -> DataFrame:
    """Cursors whose next read starts below the first message still kept.

    ``skipped_offsets`` is how many offsets were lost to topic retention.
    """
    cursors = small_side(exploded_cursors(control).where(F.col("till_offset") >= 0))
    firsts = log_partitions(messages)
    joined = cursors.join(
        firsts,
        (cursors["topic_name"] == firsts["topic"]) & (cursors["partition"] == firsts["partition"]),
    )
    start = F.col("till_offset") + 1
    return joined.where(start < F.col("first_offset")).select(
        "_id",
        cursors["partition"],
        start.alias("start_offset"),
        "first_offset",
        (F.col("first_offset") - start).alias("skipped_offsets"),
    )
