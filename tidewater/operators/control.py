"""Control documents: validation, lookup, seeding and offset commits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import is_blank
from tidewater.operators.offsets import merge_cursor_maps
from tidewater.schemas import CONTROL_COLUMNS

#: Problem codes reported by :func:`control_problems`, in check order.
PROBLEMS = (
    "blank_topic",
    "blank_group",
    "blank_brokers",
    "bad_table_name",
    "blank_table_path",
    "key_mismatch",
    "bad_retention",
    "bad_offset_map",
)


class ControlLookupError(LookupError):
    """No control document, or more than one, matches a topic and group."""


def table_name_ok(name: F.Column) -> F.Column:
    """``database.table``: exactly two non-empty parts joined by one dot."""
    return F.coalesce(name.rlike(r"^[^.]+\.[^.]+$"), F.lit(False))


def problem_codes() -> F.Column:
    """Array of the problem codes of a control document row (empty when clean)."""
    key = F.concat(F.col("topic_name"), F.lit("_"), F.col("product_grp"))
    checks = [
        ("blank_topic", is_blank(F.col("topic_name"))),
        ("blank_group", is_blank(F.col("product_grp"))),
        ("blank_brokers", is_blank(F.col("brokers"))),
        ("bad_table_name", ~table_name_ok(F.col("raw_table_name"))),
        ("blank_table_path", is_blank(F.col("raw_table_path"))),
        ("key_mismatch", ~F.col("_id").eqNullSafe(key)),
        (
            "bad_retention",
            F.col("raw_table_retention").isNotNull() & (F.col("raw_table_retention") < 1),
        ),
        (
            "bad_offset_map",
            F.coalesce(
                F.exists(F.map_keys("till_offset"), lambda k: ~k.rlike(r"^[0-9]+$")),
                F.lit(False),
            ),
        ),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]))


def control_problems(control: DataFrame) -> DataFrame:
    """One row per control ``_id`` and problem found; clean controls give none."""
    return control.select("_id", F.explode(problem_codes()).alias("problem"))


def find_control(control: DataFrame, topic: str, group: str) -> DataFrame:
    """The control whose ``topic_name`` and ``product_grp`` equal the arguments.

    A document whose ``_id`` is ``<topic>_<group>`` but whose fields differ
    (``a_b`` + ``c`` against ``a`` + ``b_c``) does not match.
    """
    return control.where((F.col("topic_name") == F.lit(topic)) & (F.col("product_grp") == F.lit(group)))


def lookup_control(control: DataFrame, topic: str, group: str, with_problems: bool = False) -> dict:
    """The single matching control document as a dict; error if none or several.

    With ``with_problems`` the dict also carries ``_problems``, the document's
    problem codes, computed in the same query.
    """
    matched = find_control(control, topic, group)
    if with_problems:
        matched = matched.withColumn("_problems", problem_codes())
    rows = matched.limit(2).collect()
    if len(rows) != 1:
        raise ControlLookupError(
            f"{len(rows) or 'no'} control documents for topic {topic!r} and group {group!r}"
        )
    return rows[0].asDict(recursive=True)


def committed_control(control: DataFrame, topic: str, group: str) -> DataFrame:
    """The whole matching control document as a one-row DataFrame (checked)."""
    lookup_control(control, topic, group)
    return find_control(control, topic, group)


def commit_ranges(control_row: DataFrame, ranges: DataFrame, now: dt.datetime) -> DataFrame:
    """Control document after committing a batch's per-partition ranges.

    ``till_offset`` becomes the per-partition maximum of the old map and the
    batch, so idle partitions keep their cursor and no cursor moves back;
    ``from_offset`` holds exactly the batch's partitions; every other field
    is kept.  Offsets stay 64-bit.  The ranges are folded per topic and
    joined to the control on its topic (an equi-join, no cross product).
    """
    folded = ranges.groupBy(F.col("topic").alias("_topic")).agg(
        F.map_from_entries(
            F.transform(
                F.array_sort(F.collect_list(F.struct("partition", "till_offset"))),
                lambda e: F.struct(e["partition"].cast("string"), e["till_offset"]),
            )
        ).alias("new_till"),
        F.map_from_entries(
            F.transform(
                F.array_sort(F.collect_list(F.struct("partition", "from_offset"))),
                lambda e: F.struct(e["partition"].cast("string"), e["from_offset"]),
            )
        ).alias("new_from"),
    )
    updated = control_row.join(folded, control_row["topic_name"] == folded["_topic"])
    return updated.select(
        *[
            merge_cursor_maps(F.col("till_offset"), F.col("new_till")).alias("till_offset")
            if c == "till_offset"
            else F.col("new_from").alias("from_offset")
            if c == "from_offset"
            else F.lit(now).cast("timestamp").alias(c)
            if c == "kafka_update_timestamp"
            else F.col(c)
            for c in CONTROL_COLUMNS
        ]
    )


def seed_controls(
    partitions: DataFrame,
    existing: DataFrame,
    group: str,
    table_name: str,
    table_path: str,
    retention: int,
    now: dt.datetime,
) -> DataFrame:
    """Control documents that read every topic of ``partitions`` from the start.

    ``partitions`` holds (topic, partition) pairs.  Each document maps every
    partition to ``from_offset`` 0 and ``till_offset`` -3 (nothing consumed);
    brokers come from the topic's ``ETL`` control when there is one.
    """
    maps = partitions.groupBy("topic").agg(
        F.array_sort(F.collect_set("partition")).alias("parts")
    )
    brokers = existing.where(F.col("product_grp") == F.lit("ETL")).groupBy("topic_name").agg(
        F.max("brokers").alias("brokers")
    )
    keyed = maps.join(brokers, maps["topic"] == brokers["topic_name"], "left")
    parts_text = F.transform(F.col("parts"), lambda p: p.cast("string"))
    stamp = F.lit(now).cast("timestamp")
    return keyed.select(
        F.concat(F.col("topic"), F.lit("_" + group)).alias("_id"),
        F.col("topic").alias("topic_name"),
        F.lit(group).alias("product_grp"),
        F.map_from_arrays(parts_text, F.transform(F.col("parts"), lambda _p: F.lit(0).cast("bigint"))).alias("from_offset"),
        F.map_from_arrays(parts_text, F.transform(F.col("parts"), lambda _p: F.lit(-3).cast("bigint"))).alias("till_offset"),
        F.col("brokers"),
        F.lit(table_name).alias("raw_table_name"),
        F.lit(table_path).alias("raw_table_path"),
        F.lit(retention).cast("int").alias("raw_table_retention"),
        F.lit(None).cast("map<string,bigint>").alias("last_processed_offset"),
        stamp.alias("kafka_update_timestamp"),
        stamp.alias("processed_update_timestamp"),
    )


def controls_from_audit(runs: DataFrame) -> DataFrame:
    """Control documents as the audit records of their ingest runs leave them.

    ``till_offset`` is the highest offset ever committed per partition,
    ``from_offset`` the lowest one of the latest run.  Table name and path
    come from the latest run that has them.  Repeated records change nothing.
    """
    keys = ["_id", "topic_name", "product_grp"]
    empty = F.create_map().cast("map<string,bigint>")
    bounds = F.map_zip_with(
        F.coalesce("from_offset", empty), F.coalesce("till_offset", empty),
        lambda _p, low, high: F.struct(low.alias("low"), high.alias("high")),
    )
    # counted backwards, so that the smallest struct is the latest run's
    age = -F.unix_micros("job_start_time")

    def latest(value: str) -> F.Column:
        return F.min(F.when(F.col(value).isNotNull(), F.struct("age", F.col(value).alias("value"))))

    parts = (
        runs.select(F.col("batch_ctrl_key").alias("_id"), "topic_name", "product_grp", age.alias("age"),
                    "kafka_update_timestamp", "raw_table_name", "raw_table_path",
                    F.explode_outer(bounds).alias("part", "bound"))
        .select("*", "bound.*")
        .groupBy(*keys, "part")
        .agg(F.min("age").alias("age"), F.max("kafka_update_timestamp").alias("committed"),
             latest("raw_table_name").alias("name"), latest("raw_table_path").alias("path"),
             latest("low").alias("low"), F.max("high").alias("high"))
    )
    whole = parts.groupBy(*keys).agg(
        F.min("age").alias("age"), F.max("committed").alias("kafka_update_timestamp"),
        F.min("name").alias("name"), F.min("path").alias("path"),
        F.collect_list(F.when(F.col("part").isNotNull(), F.struct("part", "low", "high"))).alias("parts"),
    )
    newest = F.filter("parts", lambda p: p["low"]["age"] == F.col("age"))
    reached = F.filter("parts", lambda p: p["high"].isNotNull())
    return whole.select(
        *keys,
        F.map_from_entries(F.transform(newest, lambda p: F.struct(p["part"], p["low"]["value"]))).alias("from_offset"),
        F.map_from_entries(F.transform(reached, lambda p: F.struct(p["part"], p["high"]))).alias("till_offset"),
        F.col("name.value").alias("raw_table_name"),
        F.col("path.value").alias("raw_table_path"),
        "kafka_update_timestamp",
    )


def replace_by_id(current: DataFrame, documents: DataFrame, key: str = "_id") -> DataFrame:
    """Replace whole documents with the same key, insert the others."""
    kept = current.join(documents.select(key), key, "left_anti")
    return kept.unionByName(documents.select(*current.columns))


def merge_fields(current: DataFrame, updates: DataFrame, key: str = "_id") -> DataFrame:
    """Overwrite only the columns ``updates`` supplies, or insert new keys.

    Columns absent from ``updates`` keep their stored values; a supplied
    column overwrites even with null (the update row's presence decides).
    """
    supplied = [c for c in updates.columns if c != key]
    upd = updates.select(key, F.lit(True).alias("_present"), *[F.col(c).alias(f"_new_{c}") for c in supplied])
    joined = current.join(upd, key, "full_outer")
    out = []
    for c in current.columns:
        if c == key:
            out.append(F.col(key))
        elif c in supplied:
            out.append(F.when(F.col("_present"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
