"""Exact duplicates by distributed most-significant-digit radix partitioning.

Texts are split by their bytes from the front.  A digit is a slice of
the normalised text, each four times as long as the one before, so even the
longest text has few of them.  After each digit a group holds the texts that
agree so far; single texts and texts that have ended leave, and only the rest
is split by the next digit.  Texts are equal when every digit is, so no digest
stands for them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stage
from tidewater.operators.sizing import small_side

#: Start (from 1) and size in bytes of every digit: 64, 256, 1024 ... up to the longest possible text.
DIGITS = [(1 + 64 * (4**i - 1) // 3, min(64 * 4**i, 2**31 - 1)) for i in range(14)]


def normalised(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose normalised texts are equal.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row:
    the smallest id of its group, the rows in it and whether this is the row
    that stays.  Null and empty texts are one group.  Rows without an id stay
    only where no row of their group has one; rows repeated with their id are
    all marked alike.
    """
    text = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        normalised(F.col(text_col)).cast("binary").alias("bytes"),
    )
    # one column per digit, so that each pass reads only its own
    table = stage(
        text.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.octet_length("bytes").alias("size"),
            F.sha2("bytes", 256).alias("text_sha256"),
            *[F.substring("bytes", *d).alias(f"digit_{i}") for i, d in enumerate(DIGITS)],
        ),
        "radix-digits",
    )

    final, rest = [], None
    for i, (start, size) in enumerate(DIGITS):
        rows = table.select(
            "row", "doc_id", F.col(f"digit_{i}").alias("digit"), (F.col("size") < start + size).alias("ended")
        )
        rows = rows.join(small_side(rest), "row") if rest else rows.withColumn("group", F.lit(0).cast("long"))
        key = ["group", "digit", "ended"]
        # written, so that the join below sees two plain tables and can split a large group
        groups = stage(
            rows.groupBy(key)
            .agg(
                F.min("row").alias("next"),
                F.min("doc_id").alias("keep_id"),
                F.count(F.lit(1)).alias("group_size"),
            )
            .where("group_size > 1"),
            "radix-groups",
        )
        split = stage(
            rows.join(groups, key).select(
                "row", "ended", F.col("next").alias("group"), "keep_id", "group_size"
            ),
            "radix-rows",
        )
        final.append(split.where("ended").select("row", "keep_id", "group_size"))
        rest = split.where("not ended").select("row", "group")
        if rest.isEmpty():
            break

    copies = reduce(DataFrame.unionByName, final)
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (
        table.select("row", "doc_id", "text_sha256")
        .join(copies, "row", "left")
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
            F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
            "text_sha256",
        )
    )
