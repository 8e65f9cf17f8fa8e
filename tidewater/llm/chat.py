"""Conversations as training examples, one for each assistant turn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A turn reads ``<turn ROLE>TEXT</turn>`` and a line end.
OPEN, CLOSE = "<turn ", "</turn>\n"


def _escaped(text: Column) -> Column:
    """``text`` without ``<`` or ``>``; every backslash is followed by s, l or g."""
    for plain, code in (("\\", "\\s"), ("<", "\\l"), (">", "\\g")):
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    """The text that was escaped for the template."""
    for plain, code in ((">", "\\g"), ("<", "\\l"), ("\\", "\\s")):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def chat_examples(conversations: DataFrame, target: str = "assistant") -> DataFrame:
    """Expand every ``target`` turn into an example with all turns before it as context.

    Takes ``conv_id, turn, role, text``.  Returns ``conv_id, example, text,
    loss_start, loss_end``: the formatted turns up to the reply, and the code
    points of the reply in them, the only ones to train on.  A conversation
    that does not end with a reply has one more example with all its turns and
    nothing to train on, so that no turn is missing from the output.

    Turns are ordered by ``turn``, then role and text; a null turn comes
    first, a null role or text is empty.  Repeated rows are repeated turns.
    Rows without a ``conv_id`` are one conversation.  A conversation is put
    together in one task, as every example of it is one text.
    """
    turns = conversations.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        _escaped(F.coalesce("text", F.lit(""))).alias("text"),
    ).withColumn("shown", F.concat(F.lit(OPEN), _escaped(F.col("role")), F.lit(">"), "text", F.lit(CLOSE)))
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.select(
        "conv_id",
        "shown",
        "role",
        F.row_number().over(so_far).alias("nth"),
        F.length("text").alias("size"),
        F.sum(F.length("shown")).over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias("end"),
    )
    whole = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("nth", "role", "size", "end", "shown"))).alias("turns")
    )
    is_reply = F.col("of.role") == target
    return (
        whole.select(
            "conv_id",
            F.array_join("turns.shown", "").alias("all"),
            F.size("turns").alias("n"),
            F.explode(F.transform("turns", lambda t: t.dropFields("shown"))).alias("of"),
        )
        .where(is_reply | (F.col("of.nth") == F.col("n")))
        .select(
            "conv_id",
            F.col("of.nth").alias("example"),
            F.substring("all", F.lit(1), F.col("of.end").cast("int")).alias("text"),
            (F.col("of.end") - len(CLOSE) - F.when(is_reply, F.col("of.size")).otherwise(0)).alias("loss_start"),
            (F.col("of.end") - len(CLOSE)).alias("loss_end"),
        )
    )


def read_examples(examples: DataFrame) -> DataFrame:
    """What :func:`chat_examples` wrote, read back from its texts.

    Returns per conversation ``turns`` (role and text of each), ``replies``
    (all text to train on, in order) and ``formatted_chars`` (characters of
    all its examples).
    """
    reply = F.substring("text", F.col("loss_start").cast("int") + 1, (F.col("loss_end") - F.col("loss_start")).cast("int"))
    found = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("longest"),
        F.array_sort(F.collect_list(F.struct("example", reply.alias("text")))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    parts = F.slice(F.split("longest", OPEN), F.lit(2), F.size(F.split("longest", OPEN)))
    return found.select(
        "conv_id",
        F.transform(
            parts,
            lambda part: F.struct(
                unescaped(F.substring_index(part, ">", 1)).alias("role"),
                unescaped(F.substring_index(F.substring_index(part, "<", 1), ">", -1)).alias("text"),
            ),
        ).alias("turns"),
        unescaped(F.array_join("replies.text", "")).alias("replies"),
        "formatted_chars",
    )
