"""Secrets in texts, and credentials whose parts lie apart.

Some strings are secrets on their own.  Others, such as a bare key or a
service address, only matter beside the parts they are used with, and are
reported only when those occur close by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.staging import stage
from tidewater.operators.sizing import small_side

#: Kind, pattern, group whose length counts and its least length.
STRONG = [
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
#: Parts that are reported only beside complementary ones.
WEAK = [
    ("login", r"""(?i:user|username|login|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]+""", 0, 1),
    ("key", r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
    ("endpoint", r"""[a-z][a-z0-9+.-]{1,20}://[^\x20\x09-\x0D"'<>]+""", 0, 1),
]
KINDS = [kind for kind, *_ in STRONG + WEAK]
#: The part of a credential that each kind can be.
ROLES = {"access": "identifier", "login": "identifier", "assign": "secret", "key": "secret", "endpoint": "endpoint"}
#: Roles that must occur within the scope of a weak part for it to be reported.
NEEDS = {"login": ["secret", "endpoint"], "key": ["identifier"], "endpoint": ["identifier", "secret"]}


def _lengths(texts: Column) -> Column:
    return F.transform(texts, F.length)


def _matches(text: Column, pattern: str, group: int) -> Column:
    """Lengths of the matches of ``pattern``, of ``group`` in them and of the gaps before them."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    inner = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    zipped = F.arrays_zip(
        _lengths(F.slice(F.split(text, pattern, -1), 1, F.size(whole))).alias("gap"),
        _lengths(whole).alias("size"),
        _lengths(inner).alias("inner"),
    )
    return F.when(F.regexp(text, F.lit(pattern)), zipped)


def _linked(spans: DataFrame, scope: int) -> DataFrame:
    """The weak ``spans`` that have each role they need within ``scope`` code points.

    An interval join over cells of ``scope`` code points: each cell keeps the
    first and last start of each role, which is enough to tell whether a span
    in the same or a neighbouring cell has one in reach.  A span meets at most
    three cells, however many parts a text has.
    """
    role = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])[F.col("kind")]
    cells = (
        spans.withColumn("role", role)
        .where("role IS NOT NULL")
        .groupBy("row", F.floor(F.col("start") / scope).alias("cell"), "role")
        .agg(F.min("start").alias("first"), F.max("start").alias("last"))
    )
    cell = F.floor(F.col("start") / scope)
    weak = spans.where(F.col("kind").isin([kind for kind, *_ in WEAK])).withColumn(
        "cell", F.explode(F.array(cell - 1, cell, cell + 1))
    )
    near = (
        weak.join(cells, ["row", "cell"])
        .where((F.col("first") <= F.col("start") + scope) & (F.col("last") >= F.col("start") - scope))
        .groupBy("row", "kind", "start", "end")
        .agg(F.collect_set("role").alias("near"))
    )
    needs = F.create_map(
        *[x for kind, roles in NEEDS.items() for x in (F.lit(kind), F.array(*map(F.lit, roles)))]
    )[F.col("kind")]
    return near.where(F.size(F.array_except(needs, "near")) == 0).drop("near")


def find_secrets(
    docs: DataFrame, scope: int = 400, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: ``start, kind, end`` of each secret.

    Spans are in code points with an exclusive end, ordered by start, then in
    the order of :data:`KINDS`.  The matches of one kind never overlap, those
    of different kinds may.  Null and empty texts have no spans.
    """
    return _spans(docs, F.col(id_col).cast("long").alias("doc_id"), F.col(text_col), scope)


def _spans(docs: DataFrame, key: Column, text: Column, scope: int) -> DataFrame:
    """The ``spans`` of every row beside its ``key``, which needs not be unique."""
    text = F.coalesce(text, F.lit(""))
    found = stage(
        docs.select(
            key,
            F.monotonically_increasing_id().alias("row"),
            *[_matches(text, pattern, group).alias(kind) for kind, pattern, group, _ in STRONG + WEAK],
        ),
        "secret-matches",
    )
    least = F.create_map(*[F.lit(x) for kind, _, _, size in STRONG + WEAK for x in (kind, size)])
    # a match starts after all gaps and matches before it
    before = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    matches = found.select(
        "row",
        F.explode(F.map_from_arrays(F.array(*map(F.lit, KINDS)), F.array(*KINDS))).alias("kind", "matches"),
    ).select("row", "kind", F.posexplode("matches").alias("nth", "match"))
    end = F.sum(F.col("match.gap") + F.col("match.size")).over(before)
    spans = stage(
        matches.select("row", "kind", "match", end.alias("end"))
        .where(F.col("match.inner") >= least[F.col("kind")])
        .select("row", "kind", (F.col("end") - F.col("match.size")).alias("start"), "end"),
        "secret-spans",
    )
    strong = spans.where(F.col("kind").isin([kind for kind, *_ in STRONG]))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    listed = (
        strong.unionByName(_linked(spans, scope))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("start", order.alias("rank"), "kind", "end"))).alias("spans"))
    )
    return (
        found.select(found.columns[0], "row")
        .join(listed, "row", "left")
        .select(found.columns[0], F.coalesce("spans", F.array().cast(listed.schema["spans"].dataType)).alias("spans"))
    )


def redact(docs: DataFrame, mask: str = "[secret]", text_col: str = "text", scope: int = 400) -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mask``; all else stays.

    Overlapping spans become one ``mask``.  Spans follow from the text alone, so
    they are matched to rows by a digest of it, and ids play no part.
    """
    digest = F.sha2(F.col(text_col), 256)
    found = _spans(docs, digest.alias("digest"), F.col(text_col), scope).where(F.size("spans") > 0)
    found = stage(found.dropDuplicates(["digest"]).toDF("_secret_id", "_secret_spans"), "secrets")
    text = F.col(text_col)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] < done["at"], done["text"])
            .otherwise(F.concat(done["text"], gap, F.lit(mask)))
            .alias("text"),
        )

    clean = F.aggregate(
        "_secret_spans",
        start,
        step,
        lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))),
    )
    return docs.join(small_side(found), digest == F.col("_secret_id"), "left").select(
        *[
            F.when(F.col("_secret_id").isNull(), text).otherwise(clean).alias(c) if c == text_col else F.col(c)
            for c in docs.columns
        ]
    )
