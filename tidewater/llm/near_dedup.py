"""Near duplicates: MinHash buckets, links confirmed on full sets.

Buckets propose star-shaped candidates first.  What these leave apart inside a
bucket is settled by an exact join on the rarest shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import binary_array, text_slices, value_bytes
from tidewater.llm.components import connected_components
from tidewater.llm.shingles import BANDS, band_hashes, shingle_sets
from tidewater.llm.staging import stage
from tidewater.operators.sizing import small_side

#: Different centres that the bands of one round give to a large group.
ORDERS = 5
#: Leading bits of a shingle that choose the counter for how common it is.
COUNTER_BITS = 20
#: Length of a set's parity marks, in words of 64 bits.
MARKS = 4


def _sketches(texts: DataFrame, words: int) -> DataFrame:
    """Size, digest and band hashes of each text's shingle set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            shingles, ends = shingle_sets(batch.column(1), words)
            bands = band_hashes(shingles, ends).view(np.int64)
            starts = np.append(0, ends)
            digests = [
                hashlib.blake2b(shingles[a:b], digest_size=16).digest() for a, b in zip(starts, ends)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.diff(starts)),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(ends) + 1) * BANDS, pa.int32()), pa.array(bands.ravel())
                    ),
                ],
                names=["doc_id", "n_shingles", "digest", "bands"],
            )

    schema = "doc_id BIGINT, n_shingles BIGINT, digest BINARY, bands ARRAY<BIGINT>"
    return texts.mapInArrow(sketch, schema)


def _sets(texts: DataFrame, words: int) -> DataFrame:
    """The full shingle set of each text, as ascending 64-bit hashes."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            shingles, ends = shingle_sets(batch.column(1), words)
            sets = binary_array(shingles, np.append(0, ends * 8))
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], names=["doc_id", "shingles"])

    return texts.mapInArrow(build, "doc_id BIGINT, shingles BINARY")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``centre``, ``member``) whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 2):
            keep = []
            for one, other in zip(*(batch.column(i).to_pylist() for i in (2, 3))):
                one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # only the sets in question move, and a centre's set joins last, so that it
    # is sent once and not once per member
    members = sets.withColumnRenamed("doc_id", "member").join(small_side(pairs), "member")
    centres = sets.withColumnRenamed("doc_id", "centre").join(
        small_side(pairs.select("centre").distinct()), "centre"
    )
    both = members.withColumnRenamed("shingles", "of_member").join(centres, "centre").select(
        F.col("centre").alias("a"), F.col("member").alias("b"), "of_member", "shingles"
    )
    return both.mapInArrow(compare, "a BIGINT, b BIGINT")


def _parity_marks(shingles: np.ndarray) -> np.ndarray:
    """For each of some groups of shingles, whether the set has an odd number of them.

    A shingle that only one of two sets has changes one mark, so the marks in
    which two sets differ are never more than the shingles in which they do.
    """
    odd = np.bincount((shingles & np.uint64(64 * MARKS - 1)).astype(np.int64), minlength=64 * MARKS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _commonness(sets: DataFrame) -> np.ndarray:
    """How many shingles of ``sets`` fall on each counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in text_slices(batches):
            shingles = value_bytes(batch.column(1)).view(np.uint64)
            np.add.at(total, (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["counter", "n"])

    counted = sets.mapInArrow(count, "counter BIGINT, n BIGINT").groupBy("counter").agg(F.sum("n").alias("n"))
    found, total = counted.toArrow(), np.zeros(1 << COUNTER_BITS, np.int64)
    total[found["counter"].to_numpy()] = found["n"].to_numpy()
    return total


def _sharing_rare(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of ``apart`` (``member``, ``component``) that can be similar across components.

    With the shingles of all sets in one order, rarest first, the first one
    that two similar sets share has at least as many after it in both as they
    must share besides.  So it lies among the first few of each set, and the
    join needs only those.  The counters just choose the order: whatever they
    hold, no similar pair is missed.  Texts from one template may have no rare
    shingles; there, the parity marks rule out nearly all pairs inside the join.
    """
    own = stage(sets.join(small_side(apart.withColumnRenamed("member", "doc_id")), "doc_id"), "apart-sets")
    common, marked = _commonness(own), [f"mark{i}" for i in range(MARKS)]

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            places, picked, sizes, marks = [], [], [], []
            for raw in batch.column(1).to_pylist():
                shingles = np.frombuffer(raw, np.uint64)
                n = common[(shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                order = np.argsort(n, kind="stable")[: len(shingles) - -(-percent * len(shingles) // 100) + 1]
                place = np.flatnonzero(n[order] > 1)
                places.append(place)
                picked.append(shingles[order[place]].view(np.int64))
                sizes.append(len(shingles))
                marks.append(_parity_marks(shingles))
            rows = np.repeat(np.arange(len(sizes)), [len(p) for p in places])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(picked)),
                    batch.column(0).take(pa.array(rows)),
                    batch.column(2).take(pa.array(rows)),
                    pa.array(np.array(sizes)[rows]),
                    pa.array(np.array(sizes)[rows] - np.concatenate(places)),
                    *(pa.array(mark) for mark in np.stack(marks)[rows].T),
                ],
                names=["shingle", "member", "component", "size", "rest", *marked],
            )

    # rest: the shingle itself and all after it
    schema = "shingle BIGINT, member BIGINT, component BIGINT, size BIGINT, rest BIGINT"
    schema += "".join(f", {name} BIGINT" for name in marked)
    rare = stage(own.select("doc_id", "shingles", "component").mapInArrow(rarest, schema), "rare")
    # a component at a time, since a common shingle may have very many
    groups = (
        rare.groupBy("shingle", "component")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("shingle")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max_by("component", "n").alias("main"))
    )
    rare = stage(
        rare.join(stage(groups.where("low < high").select("shingle", "main"), "rare-groups"), "shingle").select(
            *rare.columns, (F.col("component") == F.col("main")).alias("in_main")
        ),
        "rare-shared",
    )
    # the smaller of two similar sets has the shared shingle even earlier
    small = rare.where((100 + percent) * F.col("rest") >= 2 * percent * F.col("size")).alias("small")
    large = rare.alias("large")
    differing = reduce(
        Column.__add__, (F.bit_count(F.col(f"small.{m}").bitwiseXOR(F.col(f"large.{m}"))) for m in marked)
    )
    similar = (
        (F.col("small.component") != F.col("large.component"))
        & (F.struct("small.size", "small.member") < F.struct("large.size", "large.member"))
        & (
            (100 + percent) * F.least("small.rest", "large.rest")
            >= percent * (F.col("small.size") + F.col("large.size"))
        )
        & ((100 + percent) * differing <= (100 - percent) * (F.col("small.size") + F.col("large.size")))
    )

    def across(small: DataFrame, large: DataFrame) -> DataFrame:
        same = F.col("small.shingle") == F.col("large.shingle")
        return small.join(large, same & similar).select(
            F.col("small.member").alias("centre"), F.col("large.member").alias("member")
        )

    # a shingle's largest component never meets itself
    return across(small, large.where("NOT in_main")).unionByName(
        across(small.where("NOT in_main"), large.where("in_main"))
    ).distinct()


def near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Components of documents whose shingle sets are similar.

    Two documents are linked when 100 times the shingles they share is at
    least ``percent`` times all their shingles.  Returns ``doc_id, n_shingles,
    component_id, kept`` for every row: the smallest id that links lead to,
    and whether it is the row's own.  Null and empty texts are linked with
    nothing.  Rows without an id are linked with nothing either.

    Documents with equal sets are one class from the start, so copies cost
    nothing further.  Classes that share a bucket are compared with the
    bucket's centres only: the smallest id, and one more by an order that
    differs between bands.  Buckets that still hold several components are
    compared with other centres while a tenth of these pairs are links.  Then all
    pairs of their members that lie in different components and share enough
    of their rarest shingles are compared, so similar documents that share a
    bucket always end in one component.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stage(_sketches(texts, words), "sketches")
    filled = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stage(
        filled.groupBy("digest").agg(
            F.min("doc_id").alias("member"),
            F.count(F.lit(1)).alias("copies"),
            F.first("n_shingles").alias("size"),
            F.first("bands").alias("bands"),
        ),
        "classes",
    )
    in_buckets = classes.select("member", "size", F.posexplode("bands").alias("band", "bucket"))
    shared = in_buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = stage(in_buckets.join(stage(shared.select("bucket"), "buckets"), "bucket"), "buckets")

    candidates = buckets.select(F.col("member").alias("doc_id")).distinct()
    sets = stage(_sets(texts.join(small_side(stage(candidates, "candidates")), "doc_id"), words), "sets")

    links, labels, turn, paying = None, None, 0, True
    while True:
        rows = buckets.withColumn("component", F.col("member"))
        if labels:
            known = labels.select(F.col("node").alias("member"), F.col("component").alias("low"))
            rows = buckets.join(small_side(known), "member", "left").withColumn(
                "component", F.coalesce("low", "member")
            )
        order = F.xxhash64("member", F.col("band") % ORDERS, F.lit(turn))
        member = F.struct("member", "size", "component")
        centres = rows.groupBy("bucket").agg(
            F.array(F.min(member), F.min_by(member, order)).alias("centres"),
            F.min("component").alias("low"),
            F.max("component").alias("high"),
        )
        centres = stage(centres.where("low < high").select("bucket", F.explode("centres").alias("centre")), "centres")
        if paying:
            pairs = (
                rows.join(centres, "bucket")
                .where("component != centre.component")
                .where(100 * F.least("size", "centre.size") >= percent * F.greatest("size", "centre.size"))
                .select(F.col("centre.member").alias("centre"), "member")
                .distinct()
            )
        else:
            apart = rows.join(centres.select("bucket").distinct(), "bucket").select("member", "component")
            pairs = _sharing_rare(stage(apart.distinct(), "apart"), sets, percent)
        pairs = stage(pairs, "pairs")
        found = stage(_confirmed(pairs, sets, percent), "confirmed")
        n_found = found.count()
        if n_found:
            links = links.unionByName(found) if links else found
            labels = connected_components(links)
        if not paying:
            break
        paying = n_found > 0 and 10 * n_found >= pairs.count()
        turn += 1

    named = classes.select("digest", "copies", F.col("member").alias("node"))
    if labels:
        named = named.join(labels, "node", "left")
    else:
        named = named.withColumn("component", F.lit(None).cast("long"))
    # classes of one document without links need no entry
    named = stage(
        named.where("copies > 1 OR component IS NOT NULL").select(
            "digest", F.coalesce("component", "node").alias("component")
        ),
        "named",
    )
    has_class = F.col("n_shingles") > 0
    component = F.when(has_class & F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).otherwise(
        F.col("doc_id")
    )
    return (
        sketches.select("doc_id", "n_shingles", "digest")
        .join(named, "digest", "left")
        .select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            F.col("doc_id").eqNullSafe(component).alias("kept"),
        )
    )
