"""Hard negatives: rows of other labels that are nearly as close to an anchor as its positives.

Vectors are compared dimension by dimension (a BOND scan).  Each anchor reads
the columns of a block in the order of its own largest components.  What the
columns not yet read can add to a product lies between bounds that follow from
their smallest and largest values, so rows that can no longer come among the
wanted ones are dropped on the way, most of them after a few columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.staging import stage

#: Anchors that one task compares with its rows; more of them read the rows again.
ANCHORS = 4096
#: Parts of the table that are searched for the same anchors side by side.
BANDS = 32
#: Columns that are read between two looks at the bounds.
STRIDE = 8
#: Largest size of a scaled component; larger ones count as this much.
LARGEST = 1 << 27
#: Stands for no limit of a score.
FAR = 1 << 62


def _vectors(column: pa.Array) -> np.ndarray:
    """Vectors as rows of whole numbers, shorter ones filled up with 0."""
    sizes = np.diff(column.offsets.to_numpy())
    values = np.floor(256 * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    filled = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    filled[np.arange(filled.shape[1]) < sizes[:, None]] = np.clip(values, -LARGEST, LARGEST).astype(np.int64)
    return filled


class Block:
    """Rows that are searched together, one column for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.columns = ids, labels, np.ascontiguousarray(vectors.T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def best(
        self, anchor: np.ndarray, wanted: np.ndarray, windows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``wanted`` rows that may be among the ``k`` best of a window.

        ``windows`` has the lowest and highest score of each.
        """
        order = np.argsort(-np.abs(anchor[: len(self.columns)]), kind="stable")
        weights = anchor[order]
        ends = weights * self.low[order], weights * self.high[order]
        # what the columns from each place on can add at least and at most
        least, most = (np.append(np.cumsum(end(*ends)[::-1])[::-1], 0) for end in (np.minimum, np.maximum))
        rows, scores = np.flatnonzero(wanted), np.zeros(int(wanted.sum()), np.int64)
        low, high = windows[:, 0].copy(), windows[:, 1]
        for start in range(0, len(order), STRIDE):
            if not len(rows):
                break
            stop = min(start + STRIDE, len(order))
            for place in range(start, stop):
                scores += weights[place] * self.columns[order[place], rows]
            lower, upper = scores + least[stop], scores + most[stop]
            keep = np.zeros(len(rows), bool)
            for i in range(len(low)):
                sure = lower[(lower >= low[i]) & (upper <= high[i])]
                if len(sure) > k:
                    low[i] = max(low[i], np.partition(sure, len(sure) - k)[len(sure) - k])
                keep |= (upper >= low[i]) & (lower <= high[i])
            rows, scores = rows[keep], scores[keep]
        return self.ids[rows], scores


def _scan(batches: Iterator[pa.RecordBatch], k: int, same_label: bool) -> Iterator[pa.RecordBatch]:
    """The ``k`` best rows for each window of each anchor, in every cell.

    Batches hold the cells one after another, in each the anchors and then the
    rows, both by id.
    """
    none = np.zeros(0, np.int64)
    cell, last, anchors, best = None, None, [], []

    def found() -> Iterator[pa.RecordBatch]:
        for (anchor, _, _, names, _), lists in zip(anchors, best):
            sizes = [len(ids) for ids, _ in lists]
            columns = [np.full(sum(sizes), anchor), np.repeat(names, sizes), *map(np.concatenate, zip(*lists))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "window", "id", "score"])

    for batch in batches:
        kinds = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy()
        starts = np.flatnonzero(np.diff(kinds, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(kinds)]):
            part = batch.slice(start, stop - start)
            if kinds[start] != last:
                last, previous = kinds[start], None
            if kinds[start] // 2 != cell:
                yield from found()
                cell, anchors, best = kinds[start] // 2, [], []
            ids, labels = part.column(2).to_numpy(), part.column(3).to_numpy()
            fresh = np.append(ids[:1] != previous, np.diff(ids) != 0)
            previous = ids[-1]
            vectors = _vectors(part.column(4))
            if kinds[start] % 2 == 0:
                for i in np.flatnonzero(fresh):
                    windows = part.column(5)[i].as_py()
                    limits = np.array([(w["low"], w["high"]) for w in windows], np.int64).reshape(-1, 2)
                    anchors.append((ids[i], labels[i], vectors[i], np.array([w["name"] for w in windows], np.int64), limits))
                    best.append([(none, none)] * len(windows))
                continue
            block = Block(ids[fresh], labels[fresh], vectors[fresh])
            for place, (anchor, label, vector, _, limits) in enumerate(anchors):
                limits = limits.copy()
                for i, (_, scores) in enumerate(best[place]):
                    if len(scores) == k:
                        limits[i, 0] = max(limits[i, 0], scores[-1])
                wanted = ((block.labels == label) == same_label) & (block.ids != anchor)
                more, products = block.best(vector, wanted, limits, k)
                for i, (low, high) in enumerate(limits):
                    within = (products >= low) & (products <= high)
                    if within.any():
                        ids_, scores = (np.append(a, b[within]) for a, b in zip(best[place][i], (more, products)))
                        order = np.lexsort((ids_, -scores))[:k]
                        best[place][i] = ids_[order], scores[order]
    yield from found()


def _nearest(anchors: DataFrame, rows: DataFrame, groups: int, k: int, same_label: bool) -> DataFrame:
    """``anchor, window, id, score, rank`` of the ``k`` best rows for each window of each anchor."""
    group = F.pmod(F.xxhash64("id"), F.lit(groups))
    all_bands = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    all_groups = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    columns = ["cell", "is_row", "id", "label", "vector", "windows"]
    asked = anchors.withColumn("band", all_bands).withColumn("cell", group * BANDS + F.col("band")).withColumn("is_row", F.lit(0))
    searched = (
        rows.withColumn("group", all_groups)
        .withColumn("cell", F.col("group") * BANDS + F.pmod(F.xxhash64("id"), F.lit(BANDS)))
        .withColumn("is_row", F.lit(1))
        .withColumn("windows", F.lit(None).cast(anchors.schema["windows"].dataType))
    )
    cells = (
        asked.select(columns)
        .unionByName(searched.select(columns))
        .repartitionById(groups * BANDS, F.col("cell").cast("int"))
        .sortWithinPartitions("cell", "is_row", "id", "label", "vector")
    )
    found = cells.mapInArrow(lambda batches: _scan(batches, k, same_label), "anchor BIGINT, window BIGINT, id BIGINT, score BIGINT")
    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A component counts as the whole number below 256 times its value, a score
    is the inner product of two vectors, and higher scores come first, of
    equal ones the smaller id.  The rows for which ``is_anchor`` holds each get
    the first ``positives`` other rows of their label, and with each of these
    the first ``negatives`` rows of other labels that score no more than it
    and at least ``percent`` per cent of it.

    Rows with a null id or label, or with a null or non-finite component take
    no part.  Of rows that share an id, the first by label and vector does.
    Missing components of shorter vectors count as 0.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False)))

    def chosen(df: DataFrame) -> DataFrame:
        return df.select(
            F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), vector.alias("vector")
        )

    anchors, rows = chosen(known.where(is_anchor)), chosen(known)
    groups = anchors.count() // ANCHORS + 1

    def window(name: Column, low: Column, high: Column) -> Column:
        return F.struct(name.cast("long").alias("name"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    anywhere = anchors.withColumn("windows", F.array(window(F.lit(0), F.lit(-FAR), F.lit(FAR))))
    near = stage(_nearest(anywhere, rows, groups, positives, True), "positives")
    # the least whole number that is at least so many per cent of the score
    least = F.expr(f"({percent} * score + pmod(-{percent} * score, 100)) div 100")
    windows = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(window(F.col("id"), least, F.col("score"))).alias("windows"))
    found = _nearest(anchors.join(windows, "id"), rows, groups, negatives, False)
    return found.join(
        near.select("anchor", F.col("id").alias("window"), F.col("score").alias("positive_score")), ["anchor", "window"]
    ).select(
        F.col("anchor").alias("anchor_id"),
        F.col("window").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
