"""Ranked search for terms over documents, in a grid of impacts.

The rows of the grid are terms, its columns documents, and a cell holds what
the term adds to the document's score.  Each block of documents becomes a
quadtree (a K2-treap): a node covers a square of the grid, exists only if the
square has a filled cell, and stores the largest impact inside.  A search
follows the rows of all its terms down the tree together, one range of
documents after another, best bound first, until no range can hold a document
that belongs among the best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.batches import text_slices, value_bytes, value_offsets
from tidewater.llm.staging import stage

#: Documents in one tree.
BLOCK = 4096
#: Ranges of documents that a search opens at a time.
OPENED = 64
#: Searches that one pass over the documents answers.
SEARCHES = 2000

#: ASCII letters in lower case, digits and other bytes from 128 as they are, all else as spaces.
_FOLDED = np.array([ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)] + list(range(128, 256)), np.uint8)


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts, one after another, and where each text ends.

    A term is a longest run of ASCII letters, digits and characters outside
    ASCII, with A-Z in lower case.  Null has none.
    """
    texts = pc.fill_null(texts, "")
    offsets = value_offsets(texts)
    folded = pa.Array.from_buffers(
        pa.string(), len(texts), [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(_FOLDED[value_bytes(texts)])]
    )
    lists = pc.ascii_split_whitespace(folded)
    words = lists.flatten()
    filled = pc.not_equal(words, "")
    ends = np.append(0, np.cumsum(filled.to_numpy(zero_copy_only=False)))[lists.offsets.to_numpy()[1:]]
    return words.filter(filled), ends


#: For a quadrant and the bits of all four, how many quadrants before it are filled.
_BEFORE = np.array([[(bits & (1 << q) - 1).bit_count() for bits in range(16)] for q in range(4)])


@dataclass
class ImpactTree:
    """The quadtree over one block of documents.

    Nodes stand level by level, the root first, and below one parent in the
    order upper left, upper right, lower left, lower right.  ``first`` is the
    place of a node's first child and ``filled`` has a bit for each quadrant
    with a node.  The last entry stands for all squares without one.
    """

    depth: int
    most: np.ndarray
    first: np.ndarray
    filled: np.ndarray

    @classmethod
    def build(cls, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> ImpactTree:
        """From the filled cells of the grid, each given once, of which there must be one at least."""
        depth = int(max(rows.max(), columns.max())).bit_length()
        code = np.zeros(len(rows), np.int64)
        for bit in range(depth):
            code |= (rows >> bit & 1) << (2 * bit + 1) | (columns >> bit & 1) << (2 * bit)
        order = np.argsort(code)
        code, most = code[order], [impacts[order]]
        first, filled = [np.zeros(len(code), np.int64)], [np.zeros(len(code), np.int64)]
        for _ in range(depth):
            starts = np.flatnonzero(np.diff(code >> 2, prepend=-1))
            first.append(starts)
            filled.append(np.bitwise_or.reduceat(1 << (code & 3), starts))
            most.append(np.maximum.reduceat(most[-1], starts))
            code = code[starts] >> 2
        begins = np.cumsum([len(level) for level in reversed(most)])
        # children stand where the next level begins
        first = [places + begin for places, begin in zip(reversed(first), begins)]
        none = np.zeros(1, np.int64)
        return cls(depth, *(np.concatenate([*levels, none]) for levels in (reversed(most), first, reversed(filled))))

    def search(self, rows: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Scores and columns of the ``k`` best documents for the terms ``rows``, and of equally good ones.

        Documents with a score below ``least`` are left out.
        """
        lower = rows[None] >> np.arange(self.depth)[::-1, None] & 1  # by level: is the row in the lower half?
        nodes = np.zeros((1, len(rows)), np.int64)
        level, column, bound = np.zeros(1, np.int64), np.zeros(1, np.int64), self.most[:1] * len(rows)
        scores, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while len(bound):
            if len(bound) > OPENED:
                order = np.argpartition(-bound, OPENED)
                now, later = order[:OPENED], order[OPENED:]
            else:
                now, later = np.arange(len(bound)), np.zeros(0, np.int64)
            done = level[now] == self.depth
            scores, found = np.append(scores, bound[now[done]]), np.append(found, column[now[done]])
            if len(scores) > k:
                least = max(least, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
                scores, found = scores[scores >= least], found[scores >= least]
            now = now[~done]
            parents, below = nodes[now], lower[level[now]] if len(now) else np.zeros((0, len(rows)), np.int64)
            bits, places = self.filled[parents], self.first[parents]
            halves = [np.where(bits >> q & 1, places + _BEFORE[q, bits], -1) for q in (2 * below, 2 * below + 1)]
            nodes = np.concatenate([nodes[later], *halves])
            column = np.concatenate([column[later], 2 * column[now], 2 * column[now] + 1])
            level = np.concatenate([level[later], level[now] + 1, level[now] + 1])
            bound = np.concatenate([bound[later], *(self.most[half].sum(axis=1) for half in halves)])
            open_still = bound >= least
            nodes, column, level, bound = nodes[open_still], column[open_still], level[open_still], bound[open_still]
        return scores, found


def _grid(docs: DataFrame, terms: pa.Array) -> DataFrame:
    """``doc_id``, its number of terms and, of the given ``terms``, those it has and how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, ends = terms_of(batch.column(1))
            known = pc.fill_null(pc.index_in(words, value_set=terms), -1).to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            cells, times = np.unique((owner * len(terms) + known)[known >= 0], return_counts=True)
            stops = pa.array(np.searchsorted(cells, np.arange(len(ends) + 1) * len(terms)), pa.int32())
            lists = [pa.ListArray.from_arrays(stops, pa.array(x)) for x in ((cells % len(terms)).astype(np.int32), times)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(ends, prepend=0)), *lists], names=["doc_id", "n", "terms", "times"]
            )

    return docs.mapInArrow(count, "doc_id BIGINT, n BIGINT, terms ARRAY<INT>, times ARRAY<BIGINT>")


def _weights(grid: DataFrame, n_terms: int, n_docs: int) -> np.ndarray:
    """``1000 ln((2N + 2) / (2df + 1))`` of each term, rounded down."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["term", "df"])

    having = np.zeros(n_terms)
    counted = grid.select("terms").mapInArrow(count, "term BIGINT, df BIGINT").groupBy("term").agg(F.sum("df").alias("df"))
    for row in counted.collect():
        having[row["term"]] = row["df"]
    return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * having + 1))).astype(np.int64)


def _best(grid: DataFrame, searches: list[np.ndarray], weights: np.ndarray, average: tuple[int, int], k: int) -> DataFrame:
    """The ``k`` best documents of every task for each of the ``searches``, by position."""
    n_docs, n_words = average

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(searches)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                ids, n = block.column(0).to_numpy(zero_copy_only=False), block.column(1).to_numpy()
                rows, times = (block.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                if not len(rows):
                    continue
                columns = np.repeat(np.arange(len(ids)), pc.list_value_length(block.column(2)).to_numpy())
                norm = 50 + 50 * n * n_docs // n_words
                impacts = weights[rows] * (1_000_000_000 * times // (1000 * times + 20 * norm[columns]))
                tree = ImpactTree.build(rows, columns, impacts)
                for i, wanted in enumerate(searches):
                    scores, docs = best[i]
                    more, places = tree.search(wanted, k, max(1, int(scores[-1])) if len(scores) == k else 1)
                    scores, docs = np.append(scores, more), np.append(docs, ids[places])
                    order = np.lexsort((docs, -scores))[:k]
                    best[i] = scores[order], docs[order]
        sizes = [len(scores) for scores, _ in best]
        columns = [np.repeat(np.arange(len(best)), sizes), *(np.concatenate([none, *x]) for x in zip(*best))]
        yield pa.RecordBatch.from_arrays([pa.array(columns[i]) for i in (0, 2, 1)], names=["search", "doc_id", "score"])

    return grid.mapInArrow(find, "search BIGINT, doc_id BIGINT, score BIGINT")


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents that fit each item's terms best: ``item_id, rank, doc_id, score``.

    A document's score is the sum over the item's different terms of
    ``w * (10^9 tf div (1000 tf + 20 m))``, where ``tf`` is how often it has the
    term, ``w`` falls with the number of documents that have it and ``m``, from
    50 upwards, grows with the document's length against the average.  All
    is 64-bit integer arithmetic, so equal documents score equally; of those
    the smaller id comes first.

    Documents and items without terms find nothing, nor does a document
    without an id.  Items that occur repeatedly are ranked once for each row.
    Items are held in every task, so :data:`SEARCHES` of them are answered by
    one pass over the documents and more by further passes.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    items = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    passes = -(-items.count() // SEARCHES)
    share = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, passes)))
    found = [_one_pass(docs, items.where(share == i), k) for i in range(max(1, passes))]
    return reduce(DataFrame.unionByName, found)


def _one_pass(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark, asked = docs.sparkSession, items.toArrow()
    words, ends = terms_of(asked["text"].combine_chunks())
    coded = words.dictionary_encode()
    searches = [np.unique(part) for part in np.split(coded.indices.to_numpy(), ends[:-1])] if len(ends) else []
    grid = stage(_grid(docs, coded.dictionary), "term-grid")
    n_docs, n_words = grid.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    weights = _weights(grid, len(coded.dictionary), n_docs)
    found = _best(grid, [s.astype(np.int64) for s in searches], weights, (n_docs, n_words), k)

    # a search's best of all tasks are many at scale: rank them in shards first
    order = [F.desc("score"), "doc_id"]
    in_shard = Window.partitionBy("search", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    ranked = found.withColumn("rank", F.row_number().over(in_shard)).where(F.col("rank") <= k).drop("rank")
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("search").orderBy(*order)))
    named = spark.createDataFrame(
        pa.table({"search": pa.array(np.arange(len(searches))), "item_id": asked["item_id"]})
    )
    return (
        ranked.where(F.col("rank") <= k).join(F.broadcast(named), "search").select("item_id", "rank", "doc_id", "score")
    )
