"""Packing documents into training sequences of a fixed length.

Shortest-pack-first over the histogram of piece lengths: the histogram has at
most one entry per length whatever the size of the corpus, so the packing
patterns are found on it alone, and pieces are then matched to places in the
patterns by their rank among the pieces of equal length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.batches import binary_array, text_slices
from tidewater.llm.staging import stage
from tidewater.llm.word_tokens import word_tokenizer

PIECE_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY, part INT, nth BIGINT"
)


def cut_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity`` ids.

    A document is its text's ids and ``end_id``; a null or empty text is
    ``end_id`` alone.  All pieces but a document's last have ``capacity`` ids.
    Returns ``doc_id, start, length, doc_tokens, ids`` (little-endian unsigned
    32-bit integers), ``part`` and ``nth``: the piece's number among the
    pieces of equal length in its part.  The pieces are stored once, since
    both the histogram and the placement read them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in text_slices(batches):
            ids, ends = encoder.encode(batch.column(1))
            ids = np.insert(ids, ends, end_id).astype("<u4")
            ends = ends + np.arange(1, len(ends) + 1)
            totals = np.diff(ends, prepend=0)
            pieces = -(-totals // capacity)
            doc = np.repeat(np.arange(len(totals)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            length = np.minimum(totals[doc] - start, capacity)
            nth = pd.Series(length).groupby(length).cumcount().to_numpy() + seen[length]
            seen += np.bincount(length, minlength=capacity + 1)
            # pieces follow each other without gaps, so their ends cut the ids
            offsets = np.append(0, np.cumsum(length) * 4)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(doc)),
                    pa.array(start),
                    pa.array(length),
                    pa.array(totals[doc]),
                    binary_array(ids, offsets),
                    pa.array(np.full(len(doc), part, np.int32)),
                    pa.array(nth),
                ],
                names=["doc_id", "start", "length", "doc_tokens", "ids", "part", "nth"],
            )

    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    return stage(texts.mapInArrow(cut, PIECE_SCHEMA), "pieces")


def packing_patterns(
    histogram: dict[int, int], capacity: int
) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns as (number of sequences, [(length, pieces of it in each), ...]).

    Lengths are placed longest first, each into the sequences with the fewest
    ids so far, or into new ones where it does not fit.  Sequences that are
    filled alike are one entry with a count, so the work depends on the number
    of lengths, not on the number of pieces.
    """
    open_packs: list[tuple[int, int, int, tuple]] = []  # ids so far, tie, sequences, content
    tie = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if open_packs and open_packs[0][0] + length <= capacity:
                used, _, count, content = heapq.heappop(open_packs)
                following = open_packs[0][0] if open_packs else capacity
                # as many as fit until another entry is the shortest
                each = min((capacity - used) // length, max(1, (following - used) // length))
            else:
                used, count, content = 0, left, ()
                each = capacity // length if length * 2 <= capacity else 1
            each = min(each, left)
            filled = min(count, left // each)
            tie += 1
            heapq.heappush(
                open_packs, (used + length * each, tie, filled, (*content, (length, each)))
            )
            left -= filled * each
            if content and filled < count:
                tie += 1
                heapq.heappush(open_packs, (used, tie, count - filled, content))
    return [(count, list(content)) for _, _, count, content in sorted(open_packs)]


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` in that sequence.

    ``pieces`` has the columns ``length``, ``part`` and ``nth`` of
    :func:`cut_documents`; further columns are kept.  Sequences hold at most
    ``capacity`` ids without gaps.  The driver sees one count per length.
    """
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("pieces"))
    counts = stage(counts, "piece-counts")
    histogram = {
        r["length"]: r["pieces"]
        for r in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()
    }

    # places: runs of ranks among the pieces of a length that fill one entry of a pattern
    runs, sequence, taken = [], 0, dict.fromkeys(histogram, 0)
    for count, content in packing_patterns(histogram, capacity):
        offset = 0
        for length, each in content:
            runs.append((length, taken[length], each, sequence, offset))
            taken[length] += count * each
            offset += length * each
        sequence += count
    runs.sort()
    table = np.array(runs, np.int64).reshape(-1, 5)
    # one sorted key for (length, rank); the histogram bounds the ranks
    width = max(taken.values(), default=0) + 1
    keys = table[:, 0] * width + table[:, 1]

    @F.pandas_udf("sequence_id BIGINT, offset BIGINT")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, nth = length.to_numpy(), rank.to_numpy()
        run = table[np.searchsorted(keys, size * width + nth, side="right") - 1]
        within = nth - run[:, 1]
        return pd.DataFrame(
            {"sequence_id": run[:, 3] + within // run[:, 2], "offset": run[:, 4] + within % run[:, 2] * size}
        )

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select(
        "part", "length", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("first")
    )
    return (
        pieces.join(first, ["part", "length"])
        .withColumn("place", place("length", F.col("first") + F.col("nth")))
        .select(*[c for c in pieces.columns if c not in ("part", "nth")], "place.*")
    )
