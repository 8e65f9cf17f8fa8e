"""Token-id files of a corpus in document order, Huffman-coded.

A folder holds ``code`` (one row per id in use: ``id, bits``) and ``blocks``,
Parquet files of independent blocks of whole documents.  A block row has its
part, the ids before it in that part, its documents with their sizes, the coded
ids and the bit offsets of its checkpoints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.batches import binary_array, text_slices, value_bytes, value_offsets
from tidewater.llm.huffman import Code, code_lengths
from tidewater.llm.staging import stage
from tidewater.llm.word_tokens import word_tokenizer

BLOCK_SCHEMA = (
    "part INT, before BIGINT, doc_ids ARRAY<BIGINT>, sizes ARRAY<BIGINT>, "
    "bits BINARY, checkpoints ARRAY<BIGINT>"
)


def token_ids(
    docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) of every text, ``end_id`` last."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for batch in text_slices(batches):
            ids, ends = encoder.encode(batch.column(1))
            ids = np.insert(ids, ends, end_id).astype("<u4")
            offsets = np.append(0, ends + np.arange(1, len(ends) + 1)) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), binary_array(ids, offsets)], names=["doc_id", "ids"]
            )

    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    return texts.mapInArrow(encode, "doc_id BIGINT, ids BINARY")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a task's rows have each id."""
    total = np.zeros(0, np.int64)
    for batch in text_slices(batches, 0):
        own = np.bincount(value_bytes(batch.column(0)).view("<u4"))
        size = max(len(own), len(total))
        total = np.pad(total, (0, size - len(total))) + np.pad(own, (0, size - len(own)))
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])


@lru_cache(maxsize=2)
def _code(lengths: bytes) -> Code:
    return Code(np.frombuffer(lengths, np.uint8))


def write_token_files(
    tokens: DataFrame,
    path: str,
    block_ids: int = 1 << 20,
    part_ids: int = 1 << 23,
    stride: int = 256,
) -> None:
    """Write ``tokens`` (``doc_id``, ``ids``) to ``path`` in ascending ``doc_id`` order.

    The driver sees one count per id of the vocabulary and the first document
    of each part.  Parts are ranges of documents with about ``part_ids`` ids.
    A block ends with the document that takes it to ``block_ids`` ids, so
    documents are never split.
    Rows without a ``doc_id`` come first.
    """
    spark = tokens.sparkSession
    tokens = stage(tokens.select("doc_id", "ids"), "tokens")
    counts = tokens.select("ids").mapInArrow(_count, "id BIGINT, n BIGINT")
    rows = counts.groupBy("id").agg(F.sum("n").alias("n")).collect()
    histogram = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.int64)
    histogram[[r["id"] for r in rows]] = [r["n"] for r in rows]
    lengths = code_lengths(histogram)
    code = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(code, "id BIGINT, bits INT").coalesce(1).write.parquet(f"{path}/code")
    known = lengths.tobytes()
    # ranges come from the ids of the documents alone, so that nothing is coded twice
    parts = int(histogram.sum()) // part_ids + 1
    ranges = tokens.select("doc_id").repartitionByRange(parts, "doc_id").groupBy(F.spark_partition_id())
    firsts = sorted(r["first"] for r in ranges.agg(F.min("doc_id").alias("first")).collect() if r["first"] is not None)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids = value_bytes(batch.column(1)).view("<u4")
            sizes = np.diff(value_offsets(batch.column(1))).astype(np.int64) // 4
            data, at, starts = _code(known).encode(ids, sizes)
            before = np.cumsum(sizes) - sizes
            marks = np.flatnonzero((np.arange(len(ids)) - np.repeat(before, sizes)) % stride == 0)
            runs = np.append(0, np.cumsum(-(-sizes // stride)))
            within = at[marks] - np.repeat(starts[:-1] * 8, np.diff(runs))
            docs = pc.fill_null(batch.column(0), np.iinfo(np.int64).min).to_numpy()
            part = np.maximum(np.searchsorted(firsts, docs, side="right") - 1, 0)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(part, pa.int32()),
                    batch.column(0),
                    pa.array(sizes),
                    binary_array(np.ascontiguousarray(data), starts),
                    pa.ListArray.from_arrays(pa.array(runs, pa.int32()), pa.array(within)),
                ],
                names=["part", "doc_id", "size", "bits", "checkpoints"],
            )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, held, size = None, 0, [], 0

        def block() -> pa.RecordBatch:
            columns = zip(*(b.columns[1:] for b in held))
            docs, sizes, bits, marks = (pa.concat_arrays(c) for c in columns)
            starts = np.repeat(value_offsets(bits)[:-1].astype(np.int64) * 8, pc.list_value_length(marks))
            lists = [docs, sizes, pa.array(marks.flatten().to_numpy() + starts)]
            docs, sizes, marks = (pa.ListArray.from_arrays([0, len(x)], x) for x in lists)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([before]),
                    docs,
                    sizes,
                    pa.array([value_bytes(bits).tobytes()], pa.binary()),
                    marks,
                ],
                names=["part", "before", "doc_ids", "sizes", "bits", "checkpoints"],
            )

        for batch in batches:
            parts = batch.column(0).to_numpy()
            ends = np.cumsum(batch.column(2).to_numpy())
            row = 0
            while row < batch.num_rows:
                if parts[row] != part:
                    if held:
                        yield block()
                    part, before, held, size = int(parts[row]), 0, [], 0
                done = int(ends[row - 1]) if row else 0
                full = int(np.searchsorted(ends, done + block_ids - size)) + 1
                stop = min(full, int(np.searchsorted(parts, part, side="right")))
                held.append(batch.slice(row, stop - row))
                size, row = size + int(ends[stop - 1]) - done, stop
                if size >= block_ids:
                    yield block()
                    before, held, size = before + size, [], 0
        if held:
            yield block()

    coded = tokens.mapInArrow(
        encode, "part INT, doc_id BIGINT, size BIGINT, bits BINARY, checkpoints ARRAY<BIGINT>"
    )
    # one part for each task, so that files are about equally large and named in order
    ordered = coded.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "doc_id")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "none").parquet(
        f"{path}/blocks"
    )


def read_token_files(spark: SparkSession, path: str, stride: int = 256) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it.  Blocks are decoded
    independently; the driver sees one row per part, to know where it begins.
    """
    rows = spark.read.parquet(f"{path}/code").collect()
    lengths = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.uint8)
    lengths[[r["id"] for r in rows]] = [r["bits"] for r in rows]
    known = lengths.tobytes()
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    ids_in_block = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    parts = blocks.groupBy("part").agg(F.max(F.col("before") + ids_in_block).alias("n")).collect()
    base, total = {}, 0
    for r in sorted(parts, key=lambda r: r["part"]):
        base[r["part"]], total = total, total + r["n"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, before, docs, sizes, bits, marks = (c[i] for c in batch.columns)
                sizes = sizes.values.to_numpy()
                ids = _code(known).decode(bits.as_py(), marks.values.to_numpy(), sizes, stride)
                ends = np.cumsum(sizes)
                start = ends - sizes + before.as_py() + base[part.as_py()]
                values = binary_array(ids.astype("<u4"), np.append(0, ends * 4))
                yield pa.RecordBatch.from_arrays(
                    [docs.values, pa.array(start), pa.array(sizes), values],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return blocks.mapInArrow(decode, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY")
