"""Arrow batches of texts inside tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def value_offsets(column: pa.Array) -> np.ndarray:
    """Byte offsets of a string or binary column, one more than it has rows."""
    offsets = np.frombuffer(column.buffers()[1], np.int32) if len(column) else np.zeros(1, np.int32)
    return offsets[column.offset : column.offset + len(column) + 1]


def value_bytes(column: pa.Array) -> np.ndarray:
    """The bytes of all values of a string or binary column, one after another."""
    offsets, data = value_offsets(column), column.buffers()[2] if len(column) else None
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def text_slices(
    batches: Iterator[pa.RecordBatch], column: int = 1, most: int = 8 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``most`` bytes of text each.

    Bounds the memory of vectorised work, whose arrays are many times as large
    as the text.  A longer text is a slice of its own.
    """
    for batch in batches:
        ends = value_offsets(batch.column(column))[1:].astype(np.int64)
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else value_offsets(batch.column(column))[0]
            stop = max(row + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(row, stop - row)
            row = stop
    # the worker lives on and may next run something else
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """A binary column over ``data``, cut at the byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
