"""Locality-sensitive fingerprints of texts from counts of byte triplets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tidewater.llm.batches import text_slices, value_bytes, value_offsets

BUCKETS = 256
#: Difference of two lengths, in steps of the length code, that counts like one bucket step.
LENGTH_STEPS = 4


def digests(texts: pa.Array) -> np.ndarray:
    """One row of bytes per text: its length code, then two bits for each bucket.

    Overlapping triplets of UTF-8 bytes are hashed into buckets.  A bucket's
    bits say in which quarter of the text's bucket counts its own count lies.
    The length code grows by one for each eighth power of two.
    """
    data, offsets = value_bytes(texts), value_offsets(texts).astype(np.int64)
    sizes = np.diff(offsets)
    triplets = np.maximum(sizes - 2, 0)
    at = np.arange(triplets.sum()) + np.repeat(offsets[:-1] - offsets[0] - (np.cumsum(triplets) - triplets), triplets)
    wide = np.append(data, np.zeros(2, np.uint8)).astype(np.uint32)
    code = (wide[at] << 16 | wide[at + 1] << 8 | wide[at + 2]) * np.uint32(2654435761)
    place = np.repeat(np.arange(len(sizes)) * BUCKETS, triplets) + (code >> np.uint32(24))
    counts = np.bincount(place, minlength=len(sizes) * BUCKETS).reshape(-1, BUCKETS)
    ordered = np.sort(counts, axis=1)
    quartiles = ordered[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1]]
    bits = sum((counts > quartiles[:, i : i + 1]).astype(np.uint8) for i in range(3))
    packed = bits[:, 0::4] << 6 | bits[:, 1::4] << 4 | bits[:, 2::4] << 2 | bits[:, 3::4]
    length = np.minimum(np.log2(sizes + 1) * 8, 255).astype(np.uint8)
    return np.hstack([length[:, None], packed])


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of a text in hexadecimal; null counts as empty, equal texts are equal."""
    filled = pa.record_batch([pc.fill_null(texts, "")], names=["text"])
    rows = [row.tobytes().hex() for part in text_slices([filled], 0) for row in digests(part.column(0))]
    return pa.array(rows, pa.string())


@F.arrow_udf(DoubleType())
def likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """How alike two fingerprints are, from 0 to 1; null if either is null.

    One less the difference score over its bound: the steps between the
    quarters of all buckets and between the length codes.
    """
    known = pc.and_(pc.is_valid(one), pc.is_valid(other))
    sides = []
    for column in (one, other):
        text = "".join(column.filter(known).to_pylist())
        sides.append(np.frombuffer(bytes.fromhex(text), np.uint8).reshape(-1, 1 + BUCKETS // 4).astype(np.int16))
    first, second = sides
    score = np.abs(first[:, 0] - second[:, 0]) / LENGTH_STEPS
    for shift in (0, 2, 4, 6):
        score += np.abs((first[:, 1:] >> shift & 3) - (second[:, 1:] >> shift & 3)).sum(axis=1)
    # unrelated texts differ by 1.25 steps a bucket on average
    alike = np.zeros(len(one))
    alike[known.to_numpy(zero_copy_only=False)] = np.maximum(0, 1 - score / (1.25 * BUCKETS))
    return pa.array(alike, mask=~known.to_numpy(zero_copy_only=False))
