"""Canonical, length-limited Huffman codes over token ids, in numpy.

Bits are written most significant first and every document starts at a byte.
Every ``stride``-th id of a document has a checkpoint with its bit offset;
decoding starts at all checkpoints of a block at once and looks one id per
checkpoint up in a table at each step.
"""

from __future__ import annotations

import numpy as np

#: Longest code in bits; the decoding table has two to this power entries.
LIMIT = 18


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Code length of each id by package-merge; 0 for ids that do not occur."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids do not fit codes of {limit} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    merged, levels = weights, [np.ones(len(used), bool)]
    for _ in range(limit - 1):
        even = len(merged) // 2 * 2
        both = np.concatenate([weights, merged[0:even:2] + merged[1:even:2]])
        order = np.argsort(both, kind="stable")
        merged = both[order]
        levels.append(order < len(weights))
    take = 2 * len(used) - 2
    for single in reversed(levels):
        singles = int(single[:take].sum())
        lengths[used[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


class Code:
    """Encoder and decoder of the canonical code with the given lengths."""

    def __init__(self, lengths: np.ndarray, limit: int = LIMIT):
        self.limit = limit
        self.lengths = lengths.astype(np.int64)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        share = 1 << (limit - self.lengths[order])
        # codes of equal length ascend with the id; each fills its share of the table
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = (np.cumsum(share) - share) << (64 - limit)
        self.table = np.zeros(1 << limit, np.uint32)
        filled = np.repeat(order, share)
        self.table[: len(filled)] = filled
        self.steps = np.ones(1 << limit, np.int64)
        self.steps[: len(filled)] = self.lengths[filled]

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Code documents with ``sizes`` ids each, one after another in ``ids``.

        Returns the bytes, the bit offset of every id and for each document
        the byte offset of its start, followed by the end of the last.
        """
        if not len(ids):
            return np.zeros(0, np.uint8), np.zeros(0, np.int64), np.zeros(len(sizes) + 1, np.int64)
        bits = self.lengths[ids]
        ends = np.append(0, np.cumsum(bits))
        last = np.cumsum(sizes)
        own = ends[last] - ends[last - sizes]
        starts = np.append(0, np.cumsum(-(-own // 8)))
        at = ends[:-1] + np.repeat(starts[:-1] * 8 - ends[last - sizes], sizes)
        word, shift = at >> 6, (at & 63).astype(np.uint64)
        codes = self.codes[ids]
        words = np.zeros((starts[-1] >> 3) + 2, np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[first]] = np.bitwise_or.reduceat(codes >> shift, first)
        over = np.flatnonzero((at & 63) + bits > 64)
        words[word[over] + 1] |= codes[over] << (np.uint64(64) - shift[over])
        return words.astype(">u8").view(np.uint8)[: starts[-1]], at, starts

    def decode(self, data: bytes, offsets: np.ndarray, sizes: np.ndarray, stride: int) -> np.ndarray:
        """The ids of a block of documents with ``sizes`` ids; ``offsets`` are its checkpoints."""
        if not len(offsets):
            return np.zeros(0, np.uint32)
        # the last checkpoint of a document may be followed by fewer ids than the others
        runs = -(-sizes // stride)
        left = np.full(len(offsets), min(stride, int(sizes.max())), np.int64)
        ends = np.cumsum(runs)[runs > 0] - 1
        left[ends] = (sizes - (runs - 1) * stride)[runs > 0]
        padded = data + bytes(-len(data) % 8 + 8 * (stride * self.limit // 64 + 2))
        words = np.frombuffer(padded, ">u8").astype(np.uint64)
        at = offsets.astype(np.int64)
        out = np.empty((int(left.max()), len(at)), np.uint32)
        down = np.uint64(64 - self.limit)
        for step in out:
            word, shift = at >> 6, (at & 63).astype(np.uint64)
            window = words[word] << shift | words[word + 1] >> np.uint64(1) >> (np.uint64(63) - shift)
            window = (window >> down).astype(np.int64)
            step[:] = self.table[window]
            at += self.steps[window]
        return out.T[np.arange(len(out)) < left[:, None]]
