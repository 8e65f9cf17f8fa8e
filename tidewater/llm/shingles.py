"""Word shingles of texts and their one-permutation MinHash sketches, in numpy.

A shingle is a run of consecutive words, known by a 64-bit hash.  Words are
runs without ASCII white space, compared with A-Z in lower case.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

BAND_ROWS = 5
BANDS = 25
#: Bins of the one permutation: a power of two, at least ``BANDS * BAND_ROWS``.
BINS = 128


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finaliser of MurmurHash3)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in ascending order, and where each text ends.

    A text with fewer than ``words`` words has one shingle, all of its words;
    one without words has none.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = lists.flatten().dictionary_encode()
    known = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    filled = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)
    at = coded.indices.to_numpy()
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    # white space at the ends of a text makes empty words
    ends = np.append(0, np.cumsum(filled[at]))[offsets[1:]]
    hashes = np.append(known[at[filled[at]]], np.zeros(words, np.uint64))
    counts = np.diff(ends, prepend=0)
    sizes = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(sizes)), sizes)
    start = np.arange(len(text)) + np.repeat(ends - counts - (np.cumsum(sizes) - sizes), sizes)
    total = np.zeros(len(text), np.uint64)
    for i in range(words):
        word = np.where(start + i < ends[text], hashes[start + i], np.uint64(0))
        total = mixed(total + word + np.uint64(i + 1))
    order = np.lexsort((total, text))
    text, total = text[order], total[order]
    first = np.ones(len(text), bool)
    first[1:] = (text[1:] != text[:-1]) | (total[1:] != total[:-1])
    return total[first], np.cumsum(np.bincount(text[first], minlength=len(sizes)))


@lru_cache(maxsize=None)
def _donors(attempt: int) -> np.ndarray:
    """For each bin, the bin it borrows from at this attempt; the same for all texts."""
    return np.random.default_rng([BINS, attempt]).integers(0, BINS, BINS)


def band_hashes(shingles: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per text and band; equal when a band's minima are equal.

    One permutation splits the shingles into bins by their leading bits and
    keeps the smallest of each.  An empty bin copies a filled one, drawn for
    each bin on its own, which keeps the estimate of similarity as sharp as
    with filled bins.  Rows of texts without shingles are 0.
    """
    n = len(ends)
    text = np.repeat(np.arange(n), np.diff(ends, prepend=0))
    place = text * BINS + (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    minima = np.zeros(n * BINS, np.uint64)
    minima[place[first]] = shingles[first]
    filled = np.zeros(n * BINS, bool)
    filled[place[first]] = True
    minima, filled = minima.reshape(n, BINS), filled.reshape(n, BINS)
    open_bins = ~filled
    rows, attempt = np.flatnonzero(filled.any(axis=1) & open_bins.any(axis=1)), 0
    while len(rows):
        donors = _donors(attempt)
        take = open_bins[rows] & filled[rows][:, donors]
        minima[rows] = np.where(take, minima[rows][:, donors], minima[rows])
        open_bins[rows] &= ~take
        rows, attempt = rows[open_bins[rows].any(axis=1)], attempt + 1
    bands = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None], n, axis=0)
    for i in range(BAND_ROWS):
        bands = mixed(bands * np.uint64(31) + minima[:, i : BANDS * BAND_ROWS : BAND_ROWS])
    return np.where(filled.any(axis=1)[:, None], bands, np.uint64(0))
