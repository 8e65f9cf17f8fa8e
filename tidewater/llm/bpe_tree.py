"""Byte-level BPE of whole texts as a tree reduction.

Token sequences of adjacent pieces of a text form a monoid: a long text is
halved until its pieces are short, the pieces are encoded on their own, and
neighbours are joined on the way up.  A join encodes a window around the seam
again and grows it until both its edges are places where every text is split
before merging, so the tokens outside cannot change.  Decoding is the same
tree with concatenation as the join.
"""

from __future__ import annotations

import base64
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import text_slices

#: How the vocabulary's texts are split before merging: contractions, letters,
#: numbers, other signs, white space.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def _kind(char: str) -> str:
    """L for letters, N for numbers, S for certain white space, ? for white space or signs."""
    if char in " \t\n\r":
        return "S"
    major = unicodedata.category(char)[0]
    return major if major in "LN" else "?" if char.isspace() or major == "Z" else "P"


def is_seam(text: str, at: int) -> bool:
    """Whether the split pattern ends a match before ``at`` in every text with these neighbours.

    No match goes on from a letter, a number or a sign into white space, nor
    from a letter or a number into anything of another kind.
    """
    before, after = _kind(text[at - 1]), _kind(text[at])
    return (before in "LN" and after != before) or (before == "P" and after == "S")


class BpeTree:
    """Encodes texts with ranked byte-level merges; ``leaf`` is the longest piece encoded whole."""

    def __init__(self, ranks_path: str, pattern: str = PATTERN, leaf: int = 4096):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.piece = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.leaf = leaf

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf:
            return self.piece(text)
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf:
            return self.piece(text[start:end])
        middle = (start + end) // 2
        left, right = self._encode(text, start, middle), self._encode(text, middle, end)
        return self._join(text, start, middle, end, left, right)

    def _join(
        self, text: str, start: int, middle: int, end: int, left: list[int], right: list[int]
    ) -> list[int]:
        """Ids of ``text[start:end]`` from those of its parts on both sides of ``middle``."""
        first, last = middle - 1, middle + 1
        while first > start and not is_seam(text, first):
            first -= 1
        while last < end and not is_seam(text, last):
            last += 1
        # up to a seam the parts were encoded as they are in the whole
        keep = len(left) - len(self.piece(text[first:middle]))
        skip = len(self.piece(text[middle:last]))
        return left[:keep] + self.piece(text[first:last]) + right[skip:]

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf:
            return b"".join(map(self.bytes_of.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=1)
def _tree(ranks_path: str) -> BpeTree:
    return BpeTree(ranks_path)


def encode_documents(
    docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every whole text; ids as little-endian unsigned 32-bit.

    Special tokens are not recognised.  Null and empty texts have no tokens.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = _tree(ranks_path)
        for batch in text_slices(batches, 1, 1 << 20):
            ids = [tree.encode(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([np.array(x, "<u4").tobytes() for x in ids], pa.binary()),
                ],
                names=["doc_id", "n_tokens", "ids"],
            )

    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    return texts.mapInArrow(encode, "doc_id BIGINT, n_tokens BIGINT, ids BINARY")


def decode_documents(coded: DataFrame, ranks_path: str) -> DataFrame:
    """``coded`` as :func:`encode_documents` returns it, with the bytes of its ids as ``decoded``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = _tree(ranks_path)
        for batch in text_slices(batches, 2, 1 << 20):
            texts = [
                tree.decode(np.frombuffer(ids, "<u4").tolist())
                for ids in batch.column("ids").to_pylist()
            ]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    return coded.mapInArrow(decode, "doc_id BIGINT, n_tokens BIGINT, ids BINARY, decoded BINARY")
