"""Token ids of whole texts, computed once per distinct word.

For tokenizers that drop white space, such as ``word_bpe_49k.json``, no token
spans white space, so the ids of a text are the ids of its words in order.
Arrow finds the distinct words of a batch; the tokenizers library encodes the
ones that were not seen before, and numpy puts the ids back into text order.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Joins words into one input of the tokenizer; always a token of its own.
SEPARATOR = "\x00"
WORDS_PER_INPUT = 50
#: Words without combining marks and without the dotted capital I, which becomes two characters.
LATIN = r"^[\x00-\x{12F}\x{131}-\x{17F}]*$"


def _split(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Words as stems and closing punctuation that are encoded independently.

    Such tokenizers fold case and end a token where letters end, so many
    written forms share one stem.  Case is folded here for words of Latin
    letters only: elsewhere folding and Unicode composition may depend on each
    other.
    """
    latin = pc.and_not(pc.match_substring_regex(words, LATIN), pc.match_substring(words, "<|"))
    folded = pc.if_else(latin, pc.utf8_lower(words), words)
    stems = pc.ascii_rtrim(folded, characters=punctuation)
    split = pc.and_(pc.and_(latin, pc.utf8_is_alpha(pc.utf8_slice_codeunits(stems, -1))), pc.not_equal(stems, folded))
    closing = pc.struct_field(pc.extract_regex(folded, f"(?P<c>[{re.escape(punctuation)}]*)$"), "c")
    return pc.if_else(split, stems, folded), pc.if_else(split, closing, "")


class WordTokenizer:
    """Encodes Arrow arrays of texts with a white-space dropping tokenizer file.

    ``cache_words`` bounds the words remembered between batches; beyond it the
    cache starts afresh, which costs time but changes no result.
    """

    def __init__(self, path: str, cache_words: int = 2_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.cache_words = cache_words
        separator = self._ids(SEPARATOR)
        if len(separator) != 1 or self._ids("A, b") != [i for w in "a,b" for i in self._ids(w)]:
            raise ValueError(f"{path} does not encode folded words independently of white space")
        self.separator = separator[0]
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.words = pa.array([""])
        self.sizes = np.zeros(1, np.int32)
        self.starts = np.zeros(1, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _add(self, words: pa.Array, sizes: np.ndarray, ids: np.ndarray) -> None:
        self.words = pa.concat_arrays([self.words, words])
        self.sizes = np.append(self.sizes, sizes.astype(np.int32))
        self.starts = np.cumsum(self.sizes, dtype=np.int32) - self.sizes
        self.ids = np.append(self.ids, ids)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Sizes and ids of ``words`` from the tokenizers library."""
        groups = [words[i : i + WORDS_PER_INPUT] for i in range(0, len(words), WORDS_PER_INPUT)]
        joined = [f" {SEPARATOR} ".join([*g, ""]) for g in groups]
        encoded = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        flat = np.concatenate([np.array(e.ids, np.uint32) for e in encoded])
        ends = np.flatnonzero(flat == self.separator)
        return np.diff(ends, prepend=-1) - 1, flat[flat != self.separator]

    def _learn(self, words: pa.Array) -> None:
        """Remember the ids of ``words``, none of which is known."""
        odd = pc.match_substring(words, SEPARATOR)
        for word in words.filter(odd).to_pylist():
            ids = np.array(self._ids(word), np.uint32)
            self._add(pa.array([word]), np.array([len(ids)]), ids)
        plain = words.filter(pc.invert(odd))
        stems, closing = _split(plain)
        parts = pc.unique(pa.concat_arrays([stems, closing]))
        entries = self._find(parts)
        if (unknown := entries < 0).any():
            new, first = parts.filter(pa.array(unknown)), len(self.words)
            self._add(new, *self._encode_words(new.to_pylist()))
            entries[unknown] = first + np.arange(len(new))
        composed = pc.not_equal(plain, stems)
        if pc.any(composed).as_py():
            both = [pc.index_in(part.filter(composed), parts).to_numpy() for part in (stems, closing)]
            ids, ends = self._gather(entries[np.stack(both, axis=1).ravel()])
            self._add(plain.filter(composed), np.diff(ends[1::2], prepend=0), ids)

    def _find(self, words: pa.Array) -> np.ndarray:
        """Places of ``words`` in the cache, -1 for those that are not in it."""
        return pc.fill_null(pc.index_in(words, self.words), -1).to_numpy().astype(np.int64)

    def _gather(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words by their place in the cache, and where each word ends."""
        sizes = self.sizes[entries]
        ends = np.cumsum(sizes, dtype=np.int32)
        at = np.repeat(self.starts[entries] - (ends - sizes), sizes)
        at += np.arange(len(at), dtype=np.int32)
        return self.ids[at], ends

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in text order, and for each text the position after its last id."""
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        if len(self.words) > self.cache_words:
            self._forget()
        entries = self._find(coded.dictionary)
        if (unknown := entries < 0).any():
            new, first = coded.dictionary.filter(pa.array(unknown)), len(self.words)
            self._learn(new)
            entries[unknown] = first + pc.index_in(new, self.words.slice(first)).to_numpy()
        ids, ends = self._gather(entries[coded.indices.to_numpy()])
        offsets = words.offsets.to_numpy()
        return ids, np.append(0, ends)[offsets[1:] - offsets[0]].astype(np.int64)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, shared by the tasks that it runs."""
    return WordTokenizer(path)
