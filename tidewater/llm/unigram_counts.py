"""Token counts under a unigram vocabulary, worked out on a trie of words.

The best segmentation of a word extends the best segmentations of its
prefixes, so words with a common beginning share that part of the work.
Sorted words visit their trie depth first: the scores along the current path
stay in a list, and each word goes on where it leaves the word before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import text_slices

#: Stands for the white space before a word.
SPACE = "▁"
#: How much less than the worst piece a character outside the vocabulary scores.
PENALTY = 10.0


class UnigramTrie:
    """Counts the tokens of words; ``pieces`` maps each piece to its log probability.

    A character that is no piece costs one token for each of its UTF-8 bytes.
    Of equally good segmentations the one whose last piece is longest counts.
    """

    def __init__(self, pieces: dict[str, float], cache_words: int = 1_000_000):
        self.pieces = pieces
        self.unknown = min(pieces.values(), default=0.0) - PENALTY
        # a piece can only end here if all its own endings are known too
        self.endings = {piece[i:] for piece in pieces for i in range(len(piece))}
        self.cache_words = cache_words
        self._forget()

    def _forget(self) -> None:
        self.words, self.counts = pa.array([], pa.string()), np.zeros(0, np.int64)

    def count_words(self, words: list[str]) -> list[int]:
        """Tokens of each of the ``words``, which are distinct and in order."""
        scores, tokens, path, found = [0.0], [0], "", []
        for word in words:
            shared = len(commonprefix([path, word]))
            del scores[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                char = word[end - 1]
                best, count = -np.inf, 0
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    if piece not in self.endings:
                        break
                    score = self.pieces.get(piece)
                    if score is not None and scores[start] + score >= best:
                        best, count = scores[start] + score, tokens[start] + 1
                if char not in self.pieces and scores[end - 1] + self.unknown > best:
                    best = scores[end - 1] + self.unknown
                    count = tokens[end - 1] + len(char.encode())
                scores.append(best)
                tokens.append(count)
            found.append(tokens[-1])
            path = word
        return found

    def count_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Words and tokens of each text."""
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = lists.flatten().dictionary_encode()
        if len(self.words) > self.cache_words:
            self._forget()
        new = coded.dictionary.filter(pc.is_null(pc.index_in(coded.dictionary, self.words)))
        if len(new):
            new = new.take(pc.sort_indices(new))
            counts = self.count_words([SPACE + word if word else "" for word in new.to_pylist()])
            self.words = pa.concat_arrays([self.words, new])
            self.counts = np.append(self.counts, counts)
        of_word = self.counts[pc.index_in(coded.dictionary, self.words).to_numpy()]
        at, offsets = coded.indices.to_numpy(), lists.offsets.to_numpy()
        sums = (np.append(0, np.cumsum(each)) for each in ((of_word > 0)[at], of_word[at]))
        words, tokens = (np.diff(total[offsets - offsets[0]]) for total in sums)
        return words, tokens


def ranked_pieces(model_path: str) -> dict[str, float]:
    """Log probabilities for the pieces of a vocabulary that only ranks them.

    By Zipf's law a piece's probability falls with its rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    plain = [
        i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    total = np.log(np.sum(1 / np.arange(1, len(plain) + 1)))
    return {model.id_to_piece(i): float(-np.log(rank) - total) for rank, i in enumerate(plain, 1)}


@lru_cache(maxsize=1)
def _trie(model_path: str) -> UnigramTrie:
    return UnigramTrie(ranked_pieces(model_path))


def token_counts(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every whole text.

    Words are runs without ASCII white space; each is segmented on its own,
    with a sign for the space before it.  Null and empty texts have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, tokens = _trie(model_path).count_texts(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words), pa.array(tokens)], names=["doc_id", "n_words", "n_tokens"]
            )

    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    return texts.mapInArrow(count, "doc_id BIGINT, n_words BIGINT, n_tokens BIGINT")
