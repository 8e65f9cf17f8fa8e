"""Language identification from averaged subword embeddings.

Every text is the average of the embeddings of its hashed byte n-grams; a
linear softmax over it names the language.  Both are trained by stochastic
gradient descent on a bounded sample of labelled rows.  A text is rejected
when it has no letter, when its calibrated probability is below nearly all
that the model gives to texts it did not train on, or when its n-grams are
unusual for the language: the softmax alone is often sure about texts in none.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, StringType, StructField, StructType

from tidewater.llm.batches import text_slices, value_bytes, value_offsets
from tidewater.operators.sizing import small_side

BUCKETS = 1 << 13
NGRAMS = (2, 3, 4)
#: One bucket of a text and its share among the text's n-grams.
SHARE = np.dtype([("bucket", "<u2"), ("share", "<f4")])
#: Language of texts without a letter.
UNDETERMINED = "und"

#: ASCII letters in lower case, other ASCII bytes as spaces, all else as it is.
_FOLDED = np.array([b | 32 if chr(b).isalpha() else 32 for b in range(128)] + list(range(128, 256)), np.uint32)


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every n-gram that does not leave its text."""
    data, offsets = _FOLDED[value_bytes(texts)], value_offsets(texts).astype(np.int64)
    ends = offsets[1:] - offsets[0]
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    buckets, owners = [], []
    for n in NGRAMS:
        if len(data) < n:
            continue
        code = np.full(len(data) - n + 1, n, np.uint32)
        for i in range(n):
            code = (code ^ data[i : len(data) - n + 1 + i]) * np.uint32(16777619)
        inside = np.arange(len(code)) + n <= ends[text[: len(code)]]
        buckets.append((code >> np.uint32(19))[inside])
        owners.append(text[: len(code)][inside])
    if not buckets:
        return np.zeros(0, np.uint32), np.zeros(0, np.int32)
    return np.concatenate(buckets), np.concatenate(owners)


@F.arrow_udf(BinaryType())
def _features(texts: pa.Array) -> pa.Array:
    """The buckets that a text has, with their shares among its n-grams (:data:`SHARE`)."""
    rows = []
    for part in text_slices([pa.record_batch([pc.fill_null(texts, "")], names=["text"])], 0):
        for i in range(part.num_rows):
            counts = np.bincount(_ngrams(part.column(0).slice(i, 1))[0], minlength=BUCKETS)
            found = np.flatnonzero(counts)
            shares = np.empty(len(found), SHARE)
            shares["bucket"], shares["share"] = found, counts[found] / max(1, counts.sum())
            rows.append(shares.tobytes())
    return pa.array(rows, pa.binary())


@dataclass
class LanguageModel:
    """Scores of every bucket for every language, and the limits below which texts are rejected.

    ``usual`` tells how much more frequent a bucket is in a language than if
    all buckets were equally frequent, as a logarithm.
    """

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    usual: np.ndarray
    least: float
    least_usual: float = 0.0

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        logits = means + self.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, text: Column) -> Column:
        """``language``, ``score`` (0 to 1) and ``accepted`` of a text column."""
        kind = StructType(
            [
                StructField("language", StringType()),
                StructField("score", DoubleType()),
                StructField("accepted", BooleanType()),
            ]
        )

        @F.arrow_udf(kind)
        def named(texts: pa.Array) -> pa.Array:
            texts = pc.fill_null(texts, "")
            means, usual = [], []
            for part in text_slices([pa.record_batch([texts], names=["text"])], 0, 1 << 20):
                bucket, owner = _ngrams(part.column(0))
                total = np.maximum(1, np.bincount(owner, minlength=part.num_rows))
                sums = [
                    np.bincount(owner, self.scores[:, k][bucket], part.num_rows) / total
                    for k in range(len(self.languages))
                ]
                means.append(np.stack(sums, axis=1))
                language = (means[-1] + self.bias).argmax(axis=1)
                usual.append(np.bincount(owner, self.usual[bucket, language[owner]], part.num_rows) / total)
            odds = self.probabilities(np.concatenate(means)) if means else np.zeros((0, 1))
            letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            best = np.array([*self.languages, UNDETERMINED])[np.where(letters, odds.argmax(axis=1), -1)]
            score = np.where(letters, odds.max(axis=1), 0.0)
            known = np.concatenate([np.zeros(0), *usual]) >= self.least_usual
            return pa.StructArray.from_arrays(
                [pa.array(best, pa.string()), pa.array(score), pa.array(letters & known & (score >= self.least))],
                names=["language", "score", "accepted"],
            )

        return named(text)


def train(
    labelled: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    id_col: str = "doc_id",
    per_language: int = 600,
    dimensions: int = 16,
    steps: int = 3000,
    seed: int = 7,
) -> LanguageModel:
    """Fit a model on at most ``per_language`` rows of each language.

    Rows without a text or a language are left out, the sample is the rows
    with the smallest hashes of ``id_col``.  The driver gets the n-gram
    shares of the sample and holds them once, as ``BUCKETS`` floats a row.  One row in five is held
    back to calibrate the scores: one factor sharpens or flattens them, and
    the limits for acceptance lie well below the scores of right answers.  Without labelled texts the model knows no language but ``und``
    and accepts every text with a letter.
    """
    rows = labelled.where(f"`{text_col}` RLIKE '\\\\p{{L}}' AND `{language_col}` IS NOT NULL")
    by_hash = Window.partitionBy("language").orderBy("hash", "id")
    named = rows.select(F.col(language_col).alias("language"), F.col(id_col).alias("id"))
    # hashes are spread evenly over 64 bits: twice the share that is wanted leaves few rows to rank
    share = F.least(F.lit(1.0), (2 * per_language + 100) / F.count(F.lit(1)))
    limits = named.groupBy("language").agg((share * 2.0**64 - 2.0**63).alias("limit"))
    chosen = (
        named.withColumn("hash", F.xxhash64("id"))
        .join(small_side(limits), "language")
        .where(F.col("hash") <= F.col("limit"))
        .withColumn("nth", F.row_number().over(by_hash))
        .where(F.col("nth") <= per_language)
        .select("id", "nth")
    )
    sample = (
        rows.select(F.col(id_col).alias("id"), F.col(language_col).alias("language"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "id")
        .select("language", "nth", _features("text").alias("shares"))
        .orderBy("nth", "language")
        .collect()
    )
    if not sample:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1)), np.zeros(1), np.zeros((BUCKETS, 1)), 0.0)
    languages = sorted({r["language"] for r in sample})
    shares = np.zeros((len(sample), BUCKETS), np.float32)
    for row, r in zip(shares, sample):
        found = np.frombuffer(r["shares"], SHARE)
        row[found["bucket"]] = found["share"]
    truth = np.array([languages.index(r["language"]) for r in sample])
    held = np.arange(len(sample)) % 5 == 4 if len(sample) >= 10 else np.ones(len(sample), bool)
    learn = np.flatnonzero(~held) if len(sample) >= 10 else np.arange(len(sample))

    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    weights = np.zeros((dimensions, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    for step in range(steps):
        rate = 20 * (1 - step / steps)
        batch = random.choice(learn, 32)
        mean = shares[batch] @ embeddings
        logits = mean @ weights + bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True)
        error[np.arange(len(batch)), truth[batch]] -= 1
        error /= len(batch)
        into = shares[batch].T @ (error @ weights.T)
        weights -= 0.05 * rate * mean.T @ error
        bias -= 0.005 * rate * error.sum(axis=0)
        embeddings -= rate * into

    # averaging is linear, so each bucket has its scores once and for all
    scores = embeddings @ weights
    means = shares[held] @ scores
    frequency = np.stack([shares[learn[truth[learn] == k]].sum(axis=0) for k in range(len(languages))], axis=1)
    frequency = frequency / np.maximum(1, frequency.sum(axis=0)) + 0.01 / BUCKETS
    usual = np.log(frequency * BUCKETS)

    def loss(factor: float) -> float:
        odds = LanguageModel(languages, scores, bias * factor, usual, 0).probabilities(means * factor)
        return float(-np.log(np.maximum(odds[np.arange(len(means)), truth[held]], 1e-9)).mean())

    factor = min(2.0 ** np.arange(-4, 5), key=loss)
    model = LanguageModel(languages, scores * factor, bias * factor, usual, 0.0)
    odds = model.probabilities(means * factor)
    hit = odds.argmax(axis=1) == truth[held]
    right = odds.max(axis=1)[hit]
    chance = 1 / len(languages)
    model.least = chance + 0.25 * (float(right.min(initial=1.0)) - chance)
    if hit.any():
        # halfway from evenly spread n-grams to the least usual texts but for one in a hundred
        own = (shares[held] @ usual)[hit, truth[held][hit]]
        model.least_usual = 0.5 * float(np.quantile(own, 0.01))
    return model
