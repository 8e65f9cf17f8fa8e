"""Allow or block web addresses by rules and, where none fits, by a linear model.

The model is a logistic regression on hashed character n-grams of host and
path, fitted by gradient descent to a small table of labelled addresses.
Everything here is built from column functions, so no address leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stage

BUCKETS = 1 << 14
NGRAMS = (3, 4)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case.

    Empty for null and for text without ``://``.
    """
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to the next ``?`` or ``#``; empty for null and for text without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``rule`` and ``verdict`` of the longest of ``rules`` that fits, or null.

    A rule is a verdict and an address such as ``example.org/fr/``.  It fits
    its host and all subdomains when the path starts with the rule's.  Every
    address is tried against every rule, so keep them to some thousands.
    """
    parts = [(verdict, rule, *rule.partition("/")) for verdict, rule in rules]
    if not parts:
        return F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    fits = [
        F.when(
            F.endswith(F.concat(F.lit("."), host), F.lit(f".{own_host}")) & F.startswith(path, F.lit(slash + start)),
            F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, rule, own_host, slash, start in parts
    ]
    return F.array_max(F.array(*fits))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once and not wherever ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _features(host: Column, path: Column) -> Column:
    """Bucket of every character n-gram, and one that all addresses share."""

    def of_size(text: Column, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(text) - n + 1))
        return F.transform(starts, lambda at: F.pmod(F.xxhash64(F.substring(text, at, F.lit(n))), F.lit(BUCKETS)).cast("int"))

    text = F.concat(F.lit("/"), host, path)
    return _once(text, lambda text: F.concat(F.array(F.lit(BUCKETS)), *(of_size(text, n) for n in NGRAMS)))


def _sum(values: Column, of: Column) -> Column:
    """Sum of the elements of ``of`` at the positions ``values``."""
    return F.aggregate(values, F.lit(0.0), lambda total, at: total + F.get(of, at))


def _chance(weights: Column, features: Column) -> Column:
    return 1 / (1 + F.exp(-_sum(features, weights) / F.sqrt(F.size(features))))


@dataclass
class UrlModel:
    """One weight for each bucket, the last one for all addresses."""

    weights: list[float]

    def blocked(self, host: Column, path: Column) -> Column:
        """Probability that an address is to be blocked."""
        listed = F.split(F.lit(",".join(f"{w:.4g}" for w in self.weights)), ",").cast("array<double>")
        return _once(_features(host, path), lambda features: _chance(listed, features))


def train(
    labelled: DataFrame,
    url_col: str = "url",
    blocked_col: str = "blocked",
    most_rows: int = 2000,
    steps: int = 150,
    rate: float = 4.0,
    decay: float = 0.0005,
) -> UrlModel:
    """Fit a model to labelled addresses: ``steps`` of gradient descent over all of them.

    ``blocked_col`` is a boolean.  Rows with a null in either column are left
    out.  One task holds the table, so of a larger one only the ``most_rows``
    addresses with the smallest hashes are used.  Without any row, every
    address gets the probability 0.5.
    """
    url = F.col(url_col)
    rows = (
        labelled.where(url.isNotNull() & F.col(blocked_col).isNotNull())
        .select(F.col(blocked_col).cast("double").alias("truth"), url.alias("address"))
        .orderBy(F.xxhash64("address"), "address", "truth")
        .limit(most_rows)
        .select("truth", _features(host_of(F.col("address")), path_of(F.col("address"))).alias("features"))
    )
    listed = rows.agg(F.collect_list(F.struct("truth", "features")).alias("rows"))
    pairs = listed.select(F.posexplode("rows").alias("example", "row")).select(
        "example", "row.truth", F.explode("row.features").alias("bucket")
    )
    pairs = stage(pairs.coalesce(1), "url-features")
    # sorted, so that a bucket has the same place in both lists
    by_bucket = pairs.groupBy("bucket").agg(F.collect_list("example").alias("all"))
    having = by_bucket.agg(F.array_sort(F.collect_list(F.struct("bucket", "all"))).alias("having"))
    places = having.select(F.posexplode("having").alias("place", "own")).select("place", "own.bucket")
    by_example = pairs.join(places, "bucket").groupBy("example", "truth").agg(F.collect_list("place").alias("all"))
    examples = by_example.agg(F.array_sort(F.collect_list(F.struct("example", "truth", "all"))))
    table = having.select("having", examples.scalar().alias("examples"))

    def improved(weights: Column, _: Column) -> Column:
        def error(example: Column) -> Column:
            n = F.size(example["all"])
            return (_chance(weights, example["all"]) - example["truth"]) / F.sqrt(n) / F.size("examples")

        def moved(errors: Column) -> Column:
            return F.zip_with(weights, "having", lambda w, h: w * (1 - rate * decay) - rate * _sum(h["all"], errors))

        return _once(F.transform("examples", error), moved)

    start = F.transform("having", lambda _: F.lit(0.0))
    fitted = table.select("having.bucket", F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, improved).alias("weights")).first()
    weights = [0.0] * (BUCKETS + 1)
    for bucket, weight in zip(fitted["bucket"], fitted["weights"]):
        weights[bucket] = weight
    return UrlModel(weights)


def judge(pages: DataFrame, model: UrlModel, rules: Sequence[tuple[str, str]] = (), limit: float = 0.5) -> DataFrame:
    """``pages`` (with ``host`` and ``path``) and the ``rule`` that fits, the ``verdict`` and ``score``.

    Where no rule fits, the rule is null and the verdict is ``block`` for
    addresses whose ``score``, the model's probability, is at least ``limit``.
    Every row is judged on its own, so repeated rows get equal verdicts, and
    an address without host and path is judged by the model like any other.
    """
    host, path = F.col("host"), F.col("path")
    ruled = pages.withColumn("_fits", fitting_rule(host, path, rules)).withColumn("score", model.blocked(host, path))
    return ruled.select(
        *pages.columns,
        F.col("_fits.rule").alias("rule"),
        F.coalesce("_fits.verdict", F.when(F.col("score") >= limit, "block").otherwise("allow")).alias("verdict"),
        "score",
    )
