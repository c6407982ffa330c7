"""Quality classifier trained on weak labels.

Heuristic labellers vote on every document. How they agree and disagree over the whole
corpus tells how accurate each one is: expectation-maximisation fits that to the counts of
the vote patterns. The resulting posterior labels train a linear scorer on hashed word
shapes, which also judges documents on which the labellers abstain.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, islice
from operator import eq
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from giftmart.llm.batches import small_batches
from giftmart.llm.columns import with_computed
from giftmart.session import shared_dir

FEATURES = 256
TRAINING_DOCS = 20_000
PLACES = 1 << 53  # documents are drawn by a hash in this range
MIN_WORDS = 10
# Beside the shapes: words that equal the next one, and words that the text has used before.
REPEATED, REUSED = b"= next", b"= earlier"

# Letters become a or A, digits 0; characters beyond Latin-1 arrive as "?" and count as letters.
CLASSES = bytes(ord("a" if chr(c).islower() or c == ord("?") or chr(c).isalpha() and not chr(c).isupper() else
                    "A" if chr(c).isupper() else "0" if chr(c).isdigit() else " " if chr(c).isspace() else chr(c))
                if c < 128 or chr(c).isalpha() or chr(c).isspace() else c for c in range(256))
PLAIN = {b"a", b"Aa", b"A", b"0", *(word + mark for word in (b"a", b"Aa", b"A", b"0") for mark in (b".", b",", b";", b":"))}
SYMBOLS = set(b"#*$%&|<>")

# Labeller: share of words with the fault above which it votes "low", and below which "good".
LABELLERS = {
    "symbols": (0.3, 0.02),
    "shouting": (0.5, 0.2),
    "repetition": (0.3, 0.05),
    "odd_words": (0.4, 0.1),
    "reuse": (0.85, 0.7),
}


class Weights(NamedTuple):
    """A linear scorer: one weight for each feature, and the intercept."""

    coefficients: np.ndarray
    intercept: float


def word_shapes(text: str) -> Counter:
    """How often each word shape occurs, and how many words repeat.

    A shape has one sign for each run of lower-case letters, capitals, digits or a mark.
    """
    signs = np.frombuffer(text.encode("latin-1", "replace").translate(CLASSES), np.uint8)
    starts = np.append(True, signs[1:] != signs[:-1]) if len(signs) else np.empty(0, bool)
    shapes = Counter(signs[starts].tobytes().split())
    words = text.split()
    if words:
        shapes[REPEATED] = sum(map(eq, words, islice(words, 1, None)))
        shapes[REUSED] = len(words) - len(set(words))
    return shapes


def n_words(shapes: Counter) -> int:
    return shapes.total() - shapes[REPEATED] - shapes[REUSED]


def votes(shapes: Counter) -> list[int]:
    """Per labeller 1 (low), 0 (good) or -1 (abstains, as all do on very short texts)."""
    n = n_words(shapes)
    if n < MIN_WORDS:
        return [-1] * len(LABELLERS)
    faults = {
        "symbols": sum(count for shape, count in shapes.items() if not SYMBOLS.isdisjoint(shape)),
        "shouting": sum(count for shape, count in shapes.items() if shape[:1] == b"A" and shape[1:2] != b"a"),
        "repetition": shapes[REPEATED],
        "odd_words": sum(count for shape, count in shapes.items() if shape not in PLAIN and shape not in (REPEATED, REUSED)),
        "reuse": shapes[REUSED],
    }
    return [1 if faults[name] > low * n else 0 if faults[name] < good * n else -1
            for name, (low, good) in LABELLERS.items()]


def features(shapes: Counter) -> np.ndarray:
    """Shares of the word shapes, hashed into a fixed number of places."""
    hashed = np.zeros(FEATURES)
    for shape, count in shapes.items():
        hashed[crc32(shape) % FEATURES] += count
    return hashed / max(1, n_words(shapes))


def votes_of(text: Column) -> Column:
    @arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in small_batches(batches):
            yield pa.array([votes(word_shapes(text)) for text in batch.to_pylist()], pa.list_(pa.int32()))

    return run(F.coalesce(text, F.lit("")))


def examples_of(text: Column) -> Column:
    """Votes and features of a text, by one worker."""
    @arrow_udf("struct<votes array<int>, features array<double>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in small_batches(batches):
            shapes = [word_shapes(text) for text in batch.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array(map(votes, shapes), pa.list_(pa.int32())),
                                              pa.array(map(features, shapes), pa.list_(pa.float64()))], names=["votes", "features"])

    return run(F.coalesce(text, F.lit("")))


def fit_labellers(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Estimate accuracies from vote patterns: P(low | pattern), and P(votes low | class) per labeller.

    Starts from the majority; labellers are taken to err independently, and abstaining says nothing.
    """
    low, good = (patterns == 1).astype(float), (patterns == 0).astype(float)
    voted = low + good
    posterior = (low.sum(axis=1) + 0.5) / (voted.sum(axis=1) + 1)
    for _ in range(steps):
        weights = np.stack([counts * (1 - posterior), counts * posterior])
        prior = (weights.sum(axis=1) + 1) / (weights.sum() + 2)
        rates = (weights @ low + [[0.1], [0.9]]) / (weights @ voted + 1)
        likelihood = np.log(prior) + low @ np.log(rates).T + good @ np.log(1 - rates).T
        posterior = 1 / (1 + np.exp(np.clip(likelihood[:, 0] - likelihood[:, 1], -500, 500)))
    return posterior, rates


def train(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> Weights | None:
    """Fit the labellers on all documents and the scorer on about ``training_docs`` of them.

    Good and low documents are drawn separately, so that rare ones are learnt from at any
    table size, and weighted back to their shares of the table. Returns None where the
    votes on all documents don't tell two kinds apart.
    """
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(PLACES))
    found = (docs.groupBy(votes_of(F.col("text")).alias("votes"))
             .agg(F.count("*").alias("count"), F.min(place).alias("first")).collect())  # at most 3 ^ labellers rows
    found = [row for row in found if max(row["votes"]) >= 0]
    if not found:
        return None
    patterns, counts, first = (np.array([row[name] for row in found]) for name in ("votes", "count", "first"))
    posterior, _ = fit_labellers(patterns, counts.astype(float))
    classes = [posterior <= 0.5, posterior > 0.5]
    sizes = [int(counts[members].sum()) for members in classes]
    if not all(sizes):
        return None
    # Half of the sample for each class, and what a small class leaves for the other; never none of a class.
    limits = [max(int(min(1.0, max(training_docs / 2, training_docs - other) / size) * PLACES), int(first[members].min()) + 1)
              for members, size, other in zip(classes, sizes, reversed(sizes))]
    low_of = F.create_map(*chain.from_iterable(
        (F.lit(",".join(map(str, pattern))), F.lit(float(p))) for pattern, p in zip(patterns.tolist(), posterior)))
    low = F.try_element_at(low_of, F.array_join(F.col("of.votes").cast("array<string>"), ","))
    shared_dir(docs.sparkSession)
    drawn = docs.where(place < max(limits)).select(place.alias("place"), "text")
    examples = with_computed(drawn, {"of": examples_of(F.col("text"))}).withColumn("low", low)
    labelled = (examples.where(F.col("low").isNotNull() & (F.col("place") < F.when(F.col("low") > 0.5, limits[1]).otherwise(limits[0])))
                .select((F.col("low") > 0.5).cast("double").alias("label"), F.abs(2 * F.col("low") - 1).alias("weight"),
                        array_to_vector(F.col("of.features")).alias("features")).checkpoint())
    drawn = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    stands_for = F.when(F.col("label") == 1, sizes[1] / drawn[1.0]).otherwise(sizes[0] / drawn[0.0])
    model = (LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=30)
             .fit(labelled.withColumn("weight", F.col("weight") * stands_for)))
    return Weights(model.coefficients.toArray(), model.intercept)


def classify(docs: DataFrame, weights: Weights | None = None) -> DataFrame:
    """Add ``quality`` (0 to 1) and ``accepted`` (0.5 or more), training first if no weights are given.

    A null or blank text has quality 0. Where the votes don't tell two kinds of documents
    apart, as in an empty table, every other text has quality 1. Equal texts have equal quality. Columns
    of these names are replaced, all others kept.
    """
    weights = weights or train(docs)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in small_batches(batches):
            quality = []
            for text in batch.to_pylist():
                shapes = word_shapes(text)
                low = features(shapes) @ weights.coefficients + weights.intercept if weights else -np.inf
                quality.append(1 / (1 + np.exp(min(low, 500))) if shapes else 0.0)
            yield pa.array(quality, pa.float64())

    return (docs.withColumn("quality", score(F.coalesce("text", F.lit(""))))
            .withColumn("accepted", F.col("quality") >= 0.5))
