"""Toxicity grades by cumulative-link ordinal regression.

The model knows ordered severities 0, 1, ... and learns one weight per text
feature, shared by all of them, and a threshold between each two.  A
document's expected severity is the sum of its chances to pass each threshold.

Features are whole words and pieces of words, so that inflected and compound
insults count too.  Every feature that is clearly more frequent in toxic
documents is kept; most words have none, and so vectors are sparse.

Labels say whether a document is toxic, not how much.  Toxic documents are
graded by the number of their words that carry a feature: those above the
median are severe.

The model is fitted on a random sample of at most ``SAMPLE`` labelled
documents, of which only feature vectors leave the tasks.  A text that many of
them share counts once, so that its words don't pass for common ones.  Every
document is scored, over its whole text.  Null and empty texts have no
features; they get the severity of a clean text.  Documents without a label,
or with a null one, are left out of the fit.  Without toxic examples nothing
is toxic.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payatlas.llm.common import cut_lineage, documents, map_partitions, map_rows, plain_words

SAMPLE = 8_000
PIECES = range(4, 7)
MIN_DOCUMENTS = 3
MIN_Z = 4.0
MIN_LIFT = 10
STEPS = 500
PENALTY = 1e-4
WORDS_KNOWN = 500_000


class Vectors:
    """Sparse feature vectors, one a row, made of the counts of each feature."""

    def __init__(self, counts: list[dict[int, int]], width: int):
        self.height, self.width = len(counts), width
        self.row = np.repeat(np.arange(len(counts)), np.array([len(c) for c in counts], dtype=int))
        self.column = np.fromiter(chain.from_iterable(counts), int)
        self.value = np.log1p(np.fromiter(chain.from_iterable(c.values() for c in counts), float))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.height)

    def sums(self, shares: np.ndarray) -> np.ndarray:
        """Each feature's sum over the rows, times the share of each row."""
        return np.bincount(self.column, self.value * shares[self.row], self.width)


class Model(NamedTuple):
    features: dict[str, int]
    weights: np.ndarray     # one for each feature, then that of their number
    thresholds: np.ndarray  # ascending

    def chances(self, counts: list[dict[int, int]]) -> np.ndarray:
        """Chance of each document to pass each threshold."""
        return _logistic(Vectors(counts, len(self.weights)).times(self.weights)[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _pieces(word: bytes) -> set[str]:
    """The word with marked ends, and its runs of letters."""
    marked = f"^{word.decode(errors='replace')}$"
    return {marked} | {marked[a:a + n] for n in PIECES for a in range(len(marked) - n + 1)}


class Featurizer:
    """Counts the features of words; remembers words it has seen."""

    def __init__(self, features: dict[str, int]):
        self.features, self.known = features, {}

    def _of(self, word: bytes) -> tuple[int, ...]:
        if len(self.known) > WORDS_KNOWN:
            self.known.clear()
        found = tuple(self.features[p] for p in _pieces(word) if p in self.features)
        self.known[word] = found
        return found

    def counts(self, words: list[bytes]) -> dict[int, int]:
        """Count of each feature, and after the last one that of words with any."""
        counts, known, marked = defaultdict(int), self.known, len(self.features)
        for word in words:
            found = known.get(word)
            if found is None:
                found = self._of(word)
            if found:
                counts[marked] += 1
                for feature in found:
                    counts[feature] += 1
        return counts


def _choose_features(examples: DataFrame, toxic: int, clean: int) -> dict[str, int]:
    """Pieces that are significantly and far more frequent in toxic documents."""

    def count(slices):
        seen = Counter(), Counter()
        for labels, texts in slices:
            for label, text in zip(labels, texts):
                seen[label].update(set().union(*map(_pieces, set(plain_words(text)))))
        yield [(piece, seen[1][piece], seen[0][piece]) for piece in seen[0] | seen[1]]

    a, b = F.col("toxic") / toxic, F.col("clean") / max(clean, 1)
    share = (F.col("toxic") + F.col("clean")) / (toxic + clean)
    z = (a - b) / F.sqrt(F.greatest(share * (1 - share) * (1 / toxic + 1 / max(clean, 1)), F.lit(1e-12)))
    best = (map_partitions(examples, count, "piece string, toxic long, clean long")
            .groupBy("piece").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .filter((F.col("toxic") >= MIN_DOCUMENTS) & (z >= MIN_Z) & (a >= MIN_LIFT * b)))
    return {piece: i for i, piece in enumerate(sorted(r["piece"] for r in best.select("piece").collect()))}


def fit_ordinal(x: Vectors, grades: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by gradient descent on the cumulative chances.

    Toxic documents are few; together they count as much as the clean ones.
    """
    passed = grades[:, None] > np.arange(levels - 1)
    toxic = grades > 0
    share = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))[:, None]
    rate = (share * passed).sum(axis=0)
    start = np.log((1 - rate + 1e-3) / (rate + 1e-3))
    values = np.concatenate([np.zeros(x.width), start])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        weights, thresholds = values[:x.width], values[x.width:]
        error = share * (_logistic(x.times(weights)[:, None] - thresholds) - passed)
        slope = np.concatenate([x.sums(error.sum(axis=1)), -error.sum(axis=0)])
        slope[:x.width] += PENALTY * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        values -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        values[x.width:].sort()
    return values[:x.width], values[x.width:]


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on the documents that ``labels`` (doc_id, toxic) says something of."""
    chosen = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic IN (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(sample))

    examples = cut_lineage(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").distinct())
    number = Counter({r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()})
    features = _choose_features(examples, number[1], number[0]) if number[1] else {}
    if not features:
        return Model({}, np.zeros(1), np.array([30.0, 30.0]))

    def count(labels, texts):
        counts = Featurizer(features).counts
        return ((label, counts(plain_words(text))) for label, text in zip(labels, texts))

    rows = map_rows(examples, count, "toxic int, counts map<int, int>").collect()
    toxic, counts = np.array([r["toxic"] for r in rows]), [r["counts"] for r in rows]
    marked = np.array([c.get(len(features), 0) for c in counts])
    severe = marked > np.median(marked[toxic == 1])
    return Model(features, *fit_ordinal(Vectors(counts, len(features) + 1), toxic * (1 + severe), levels=3))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Expected severity of every document, its likeliest grade, and if toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    featurizers: dict[str, Featurizer] = defaultdict(lambda: Featurizer(shared.value.features))

    def rate(doc_ids, texts):
        counts = featurizers["own"].counts
        passed = shared.value.chances([counts(plain_words(text)) for text in texts])
        for doc_id, chances in zip(doc_ids, passed):
            yield doc_id, float(chances.sum()), int((chances >= 0.5).sum()), bool(chances[0] >= 0.5)

    return map_rows(docs.select("doc_id", "text"), rate,
                    "doc_id long, expected_severity double, severity int, toxic boolean")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model of the labelled ones."""
    docs = documents(spark, folder)
    return score(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet")))
