"""Text quality from a regularised quadratic discriminant over document statistics.

Each class gets a mean and a covariance, shrunk towards its diagonal. A text's score is the
difference of the two log densities, whose Mahalanobis distances come from Cholesky factors
that are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm import wordhash
from shoplake.llm.tables import stored, text_session

FEATURES = [
    "log_words",
    "log_word_length",
    "upper_case",
    "digits",
    "punctuation",
    "white_space",
    "distinct_words",
    "distinct_pairs",
]
#: Weight of the diagonal in a class covariance, and the least variance of a feature.
SHRINKAGE, LEAST_VARIANCE = 0.1, 1e-4

_KINDS = np.array(
    [
        [65 <= b <= 90 for b in range(256)],
        [48 <= b <= 57 for b in range(256)],
        [32 < b < 128 and not chr(b).isalnum() for b in range(256)],
        [b == 32 or 9 <= b <= 13 for b in range(256)],
    ]
)


def document_features(column: pa.Array) -> np.ndarray:
    """One row of FEATURES for every text; shares enter as square roots, sizes as logarithms."""
    data, offsets = wordhash.text_bytes(column)
    rows = []
    for words in wordhash.words(column, wordhash.NOT_SPACE):
        at = slice(words.row, words.row + len(words) + 1)
        text, bounds = data[offsets[at][0] : offsets[at][-1]], offsets[at] - offsets[at][0]
        n_bytes, n_words = np.maximum(np.diff(bounds), 1), np.diff(words.first)
        shares = []
        for kind in _KINDS:
            sums = np.concatenate([[0], np.cumsum(kind[text])])
            shares.append((sums[bounds[1:]] - sums[bounds[:-1]]) / n_bytes)
        pairs = wordhash.windows(words.hashes, 2)
        distinct = [
            (len(set(words.hashes[a:b].tolist())), len(set(pairs[a : max(a, b - 1)].tolist())))
            for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)
        ]
        some = np.maximum(n_words, 1)
        repeated = (np.array(distinct) / np.stack([some, np.maximum(n_words - 1, 1)], 1)).T
        length = n_bytes * (1 - shares[3]) / some
        rows.append(np.stack([np.log1p(n_words), np.log1p(length), *np.sqrt(shares), *np.sqrt(repeated)], 1))
    return np.concatenate(rows) if rows else np.zeros((0, len(FEATURES)))


def store_features(docs: DataFrame) -> DataFrame:
    """(doc_id, features) of every row of ``docs(doc_id, text)``, written to the work folder; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.array(list(document_features(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.record_batch([batch.column("doc_id"), features], ["doc_id", "features"])

    text_session(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(docs.mapInArrow(run, "doc_id long, features array<double>"), "text-features")


@dataclass
class QuadraticDiscriminant:
    """Per class 0 and 1: share of the training rows, mean and Cholesky factor; None for an absent class."""

    classes: list[tuple[float, np.ndarray, np.ndarray] | None]

    def probability(self, features: np.ndarray) -> np.ndarray:
        """How likely each row belongs to class 1; 0.5 when nothing was learned."""
        low, high = self.classes
        if low is None or high is None:
            return np.full(len(features), 0.5 if low is high else float(low is None))
        difference = self._log_density(features, *high) - self._log_density(features, *low)
        return 1 / (1 + np.exp(-np.clip(difference, -500, 500)))

    @staticmethod
    def _log_density(features: np.ndarray, share: float, mean: np.ndarray, factor: np.ndarray) -> np.ndarray:
        scaled = np.linalg.solve(factor, (features - mean).T)
        return np.log(share) - np.log(np.diag(factor)).sum() - (scaled**2).sum(0) / 2


def fit_quality(features: DataFrame, labels: DataFrame) -> QuadraticDiscriminant:
    """Fit on all rows of ``features`` that ``labels(doc_id, label)`` marks 0 or 1; other labels are ignored.

    Only sums and products of features per class leave the executors.
    """
    pairs = list(combinations_with_replacement(range(len(FEATURES)), 2))
    column = F.col("features")
    sums = [F.sum(column[i]) for i in range(len(FEATURES))] + [F.sum(column[i] * column[j]) for i, j in pairs]
    known = labels.where("label in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), "label")
    rows = {r[0]: r[1:] for r in features.join(known, "doc_id").groupBy("label").agg(F.count("*"), *sums).collect()}
    total = sum(r[0] for r in rows.values())
    classes: list[tuple[float, np.ndarray, np.ndarray] | None] = [None, None]
    for label, (n, *values) in rows.items():
        mean = np.array(values[: len(FEATURES)]) / n
        covariance = np.zeros((len(FEATURES), len(FEATURES)))
        for (i, j), value in zip(pairs, values[len(FEATURES) :], strict=True):
            covariance[i, j] = covariance[j, i] = value / n - mean[i] * mean[j]
        spread = np.diag(np.maximum(np.diag(covariance), 0) + LEAST_VARIANCE)
        shrunk = (1 - SHRINKAGE) * covariance + SHRINKAGE * spread + LEAST_VARIANCE * np.eye(len(FEATURES))
        classes[int(label)] = n / total, mean, np.linalg.cholesky(shrunk)
    return QuadraticDiscriminant(classes)


def score_quality(features: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """(doc_id, score) for every row of ``features``: how likely the text is good, from 0 to 1.

    Empty texts are scored like any other; repeated rows are returned as often as they occur.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.record_batch([batch.column("doc_id"), pa.array(model.probability(values))], ["doc_id", "score"])

    return features.mapInArrow(run, "doc_id long, score double")
