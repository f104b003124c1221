"""Document quality scoring with regularised quadratic discriminant analysis on text features.

Good and bad documents are each modelled as a Gaussian. Following Friedman (1989), each class's
covariance is shrunk towards the pooled covariance, then towards the per-feature variances. Training
uses all labelled rows: Spark aggregates their moments, and only the sums are collected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.arrays import mark_duplicates, to_struct_array
from ridelake.llm.text import (
    CAPITALS,
    DIGITS,
    SYMBOLS,
    WORD_CHARACTERS,
    TextBuffer,
    map_text_batches,
)

ACCEPT_SCORE = 0.3
FEATURE_NAMES = (
    "words",
    "word_length",
    "line_length",
    "symbols",
    "capitals",
    "digits",
    "exclamations",
    "stops",
    "repeated_words",
    "echoed_words",
    "repeated_phrases",
)

# Pseudocounts added to each text's length so that very short texts don't produce extreme ratios.
_EXTRA_WORDS, _EXTRA_CHARACTERS = 5, 25
_MIN_VARIANCE = 1e-6


def extract_features(text: Column) -> Column:
    """Return a struct of ``FEATURE_NAMES`` for the full text, treating null as empty.

    Sizes are log-transformed and ratios are arcsine-square-root-transformed to stabilise variance.
    """
    fields = ", ".join(f"{name}: double" for name in FEATURE_NAMES)
    return map_text_batches(_extract_features_batch, f"struct<{fields}>", text)


def _extract_features_batch(batch: pa.Array) -> pa.Array:
    texts = TextBuffer(batch)
    words = texts.words
    word_count = texts.tally(words.rows) + _EXTRA_WORDS
    char_count = texts.count(WORD_CHARACTERS) + _EXTRA_CHARACTERS

    def arcsine_char_ratio(charset: bytes) -> np.ndarray:
        return np.arcsin(np.sqrt(texts.count(charset) / char_count))

    def arcsine_word_ratio(mask: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(texts.tally(words.rows[mask]) / word_count))

    return to_struct_array(
        words=np.log(word_count),
        word_length=np.log(char_count / word_count),
        line_length=np.log(word_count / texts.count(b"\n")),
        symbols=arcsine_char_ratio(SYMBOLS),
        capitals=arcsine_char_ratio(CAPITALS),
        digits=arcsine_char_ratio(DIGITS),
        exclamations=arcsine_char_ratio(b"!?"),
        stops=arcsine_char_ratio(b".,;:"),
        repeated_words=arcsine_word_ratio(mark_duplicates(words.hashes, words.rows)),
        echoed_words=arcsine_word_ratio(words.echoes()),
        repeated_phrases=arcsine_word_ratio(words.in_repeated_window(3)),
    )


class Gaussian(NamedTuple):
    """A class's mean and the precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant shared by all classes."""
        mahalanobis_sq = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return np.log(self.whitening.diagonal()).sum() - mahalanobis_sq / 2


@dataclass(frozen=True)
class QualityModel:
    """The prior log odds of a good document, plus a Gaussian per class if both had examples."""

    log_odds: float
    good: Gaussian | None = None
    bad: Gaussian | None = None

    @classmethod
    def fit(
        cls, examples: DataFrame, pooling: float = 0.5, ridge: float = 0.1
    ) -> QualityModel:
        """Fit on the ``statistics`` and ``quality`` columns, ignoring labels other than 0 and 1.

        ``pooling`` and ``ridge`` are the weights of the two shrinkage steps. If either class has no
        examples, every score is the smoothed fraction of good examples (0.5 for empty input).
        """
        if not (0 <= pooling <= 1 and 0 < ridge <= 1):
            raise ValueError("Expected 0 <= pooling <= 1 and 0 < ridge <= 1.")
        counts, sums, products = _compute_moments(examples)
        log_odds = math.log((counts[1] + 1) / (counts[0] + 1))
        if not counts.all():
            return cls(log_odds)
        means = sums / counts[:, None]
        total = counts.sum()
        class_covs = (
            products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        )
        pooled_cov = np.average(class_covs, axis=0, weights=counts)
        variances = products.sum(axis=0).diagonal() / total - np.square(
            sums.sum(axis=0) / total
        )
        shrunk_covs = (1 - ridge) * ((1 - pooling) * class_covs + pooling * pooled_cov)
        shrunk_covs += ridge * np.diag(np.maximum(variances, _MIN_VARIANCE))
        bad, good = map(Gaussian.of, means, shrunk_covs)
        return cls(log_odds, good, bad)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of a good document for each row of ``features``."""
        log_odds = np.full(len(features), self.log_odds)
        if self.good is not None:
            log_odds += self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, features: Column) -> Column:
        """Return the non-null probability of a good document from ``extract_features`` output."""

        def score_batch(batch: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(np.column_stack(batch.flatten())))

        return F.arrow_udf(score_batch, "double")(features)


def _compute_moments(examples: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row count, feature sums and sums of pairwise feature products for each class."""
    terms = ["1D", *(f"statistics.{name}" for name in FEATURE_NAMES)]
    sum_exprs = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    )
    by_class = examples.filter(F.col("quality").isin(0, 1)).groupBy("quality")
    moments = np.zeros((2, len(terms), len(terms)))
    rows, columns = np.triu_indices(len(terms))
    for quality, values in by_class.agg(F.expr(f"array({sum_exprs})")).collect():
        moments[int(quality), rows, columns] = moments[int(quality), columns, rows] = (
            values
        )
    return moments[:, 0, 0], moments[:, 0, 1:], moments[:, 1:, 1:]


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``statistics`` feature struct for each row's untruncated text.

    Duplicate rows and rows with a null id are processed like any other, so identical texts get the
    same score. Other columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", extract_features(F.col("text")).alias("statistics"))


def train_quality_model(features: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model on ``features`` and ``labels`` (``doc_id``, ``quality``) without shuffling text.

    Labels are deduplicated, and a document with both labels counts towards both classes. Labels
    that contain a null or match no document are ignored.
    """
    return QualityModel.fit(
        features.join(labels.select("doc_id", "quality").distinct(), "doc_id")
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = ACCEPT_SCORE
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``text`` scores at least ``min_score``.

    A null text is scored as empty. No other column affects the result, regardless of its name.
    """
    return docs.filter(model.score(extract_features(F.col("text"))) >= min_score)
