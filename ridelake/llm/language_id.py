"""Language identification from the average of a text's hashed subword embeddings.

Subwords are character n-grams of length one to four within a word and its two boundaries. Their
embeddings and a linear softmax are trained by stochastic gradient descent (Joulin et al., 2017) on
a bounded sample. Held-out texts are then used to calibrate the probabilities and the rejection
thresholds.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.arrays import sizes_to_offsets, to_struct_array
from ridelake.llm.sampling import SampleBound, sample_labelled_texts
from ridelake.llm.text import map_text_batches

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, rejected: boolean>"
_LONGEST_SUBWORD = 4
_BUCKET_BITS = 17
_DIMENSIONS = 16
_HASH_FACTOR = np.uint32(0x9E3779B1)
_BOUNDARY = np.uint32(ord(" "))
_CHARACTERS_PER_STEP = 2**18
_PASSAGE_WORDS = (2, 4, 8, 16, 32, 64)
_MINIBATCH = 32
_LEAST_STEPS = 300
_LEARNING_RATE = 16.0
# Averaging scales down the embedding gradients but not the output layer's, so clip its updates.
_MAX_OUTPUT_STEP = 0.1
_CALIBRATION_INTERVAL = 5


class Subwords(NamedTuple):
    """Texts as a flat array of lowercase code points, with non-letters replaced by boundaries."""

    points: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Subwords:
        lowercased = [f" {text.lower()}" for text in texts]
        joined = "".join([*lowercased, " " * _LONGEST_SUBWORD])
        chars = np.frombuffer(joined.encode("utf-32-le"), "<U1")
        code_points = np.where(
            np.strings.isalpha(chars), chars.view(np.uint32), _BOUNDARY
        )
        return cls(code_points, sizes_to_offsets([len(text) for text in lowercased]))

    def buckets(self, start: int, end: int) -> np.ndarray:
        """Return subword hash buckets by length and start position, or 0 where there is none."""
        bucket_ids = np.empty((_LONGEST_SUBWORD, end - start), np.intp)
        hashes = np.zeros(end - start, np.uint32)
        valid = self.points[start:end] != _BOUNDARY
        for offset in range(_LONGEST_SUBWORD):
            next_chars = self.points[start + offset : end + offset]
            hashes = (hashes + next_chars) * _HASH_FACTOR
            if offset == 1:
                valid |= next_chars != _BOUNDARY
            elif offset > 1:
                valid &= self.points[start + offset - 1 : end + offset - 1] != _BOUNDARY
            bucket_ids[offset] = ((hashes >> (32 - _BUCKET_BITS)) + 1) * valid
        return bucket_ids

    def sums(self, table: np.ndarray) -> np.ndarray:
        """Sum the rows of ``table`` indexed by each text's subword buckets."""
        totals = np.zeros((len(self.offsets) - 1, table.shape[1]))
        for start in range(0, self.offsets[-1], _CHARACTERS_PER_STEP):
            end = min(start + _CHARACTERS_PER_STEP, self.offsets[-1])
            position_sums = sum(
                table.take(buckets, axis=0) for buckets in self.buckets(start, end)
            )
            low, high = np.searchsorted(self.offsets, [start, end - 1], "right")
            text_starts = np.maximum(self.offsets[low - 1 : high] - start, 0)
            totals[low - 1 : high] += np.add.reduceat(
                position_sums, text_starts, dtype=np.float64
            )
        return totals


class ModelOutput(NamedTuple):
    """Per-text logits, subword count and fraction of subwords seen in training."""

    logits: np.ndarray
    subwords: np.ndarray
    familiar: np.ndarray

    def log_probabilities(self, scale: float, length_exponent: float) -> np.ndarray:
        """Return the temperature-scaled log-softmax of the logits.

        Averaged embeddings don't gain confidence with length, so longer texts get a lower
        temperature.
        """
        scaled = (
            self.logits
            * (scale * np.maximum(self.subwords, 1) ** length_exponent)[:, None]
        )
        return scaled - np.logaddexp.reduce(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier whose ``output`` layer maps mean subword embeddings to logits.

    ``table`` has a row per hash bucket: its embedding, a trained flag, and a 1 to count subwords.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    least_score: float = 0.5
    least_familiar: float = 0.5

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred``, its probability ``score`` and a ``rejected`` flag.

        Texts are never truncated. Rejected predictions still report the most likely language, and
        ties are broken alphabetically. Null texts and texts without letters get ``und`` with score
        0, as do all texts if the model had no training data. As a column expression, this works on
        any DataFrame, including one that is empty or has duplicate rows or extra columns.
        """
        return map_text_batches(self._predictions, _PREDICTION_SCHEMA, text)

    def _predictions(self, texts: pa.Array) -> pa.Array:
        outputs = self._evidence(texts.to_pylist())
        probabilities = np.exp(outputs.log_probabilities(self.sharpness, self.growth))
        is_determined = (outputs.subwords > 0) & (self.languages != (UNDETERMINED,))
        predicted = np.array(self.languages)[probabilities.argmax(axis=1)]
        scores = np.where(is_determined, probabilities.max(axis=1), 0.0)
        return to_struct_array(
            lang_pred=np.where(is_determined, predicted, UNDETERMINED),
            score=scores,
            rejected=(scores <= self.least_score)
            | (outputs.familiar < self.least_familiar),
        )

    def _evidence(self, texts: Sequence[str]) -> ModelOutput:
        sums = Subwords.of(texts).sums(self.table)
        means = sums / np.maximum(sums[:, -1:], 1)
        return ModelOutput(means[:, :-2] @ self.output, sums[:, -1], means[:, -2])

    def calibrated(
        self, passages: list[str], labels: np.ndarray, precision: float
    ) -> LanguageModel:
        """Return a model with temperature and rejection thresholds fitted to held-out passages."""
        if not passages:
            return self
        outputs = self._evidence(passages)
        # Smooth the targets as in Platt scaling, to avoid overconfidence on an error-free sample.
        smoothing = 1 / (len(labels) + 2)

        def loss(params: tuple[float, float]) -> float:
            log_probs = outputs.log_probabilities(*params)
            return -(
                (1 - smoothing) * log_probs[np.arange(len(labels)), labels].mean()
                + smoothing * log_probs.mean()
            )

        scale, length_exponent = min(
            product(np.geomspace(0.01, 10, 25), (0.0, 0.25, 0.5)), key=loss
        )
        log_probs = outputs.log_probabilities(scale, length_exponent)
        confidence_order = np.argsort(-log_probs.max(axis=1), kind="stable")
        is_correct = (log_probs.argmax(axis=1) == labels)[confidence_order]
        valid_cutoffs = np.flatnonzero(
            is_correct.cumsum() >= precision * np.arange(1, len(is_correct) + 1)
        )
        rejected = confidence_order[valid_cutoffs.max(initial=-1) + 1 :]
        return replace(
            self,
            sharpness=float(scale),
            growth=length_exponent,
            least_score=float(
                np.exp(log_probs[rejected]).max(initial=self.least_score)
            ),
            least_familiar=min(
                float(np.quantile(outputs.familiar, 1 - precision)), 0.9
            ),
        )


def train_language_model(
    docs: DataFrame,
    bound: SampleBound = SampleBound(),
    epochs: int = 2,
    precision: float = 0.99,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang`` from a sample of ``docs`` limited by ``bound``.

    Texts are split into passages of varying length, all of which are used. Every fifth text per
    language is held out for calibration, so that accepted predictions reach ``precision`` on its
    passages. Rows with a null text or label and extra columns are ignored; duplicates count once.
    """
    labelled = docs.select(F.col("lang").cast("string").alias("label"), "text")
    sample = sample_labelled_texts(labelled, bound)
    languages = tuple(sorted({language for language, _ in sample})) or (UNDETERMINED,)
    training = []
    calibration = []
    language_counts = Counter()
    for language, text in sample:
        language_counts[language] += 1
        split = (
            training
            if language_counts[language] % _CALIBRATION_INTERVAL
            else calibration
        )
        split.append((languages.index(language), text))
    rng = np.random.default_rng(0)
    layers = _fit_sgd(*_split_passages(training, rng), len(languages), epochs, rng)
    return LanguageModel(languages, *layers).calibrated(
        *_split_passages(calibration, rng), precision
    )


def _split_passages(
    examples: list[tuple[int, str]], rng: np.random.Generator
) -> tuple[list[str], np.ndarray]:
    """Split texts into labelled passages of random word counts, dropping any without letters."""
    passages, labels = [], []
    for label, text in examples:
        words = text.split()
        ends = rng.choice(_PASSAGE_WORDS, len(words)).cumsum()
        for start, end in pairwise([0, *ends[ends < len(words)], len(words)]):
            passage = " ".join(words[start:end])
            if any(map(str.isalpha, passage)):
                passages.append(passage)
                labels.append(label)
    return passages, np.array(labels, np.int64)


def _fit_sgd(
    passages: list[str],
    labels: np.ndarray,
    num_classes: int,
    epochs: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the embedding table and output layer by minibatch SGD with linear learning rate decay."""
    embeddings = np.zeros((2**_BUCKET_BITS + 1, _DIMENSIONS), np.float32)
    output = rng.normal(size=(_DIMENSIONS, num_classes)).astype(np.float32)
    is_trained = np.zeros(len(embeddings), bool)
    num_steps = (
        max(_LEAST_STEPS, math.ceil(epochs * len(passages) / _MINIBATCH))
        if passages
        else 0
    )
    batches = np.resize(rng.permutation(len(passages)), (num_steps, _MINIBATCH))
    for step, batch in enumerate(batches):
        active_buckets, frequencies = _compute_subword_frequencies(
            [passages[i] for i in batch]
        )
        hidden = frequencies @ embeddings[active_buckets]
        logits = hidden @ output
        grad = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
        grad[np.arange(_MINIBATCH), labels[batch]] -= 1
        grad *= _LEARNING_RATE * (1 - step / num_steps) / _MINIBATCH
        embeddings[active_buckets] -= frequencies.T @ (grad @ output.T)
        output -= (hidden.T @ grad).clip(-_MAX_OUTPUT_STEP, _MAX_OUTPUT_STEP)
        is_trained[active_buckets] = True
    if num_classes < _DIMENSIONS:
        # The output layer is linear, so pre-applying it gives the same logits from narrower rows.
        embeddings = embeddings @ output
        output = np.eye(num_classes)
    is_subword = np.arange(len(embeddings)) > 0
    return np.column_stack([embeddings, is_trained, is_subword]), output


def _compute_subword_frequencies(passages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that occur in the passages and their relative frequency per passage."""
    subwords = Subwords.of(passages)
    buckets = subwords.buckets(0, subwords.offsets[-1])
    rows = np.repeat(np.arange(len(passages)), np.diff(subwords.offsets))
    encoded = pa.array(buckets[buckets > 0]).dictionary_encode()
    active_buckets = encoded.dictionary.to_numpy()
    columns = encoded.indices.to_numpy()
    flat_idx = (
        np.broadcast_to(rows, buckets.shape)[buckets > 0] * len(active_buckets)
        + columns
    )
    counts = np.bincount(
        flat_idx, minlength=len(passages) * len(active_buckets)
    ).reshape(len(passages), -1)
    return active_buckets, (counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
