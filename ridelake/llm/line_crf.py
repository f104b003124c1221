"""A linear-chain conditional random field that labels lines as content or boilerplate."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from ridelake.llm.arrays import expand_groups, sizes_to_offsets, mark_duplicates
from ridelake.llm.text import CAPITALS, DIGITS, SYMBOLS, WORD_CHARACTERS, TextBuffer

BOILERPLATE, CONTENT = 0, 1

# Line feature weights before training. Positive weights favour the content label.
PRIOR_WEIGHTS = {
    "bias": 0.0,
    "log_words": 0.7,
    "symbols": -12.0,
    "capitals": -3.0,
    "digits": -2.0,
    "exclamations": -4.0,
    "echoes": -6.0,
    "has_stop": 1.0,
    "duplicate": -1.0,
    "first": -0.5,
    "last": -0.5,
}
_PRIOR_TRANSITIONS = [[0.5, -0.5], [-0.5, 0.5]]
_STEPS, _STEP_SIZE = 120, 0.2


class Lines:
    """Per-line features for a batch of texts, where each text is one CRF sequence."""

    def __init__(self, texts: TextBuffer):
        lines, words = texts.lines, texts.words
        self.rows = lines.rows
        line_counts = texts.tally(lines.rows)
        self.numbers = expand_groups(line_counts)[1]
        self.lasts = sizes_to_offsets(line_counts)[1:] - 1
        self.characters = texts.count(WORD_CHARACTERS, lines.starts)
        word_counts = np.diff(
            np.searchsorted(words.starts, [*lines.starts, texts.offsets[-1]])
        )
        self.duplicate = mark_duplicates(lines.hashes, lines.rows) & (word_counts > 0)
        repeat_counts = np.diff(
            sizes_to_offsets(words.echoes())[sizes_to_offsets(word_counts)]
        )

        def sqrt_char_ratio(charset: bytes) -> np.ndarray:
            return np.sqrt(
                texts.count(charset, lines.starts) / np.maximum(self.characters, 1)
            )

        features = {
            "bias": np.ones(len(self.rows)),
            "log_words": np.log1p(np.minimum(word_counts, 50)),
            "symbols": sqrt_char_ratio(SYMBOLS),
            "capitals": sqrt_char_ratio(CAPITALS),
            "digits": sqrt_char_ratio(DIGITS),
            "exclamations": sqrt_char_ratio(b"!"),
            "echoes": repeat_counts / np.maximum(word_counts, 1),
            "has_stop": sqrt_char_ratio(b".?") > 0,
            "duplicate": self.duplicate,
            "first": self.numbers == 0,
            "last": self.numbers == line_counts[self.rows] - 1,
        }
        self.features = np.column_stack([features[name] for name in PRIOR_WEIGHTS])
        by_line_number = np.argsort(self.numbers)
        step_ends = np.bincount(self.numbers).cumsum()
        # Group line indices by position, from the second line on, to vectorise across sequences.
        self.steps = [by_line_number[start:end] for start, end in pairwise(step_ends)]


@dataclass(frozen=True)
class LineCrf:
    """A CRF with emission weights for the content label and a transition score per label pair."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def prior(cls) -> LineCrf:
        return cls(np.array(list(PRIOR_WEIGHTS.values())), np.array(_PRIOR_TRANSITIONS))

    @classmethod
    def fit(
        cls, lines: Lines, labels: np.ndarray, regularisation: float = 1.0
    ) -> LineCrf:
        """Maximise the likelihood of ``labels`` with Adam, L2-regularised towards the prior."""
        prior_params = np.append(cls.prior().weights, cls.prior().transitions)
        params = prior_params.copy()
        m = np.zeros_like(prior_params)
        v = np.zeros_like(prior_params)
        model = cls(params[:-4], params[-4:].reshape(2, 2))
        for step in range(1, _STEPS + 1):
            grad = model.gradient(lines, labels) - regularisation * (
                params - prior_params
            )
            m = 0.9 * m + 0.1 * grad
            v = 0.99 * v + 0.01 * grad**2
            direction = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            params += _STEP_SIZE * (1 - step / _STEPS) * direction
        return model

    def decode(self, lines: Lines) -> np.ndarray:
        """Return each sequence's most likely labels using Viterbi. Ties resolve to boilerplate."""
        scores = self._forward(lines, np.maximum)
        labels = scores.argmax(axis=1)
        for idx in reversed(lines.steps):
            labels[idx - 1] = (
                scores[idx - 1] + self.transitions.T[labels[idx]]
            ).argmax(axis=1)
        return labels

    def gradient(self, lines: Lines, labels: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient with respect to the weights and transitions.

        Each component is the observed count minus the expected count.
        """
        forward = self._forward(lines, np.logaddexp)
        suffix_scores = self._scores(lines)
        backward = np.zeros_like(forward)
        for idx in reversed(lines.steps):
            backward[idx - 1] = np.logaddexp.reduce(
                self.transitions + suffix_scores[idx, None, :], axis=2
            )
            suffix_scores[idx - 1] += backward[idx - 1]
        log_z = np.logaddexp.reduce(forward[lines.lasts], axis=1)[lines.rows]
        content_probs = np.exp((forward + backward)[:, CONTENT] - log_z)
        idx = np.flatnonzero(lines.numbers)
        pair_scores = (
            forward[idx - 1, :, None] + self.transitions + suffix_scores[idx, None, :]
        )
        expected = np.exp(pair_scores - log_z[idx, None, None]).sum(axis=0)
        observed = np.bincount(2 * labels[idx - 1] + labels[idx], minlength=4)
        return np.append(
            (labels - content_probs) @ lines.features, observed - expected.ravel()
        )

    def _scores(self, lines: Lines) -> np.ndarray:
        return np.column_stack(
            [np.zeros(len(lines.rows)), lines.features @ self.weights]
        )

    def _forward(self, lines: Lines, combine: Callable) -> np.ndarray:
        """Return forward scores per line and label, reducing incoming paths with ``combine``."""
        scores = self._scores(lines)
        for idx in lines.steps:
            path_scores = scores[idx - 1, :, None] + self.transitions
            scores[idx] += combine(path_scores[:, BOILERPLATE], path_scores[:, CONTENT])
        return scores
