"""Test base metrics against a Python reference and the CRF against brute-force enumeration."""

import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from ridelake.llm.line_crf import PRIOR_WEIGHTS, LineCrf, Lines
from ridelake.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_rules,
    count_document_frequencies,
    train_line_crf,
    mark_document_specific_lines,
)
from ridelake.llm.queries import rule_verdicts
from ridelake.llm.sampling import SampleBound
from ridelake.llm.text import TextBuffer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import make_dataframe, rows

MENU = "Home | News | Shop | Contact"
SAMPLE_LINES = Lines(
    TextBuffer(
        pa.array([f"{MENU}\n{prose(1, 60)}\n\nBUY!!", "alone", "a a\na a\nend."])
    )
)


def reference_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeats = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def make_crf(params: np.ndarray) -> LineCrf:
    return LineCrf(params[:-4], params[-4:].reshape(2, 2))


def score_all_labelings(crf: LineCrf) -> dict[tuple, float]:
    non_first_lines = np.flatnonzero(SAMPLE_LINES.numbers)
    return {
        tuple(labels): labels @ SAMPLE_LINES.features @ crf.weights
        + crf.transitions[labels[non_first_lines - 1], labels[non_first_lines]].sum()
        for labels in map(np.array, product((0, 1), repeat=len(SAMPLE_LINES.rows)))
    }


@pytest.mark.parametrize("seed", range(8))
def test_viterbi_finds_highest_scoring_labeling(seed):
    crf = make_crf(np.random.default_rng(seed).normal(size=len(PRIOR_WEIGHTS) + 4))
    scores = score_all_labelings(crf)
    assert tuple(crf.decode(SAMPLE_LINES)) == max(scores, key=scores.get)


def test_log_likelihood_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    params = rng.normal(size=len(PRIOR_WEIGHTS) + 4)
    labels = rng.integers(0, 2, len(SAMPLE_LINES.rows))

    def log_likelihood(theta: np.ndarray) -> float:
        scores = score_all_labelings(make_crf(theta))
        return scores[tuple(labels)] - np.logaddexp.reduce(list(scores.values()))

    deltas = np.eye(len(params)) * 1e-5
    expected = [
        (log_likelihood(params + delta) - log_likelihood(params - delta)) / 2e-5
        for delta in deltas
    ]
    assert make_crf(params).gradient(SAMPLE_LINES, labels) == pytest.approx(
        expected, abs=1e-6
    )


def test_base_rules_handle_edge_cases_and_thresholds(spark):
    distinct_words = [f"w{n}" for n in range(50)]
    boundary_cases = [
        distinct_words,
        distinct_words[1:],
        distinct_words + ["x"] * 50,
        distinct_words + ["x"] * 51,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, boundary_cases),
        junk(0),
        prose(1, 150_000) * 2,
        "a\n" * 20_000,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts * 2, [*range(len(texts))] * 2)
    )
    result = apply_rules(docs, LineCrf.prior())
    expected = [(n, *reference_metrics(text)) for n, text in enumerate(texts)] * 2
    assert rows(result.select("doc_id", *COUNT_COLUMNS, "base_failed")) == sorted(
        expected
    )
    assert result.filter("base_failed AND kept").isEmpty()
    assert rows(apply_rules(make_documents(spark, []), LineCrf.prior())) == []


def test_trained_crf_removes_boilerplate_and_filters_by_content_ratio(spark):
    good_texts = [f"{MENU}\n{prose(n)}\nCOPYRIGHT 2020" for n in range(30)]
    labels = make_dataframe(
        spark, doc_id=[*range(42), None], quality=[1] * 30 + [0] * 12 + [None]
    )
    crf = train_line_crf(
        make_documents(spark, [*good_texts, *map(junk, range(12))]), labels
    )
    assert not np.allclose(crf.weights, LineCrf.prior().weights)
    texts = [f"Up | Down | Left\n{prose('a')}\n{junk(100, size)}" for size in (20, 300)]
    result = apply_rules(make_documents(spark, texts, [None, 1]), crf)
    assert rows(result.select("doc_id", "base_failed", "kept", "content")) == [
        (None, False, True, prose("a")),
        (1, False, False, prose("a")),
    ]
    assert np.allclose(
        train_line_crf(make_documents(spark, []), labels).weights,
        LineCrf.prior().weights,
    )


def test_document_frequency_counts_each_line_once_per_row(spark):
    docs = with_conflicting_columns(
        make_documents(spark, ["a\nb\na", "a\nc", "a\nc", None, "d"])
    )
    assert count_document_frequencies(docs, {"a", "b", "c"}) == {"a": 3, "b": 1, "c": 2}


def test_lines_of_heavily_duplicated_text_remain_document_specific():
    lines = [MENU, prose(1, 30), prose(2, 30), prose(3, 10)]
    for counts in ([3, 1, 1, 2], [9_000, 500, 480, 1]):
        assert mark_document_specific_lines(
            lines, dict(zip(lines, counts))
        ).tolist() == [False, True, True, True]


def test_boilerplate_labels_use_rows_outside_training_sample(spark, monkeypatch):
    monkeypatch.setattr(LineCrf, "fit", lambda lines, labels: labels.tolist())
    docs = make_documents(
        spark, [f"{prose(n, 60)}\n{prose('footer', 10)}" for n in range(9)]
    )
    labels = make_dataframe(spark, doc_id=[0, 1], quality=[1, 1])
    assert train_line_crf(docs, labels, SampleBound(texts=1)) == [1, 1, 0]


def test_verdicts_match_quality_labels_on_generated_documents(spark, generated):
    texts = read_column_by_id(generated, "documents", "text")
    labels = read_column_by_id(generated, "labels", "quality")
    verdicts = rows(rule_verdicts(spark, generated))
    assert [row[:7] for row in verdicts] == [
        (n, *reference_metrics(texts[n])) for n in sorted(texts)
    ]
    for label in (0, 1):
        kept_flags = [
            row[7] for row in verdicts if labels.get(row[0]) == label and not row[6]
        ]
        assert kept_flags.count(bool(label)) >= 0.97 * len(kept_flags) > 10
