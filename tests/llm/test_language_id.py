"""Tests for language identification: held-out accuracy, rejection and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridelake.llm.language_id import Subwords, train_language_model
from ridelake.llm.queries import languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_same_rows, records, rows

# Synthetic languages. The first two share some syllables.
LANGUAGES = {
    "aa": SYLLABLES[:12],
    "bb": SYLLABLES[8:],
    "cc": "да не ли мо ру ко".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    labels = [*LANGUAGES] * 30
    texts = [prose(n, 150, LANGUAGES[label]) for n, label in enumerate(labels)]
    docs = make_documents(
        spark, [*texts, None, "123", prose(0)], lang=[*labels, "aa", "aa", None]
    )
    return train_language_model(with_conflicting_columns(docs))


def collect_predictions(spark, model, texts) -> list[tuple]:
    predictions = make_documents(spark, texts).select(
        "doc_id", model.predict(F.col("text")).alias("p")
    )
    return [row[1:] for row in rows(predictions.select("doc_id", "p.*"))]


def test_subwords_do_not_cross_word_boundaries():
    weights = np.ones((2**18, 1))
    weights[0] = 0
    # "ab" has the subwords a, b, _a, ab, b_, _ab, ab_ and _ab_.
    counts = Subwords.of(["ab", "", "AB, ab!", "1 2", "ab " * 200_000, "a"]).sums(
        weights
    )
    assert counts.ravel().tolist() == [8, 0, 16, 0, 1_600_000, 4]


def test_classifies_unseen_texts_and_rejects_unknown_language(spark, model):
    known_texts = [prose("unseen", 40, syllables) for syllables in LANGUAGES.values()]
    *known_preds, unknown_pred = collect_predictions(
        spark, model, [*known_texts, prose(1, 40, "θα λο μι ξε".split())]
    )
    assert [(lang, rejected) for lang, _, rejected in known_preds] == [
        (n, False) for n in LANGUAGES
    ]
    assert all(score > 0.9 for _, score, _ in known_preds)
    assert unknown_pred[0] in LANGUAGES and unknown_pred[2]


def test_supports_more_languages_than_dimensions(spark):
    syllables = {f"l{n:02d}": words(n, 12) for n in range(24)}
    labels = [*syllables] * 10
    texts = [prose(n, 100, syllables[label]) for n, label in enumerate(labels)]
    trained_model = train_language_model(make_documents(spark, texts, lang=labels))
    unseen = [
        prose("unseen", 100, lang_syllables) for lang_syllables in syllables.values()
    ]
    assert [lang for lang, *_ in collect_predictions(spark, trained_model, unseen)] == [
        *syllables
    ]


def test_scores_are_calibrated(spark, model):
    labels = ["aa", "bb"] * 400
    predictions = collect_predictions(
        spark,
        model,
        (prose(-n, 2, LANGUAGES[label]) for n, label in enumerate(labels, 1)),
    )
    accuracy = np.mean(
        [lang == expected for (lang, *_), expected in zip(predictions, labels)]
    )
    assert np.mean([score for _, score, _ in predictions]) == pytest.approx(
        accuracy, abs=0.04
    )


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    long_text = (
        f"{prose(1, 20_000, LANGUAGES['aa'])} {prose(2, 200_000, LANGUAGES['cc'])}"
    )
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = ½ Ⅷ", long_text]
    predictions = collect_predictions(spark, model, texts)
    for text, (lang, score, rejected) in zip(texts, predictions):
        if any(map(str.isalpha, text or "")):
            assert lang in LANGUAGES and 0 < score <= 1
        else:
            assert (lang, score, rejected) == ("und", 0, True)
    assert predictions[-1][0] == "cc"
    assert collect_predictions(spark, model, []) == []


@pytest.mark.parametrize(
    ("labels", "expected"), [([], ("und", 0)), (["xx"], ("xx", 1))]
)
def test_trains_on_zero_or_one_language(spark, labels, expected):
    trained_model = train_language_model(
        make_documents(spark, ["word"] * len(labels), lang=labels)
    )
    assert collect_predictions(spark, trained_model, ["word"])[0][:2] == expected


def test_conflicting_labels_yield_valid_probability(spark):
    trained_model = train_language_model(
        make_documents(spark, ["a"] * 3, lang=["xx", "yy", "zz"])
    )
    ((lang, score, _),) = collect_predictions(spark, trained_model, ["a"])
    assert lang in trained_model.languages and 0 < score <= 1


def test_classifies_held_out_documents_without_label_leakage(
    spark, generated, tmp_path
):
    docs = pq.read_table(f"{generated}/documents.parquet").to_pylist()
    expected = {
        d["doc_id"]: d["lang"] for d in docs if zlib.crc32(b"%d" % d["doc_id"]) % 4 == 2
    }
    masked_docs = [
        {**row, "lang": "zz"} if row["doc_id"] in expected else row for row in docs
    ]
    pq.write_table(
        pa.Table.from_pylist(masked_docs[::-1]), tmp_path / "documents.parquet"
    )
    result = languages(spark, str(tmp_path)).toArrow()
    predictions = {
        row["doc_id"]: row["lang_pred"] for row in records(result) if row["held_out"]
    }
    assert predictions.keys() == expected.keys()
    assert len(predictions.items() & expected.items()) >= 0.98 * len(expected)
    assert_same_rows(result, languages(spark, generated))
