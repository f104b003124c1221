"""Tests for the quadratic discriminant (QDA) classifier: scoring, held-out accuracy, edge cases."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridelake.llm.arrays import to_struct_array
from ridelake.llm.quality_classifier import (
    FEATURE_NAMES,
    QualityModel,
    filter_by_quality,
    train_quality_model,
    extract_document_features,
)
from ridelake.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, make_dataframe, records, rows


def collect_scores(model: QualityModel, docs) -> list[float]:
    scored = extract_document_features(docs).select(
        "doc_id", model.score(F.col("statistics"))
    )
    return [score for _, score in rows(scored)]


def test_scores_match_reference_qda_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(3)
    labels = np.repeat([0, 1], [40, 160])
    features = (
        rng.normal(size=(200, len(FEATURE_NAMES))) * (2 - labels[:, None])
        + labels[:, None] / 3
    )
    examples = make_dataframe(
        spark,
        statistics=to_struct_array(**dict(zip(FEATURE_NAMES, features.T))),
        quality=labels,
    )
    class_covs = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]

    def density(label: int) -> np.ndarray:
        pooled = 0.7 * class_covs[label] + 0.3 * (
            0.2 * class_covs[0] + 0.8 * class_covs[1]
        )
        covariance = 0.9 * pooled + 0.1 * np.diag(features.var(axis=0))
        centered = features - features[labels == label].mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ni,ij,nj->n", centered, np.linalg.inv(covariance), centered
        )
        return np.exp(-mahalanobis_sq / 2) / math.sqrt(np.linalg.det(covariance))

    model = QualityModel.fit(examples.repartition(3), pooling=0.3, ridge=0.1)
    expected = 161 * density(1) / (161 * density(1) + 41 * density(0))
    assert model.probabilities(features) == pytest.approx(expected)


def test_predicts_held_out_labels(spark, largest):
    labels = read_column_by_id(largest, "labels", "quality")
    scored = records(quality_scores(spark, largest))
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0) for r in scored
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scored)
    for label in (0, 1):
        class_rows = (row for row in scored if labels.get(row["doc_id"]) == label)
        predictions = [row["predicted"] for row in class_rows if row["held_out"]]
        assert predictions.count(label) >= 0.97 * len(predictions) > 50


def test_scores_ignore_held_out_labels_and_extra_columns(spark, generated, tmp_path):
    labels = pq.read_table(f"{generated}/labels.parquet").to_pylist()
    for row in labels:
        row["quality"] ^= zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    projected_docs = pq.read_table(
        f"{generated}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(projected_docs, tmp_path / "documents.parquet")
    assert_same_rows(
        quality_scores(spark, str(tmp_path)), quality_scores(spark, generated)
    )


def test_scores_edge_cases_and_filters_low_quality_documents(spark):
    train_docs = make_documents(
        spark, [*(prose(n, 30 + 9 * n) for n in range(60)), *map(junk, range(20))]
    )
    qualities = [1] * 60 + [0] * 20 + [1, 0, None]
    labels = make_dataframe(spark, doc_id=[*range(80), 0, None, 1], quality=qualities)
    model = train_quality_model(extract_document_features(train_docs), labels)
    scores = collect_scores(
        model,
        make_documents(spark, [*EDGE_CASE_TEXTS, "x" * 3_000_000, prose(0, 300_000)]),
    )
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]

    texts = [prose("a"), prose("a"), prose("b"), *map(junk, range(100, 104))]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [1, 1, None, 2, 3, 4, 5])
    )
    result = filter_by_quality(docs, model)
    assert (result.columns, rows(result.select("doc_id"))) == (
        docs.columns,
        [(None,), (1,), (1,)],
    )
    assert collect_scores(model, make_documents(spark, [])) == []


@pytest.mark.parametrize(
    ("qualities", "score"), [([], 0.5), ([1, 1], 0.75), ([0, 1], 0.5)]
)
def test_falls_back_to_prior_with_insufficient_training_data(spark, qualities, score):
    docs = make_documents(spark, ["same", "same"])
    labels = spark.createDataFrame(
        list(enumerate(qualities)), "doc_id long, quality int"
    )
    model = train_quality_model(extract_document_features(docs), labels)
    assert collect_scores(model, docs) == pytest.approx([score] * 2)
