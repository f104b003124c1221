"""Tests for the five corpus pipeline stages: injected cases, edge-case rows and task retries."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from ridelake.session import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    junk,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support.compare import make_dataframe, records, rows

BENCHMARK_ITEM = " ".join(words("item", 25))
FOOTER = prose("footer", 10)
ONE_LINE = prose("near", 150).replace("\n", " ")
CLEAN_DOCS = {n: prose(n, 60 + 5 * n).replace("\n", " ", n % 7) for n in range(80)}
JUNK_DOCS = {n: junk(n) for n in range(80, 104)}
INJECTED_DOCS = {
    200: f"{prose(200)}\n{FOOTER}",
    201: f"{prose(201)}\n{FOOTER}",
    202: ONE_LINE,
    203: f"{ONE_LINE} Yozu.",
    204: f"{prose(204)} {BENCHMARK_ITEM}",
}
PARAMETRIZE_STAGES = pytest.mark.parametrize(
    "stage", [pytest.param(stage, id=name) for name, stage in corpus_pipeline.STAGES]
)


def make_corpus(spark, texts, ids=None):
    docs = make_documents(
        spark, texts, ids, lang=[None] * len(texts), source=["one"] * len(texts)
    )
    return docs.withColumn("n_chars", F.length("text").cast("long"))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | JUNK_DOCS | INJECTED_DOCS
    tables = {
        "documents": make_corpus(spark, list(texts.values()), list(texts)),
        "labels": make_dataframe(
            spark,
            doc_id=[*CLEAN_DOCS, *JUNK_DOCS],
            quality=[1] * len(CLEAN_DOCS) + [0] * len(JUNK_DOCS),
        ),
        "benchmark": make_dataframe(spark, item_id=[1], text=[BENCHMARK_ITEM]),
    }
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_removes_only_its_target_cases(spark, folder):
    docs, expected = (
        spark.read.parquet(f"{folder}/documents.parquet"),
        CLEAN_DOCS | JUNK_DOCS | INJECTED_DOCS,
    )
    changes_per_stage = [
        dict.fromkeys(JUNK_DOCS),
        {201: prose(201)},
        {203: None},
        {204: None},
    ]
    for (_, stage), changes in zip(corpus_pipeline.STAGES, changes_per_stage):
        input_docs = docs
        docs = materialize(stage(spark, docs, folder))
        expected = {n: text for n, text in (expected | changes).items() if text}
        assert docs.dtypes == input_docs.dtypes
        assert rows(docs) == [
            (n, text, None, "one", len(text)) for n, text in expected.items()
        ]
    packed = corpus_pipeline.run_pipeline(spark, folder)
    assert {piece["doc_id"] for piece in records(packed)} == expected.keys()


@PARAMETRIZE_STAGES
def test_handles_edge_case_rows_and_conflicting_columns(spark, folder, stage):
    texts = [
        CLEAN_DOCS[5],
        CLEAN_DOCS[5],
        CLEAN_DOCS[6],
        prose("long", 100_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, texts, [5, 5, None, *range(300, 297 + len(texts))])
    )
    result = stage(spark, docs, folder)
    doc_rows = [row for row in records(result) if row["doc_id"] == 5]
    if stage is corpus_pipeline.pack_sequences:
        assert sum(piece["length"] for piece in doc_rows) == doc_rows[0]["doc_tokens"]
    else:
        assert (
            doc_rows[0] == records(docs.filter("doc_id = 5"))[0]
            and result.dtypes == docs.dtypes
        )


@PARAMETRIZE_STAGES
def test_empty_input_returns_no_rows(spark, folder, stage):
    assert rows(materialize(stage(spark, make_corpus(spark, []), folder))) == []


@PARAMETRIZE_STAGES
def test_task_retries_do_not_change_output(spark, folder, stage):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    flaky_docs = docs.mapInArrow(fail_once, docs.schema)
    assert rows(stage(spark, flaky_docs, folder)) == rows(stage(spark, docs, folder))
