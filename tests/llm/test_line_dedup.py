"""Tests for line deduplication: matching rules, the sorted-run index and query plans."""

import random
import re

import pyarrow.parquet as pq
import pytest

from ridelake.llm.line_dedup import LineIndex, deduplicate_lines
from ridelake.llm.queries import deduplicated_lines
from ridelake.plain_sql import load_statement
from ridelake.storage.files import Journal
from tests.llm.support import make_documents, with_conflicting_columns
from tests.support.compare import assert_same_rows, explain_plan, records, rows, run_sql

SHARED_LINE = "A line that many have"


def test_matches_reference_sql_on_generated_data(spark, generated):
    result = deduplicated_lines(spark, generated)
    assert not re.search("Python|Arrow|Pandas", explain_plan(result))
    assert_same_rows(result, run_sql(load_statement("deduplicated_lines"), generated))


def test_normalizes_keys_and_handles_edge_cases(spark, nothing_is_small, many_tasks):
    long_text = "\n".join(f"numbered line {n}" for n in range(30_000))
    cases = [
        (
            -5,
            f"{SHARED_LINE}\n{SHARED_LINE}\n123456789\n😀234567890\nÉCOLE NORMALE",
            None,
            5,
            0,
        ),
        (1, f"\t{SHARED_LINE.upper()} \r\nown\n\n123456789", "own\n\n123456789", 4, 1),
        (2, "😀234567890\nécole normale\nÉcole normale", "école normale", 3, 2),
        (3, f"{SHARED_LINE}\u00a0\n{SHARED_LINE}\n", f"{SHARED_LINE}\u00a0\n", 3, 1),
        *[(4, f"{SHARED_LINE}\nonly document four", "only document four", 2, 1)] * 2,
        (4, f"only document four\n{SHARED_LINE}\nx", "only document four\nx", 3, 1),
        (None, f"{SHARED_LINE}\nfirst seen without an id", None, 2, 0),
        (5, "first seen without an id", None, 1, 0),
        (6, None, None, 1, 0),
        (7, "", None, 1, 0),
        (2**62, long_text, None, 30_000, 0),
        (2**62 + 1, long_text, "", 30_000, 30_000),
    ]
    ids, texts, *_ = zip(*cases)
    result = deduplicate_lines(
        with_conflicting_columns(make_documents(spark, texts, ids))
    )
    result_rows = records(result)
    assert all(
        row["lost"] == [("mine", "lost")] and row["dotted.name"] == 1
        for row in result_rows
    )
    actual = [
        (row["doc_id"], row["text"], row["n_lines"], row["n_dropped"])
        for row in result_rows
    ]
    expected = [
        (n, old if new is None else new, *counts) for n, old, new, *counts in cases
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_handles_empty_input(spark):
    result = deduplicate_lines(make_documents(spark, []))
    assert (result.columns, rows(result)) == (
        ["doc_id", "text", "n_lines", "n_dropped"],
        [],
    )


def test_incremental_dedup_compacts_sorted_runs_and_is_idempotent(spark, tmp_path):
    rng = random.Random(1)
    seen = set()
    levels = []
    results = []
    batches = [
        [f"numbered line {n}" for n in rng.sample(range(40), 12)] for _ in range(5)
    ]
    for batch_id, lines in enumerate(batches):
        index = LineIndex(spark, str(tmp_path), fanout=2, buckets=2 + batch_id)
        results.append(
            rows(index.deduplicate(make_documents(spark, ["\n".join(lines)]), batch_id))
        )
        assert results[-1][0][1] == "\n".join(
            line for line in lines if line not in seen
        )
        seen.update(lines)
        levels.append([run.level for run in index.runs()])
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]

    files = [
        file
        for run in index.runs()
        for file in (tmp_path / run.folder).glob("*.parquet")
    ]
    hashes_per_file = [pq.read_table(file)["hash_high"].to_pylist() for file in files]
    assert all(hashes == sorted(hashes) for hashes in hashes_per_file)
    assert sum(map(len, hashes_per_file)) == len(seen) and len(files) <= 4

    assert (
        rows(index.deduplicate(make_documents(spark, ["\n".join(batches[1])]), 1))
        == results[1]
    )
    assert not [
        table for table in spark.catalog.listTables() if "line_run" in table.name
    ]
    with pytest.raises(ValueError, match="Batch 5 has to come before"):
        index.deduplicate(make_documents(spark, []), 6)


def test_batch_failing_before_commit_leaves_index_unchanged(
    spark, tmp_path, monkeypatch
):
    index = LineIndex(spark, str(tmp_path), buckets=2)
    docs = make_documents(spark, [SHARED_LINE])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Journal, "write", lambda *_: 1 / 0)
        index.deduplicate(docs, 0)
    assert rows(index.deduplicate(docs, 0)) == [(0, SHARED_LINE, 1, 0)]


def test_merges_runs_without_shuffle_or_sort(spark, tmp_path, monkeypatch):
    plans, original_write = [], LineIndex._write
    monkeypatch.setattr(
        LineIndex,
        "_write",
        lambda index, run: plans.append(explain_plan(run))
        or original_write(index, run),
    )
    for batch_id in range(2):
        LineIndex(spark, str(tmp_path), fanout=2).deduplicate(
            make_documents(spark, [SHARED_LINE]), batch_id
        )
    first_shuffles, second_shuffles, compaction_shuffles = (
        len(re.findall(r"\) Exchange", plan)) for plan in plans
    )
    assert (
        "SortMergeJoin LeftAnti" in plans[1]
        and len(re.findall(r"\) Sort\n", plans[1])) == 1
    )
    assert (second_shuffles, compaction_shuffles) == (first_shuffles, 0)
