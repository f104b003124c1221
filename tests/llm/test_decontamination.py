"""Tests for benchmark leak detection, checked against a reference edit distance implementation."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ridelake.llm import decontamination
from ridelake.llm.decontamination import (
    ItemIndex,
    MatchTolerance,
    decontaminate,
    myers_distances,
    shard_benchmark,
    with_leaks,
)
from ridelake.llm.queries import benchmark_leaks
from ridelake.session import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support.compare import explain_plan, records, rows

BENCHMARK_ITEM = words("item", 30)


def distance(pattern: list, text: list) -> int:
    """Return the minimum edit distance between the pattern and any contiguous span of the text."""
    prev_row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        row = [i]
        for j, token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return min(prev_row)


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    result = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(result))
        result[pos : pos + 1] = rng.choice([[], ["other"], [result[pos], "added"]])
    return result


def items(spark, texts, ids=None):
    return make_documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    ("shortest", "longest"), [(1, 64), (65, 128), (129, 140), (1, 140)]
)
def test_myers_distances_match_reference(shortest, longest):
    rng = np.random.default_rng(longest)
    patterns = rng.integers(0, 3, (longest, 30))
    texts = rng.integers(0, 3, (150, 30))
    lengths = np.array([shortest, longest, *rng.integers(shortest, longest, 28)])
    expected = [
        distance(p[:n], t) for p, n, t in zip(patterns.T, lengths, texts.T.tolist())
    ]
    assert myers_distances(patterns, lengths, texts).tolist() == expected


@pytest.mark.parametrize(
    "vocabulary", [["a", "b", "c", "d"], words(0, 300)], ids=["few", "many"]
)
def test_finds_exactly_the_items_within_edit_budget(vocabulary):
    rng = random.Random(2)
    tolerance = MatchTolerance()
    patterns = [rng.choices(vocabulary, k=length) for length in (5, 9, 16, 33, 64, 70)]
    texts = [
        rng.choices(vocabulary, k=rng.choice([0, 9]))
        + apply_random_edits(rng, item, rng.randint(0, len(item) // 3))
        + rng.choices(vocabulary, k=rng.choice([0, 9]))
        for item in patterns * 12
    ]
    index = ItemIndex(
        pa.table({"item_id": range(6), "text": map(" ".join, patterns)}), tolerance
    )
    results = index.search(pa.array(map(" ".join, texts))).to_pylist()
    for text, leaks in zip(texts, results):
        distances = enumerate(distance(item, text) for item in patterns)
        expected = {
            n: d for n, d in distances if d <= tolerance.budget(len(patterns[n]))
        }
        assert {
            leak["item_id"]: leak["distance"] for leak in leaks if leak["whole"]
        } == expected
    assert 30 < sum(any(leak["whole"] for leak in leaks) for leaks in results) < 72


def test_long_item_is_verified_a_bounded_number_of_times(monkeypatch):
    verified_lengths = []

    def spy_myers_distances(patterns, lengths, texts):
        verified_lengths.extend(lengths.tolist())
        return myers_distances(patterns, lengths, texts)

    monkeypatch.setattr(decontamination, "myers_distances", spy_myers_distances)
    item = words("long item", 20_000)
    shortened = [word for pos, word in enumerate(item) if pos % 20 != 10]
    index = ItemIndex(
        pa.table({"item_id": [1], "text": [" ".join(item)]}), MatchTolerance()
    )
    (leaks,) = index.search(pa.array([" ".join(["x", *shortened, "y"])])).to_pylist()
    assert leaks == [
        {"item_id": 1, "whole": True, "n_words": 20_000, "distance": 1_000}
    ]
    assert verified_lengths.count(20_000) <= 4


@pytest.mark.parametrize("intact", ["first", "last"])
def test_finds_item_with_one_intact_segment_at_any_offset(intact):
    edited = list(BENCHMARK_ITEM)
    for pos in reversed(
        [6, 10, 14, 19, 23, 27] if intact == "first" else [2, 6, 10, 14, 19, 23]
    ):
        edited.insert(pos, "added")
    index = ItemIndex(
        pa.table({"item_id": [1], "text": [" ".join(BENCHMARK_ITEM)]}), MatchTolerance()
    )
    for offset in range(15):
        (leaks,) = index.search(
            pa.array([" ".join(["x"] * offset + edited)])
        ).to_pylist()
        assert leaks == [{"item_id": 1, "whole": True, "n_words": 30, "distance": 6}]


def test_flags_13_gram_overlap_but_not_12_gram_overlap():
    index = ItemIndex(
        pa.table({"item_id": [1], "text": [" ".join(BENCHMARK_ITEM)]}), MatchTolerance()
    )
    for length, expected in ((13, True), (12, False)):
        texts = [
            f"x y {' '.join(BENCHMARK_ITEM[i : i + length])} z"
            for i in range(31 - length)
        ]
        assert set(map(bool, index.search(pa.array(texts)).to_pylist())) == {expected}


@pytest.mark.parametrize("shard_bytes", [10**6, 200])
def test_handles_edge_case_documents_and_items(spark, shard_bytes):
    item = " ".join(BENCHMARK_ITEM)
    short_item = "one two three four five"
    item_texts = [item, item, item, short_item, "too short", None, "", prose(1)]
    benchmark = items(spark, item_texts, [9, 9, 4, 5, 6, 7, 8, None])
    contaminated = {
        100: f"{prose(2, 200_000)} {item}",
        101: "“" + ",\n".join(BENCHMARK_ITEM).upper() + "”",
        102: f"{' '.join(BENCHMARK_ITEM[:20])} {short_item}",
    }
    clean = [*EDGE_CASE_TEXTS, "too short", prose(1), "one two three", "four five"]
    docs = make_documents(
        spark,
        [*contaminated.values(), item, *clean],
        [*contaminated, None, *[0] * len(clean)],
    )
    actual = records(
        with_leaks(with_conflicting_columns(docs), benchmark, shard_bytes=shard_bytes)
    )
    assert len(actual) == 4 + len(clean)
    full_matches = [(4, True, 30, 0), (9, True, 30, 0)]
    assert {
        r["doc_id"]: [tuple(x.values()) for x in r["leaks"]]
        for r in actual
        if r["leaks"]
    } == {
        **dict.fromkeys([100, 101, None], full_matches),
        102: [(5, True, 5, 0), (4, False, 16, 0), (9, False, 16, 0)],
    }


def test_items_sharing_an_id_are_sharded_and_reported_once(spark):
    variants = [words(n, 20) for n in range(60)]
    benchmark = items(spark, list(map(" ".join, variants)), [3] * len(variants))
    assert max(shard.count() for shard in shard_benchmark(benchmark, 3_000)) < 35
    truncated = [word for variant in variants[:20] for word in variant[2:]]
    docs = make_documents(
        spark, [" ".join(truncated), " ".join(truncated + variants[40]), prose("clean")]
    )
    actual = records(with_leaks(docs, benchmark, shard_bytes=3_000).orderBy("doc_id"))
    leaks = [[tuple(leak.values()) for leak in row["leaks"]] for row in actual]
    assert leaks == [[(3, True, 20, 2)], [(3, True, 20, 0)], []]


def test_clean_documents_are_not_materialized_between_shards(spark, monkeypatch):
    materialized = []

    def spy_materialize(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(decontamination, "materialize", spy_materialize)
    item_texts = [prose(f"item {n}", 20) for n in range(6)]
    docs = make_documents(spark, [*item_texts, *map(prose, range(200))])
    clean_docs = decontaminate(docs, items(spark, item_texts), shard_bytes=300)
    assert rows(clean_docs) == rows(docs.filter("doc_id >= 6"))
    assert 0 < max(table.count() for table in materialized) <= 6


def test_preserves_clean_rows_and_handles_empty_inputs(spark):
    item = " ".join(BENCHMARK_ITEM)
    docs = with_conflicting_columns(make_documents(spark, [item, "clean", None]))
    result = decontaminate(docs, items(spark, [item]))
    assert records(result.orderBy("doc_id")) == records(
        docs.filter("doc_id > 0").orderBy("doc_id")
    )
    assert decontaminate(docs, items(spark, [])).count() == 3
    assert rows(decontaminate(make_documents(spark, []), items(spark, [item]))) == []


def test_finds_leaks_in_generated_data_without_shuffle(spark, generated):
    def read_normalized(table_name: str) -> dict[int, str]:
        texts = read_column_by_id(generated, table_name, "text")
        return {
            n: " ".join(re.findall(r"\w+", text.lower())) for n, text in texts.items()
        }

    item_texts = read_normalized("benchmark").values()
    result = benchmark_leaks(spark, generated)
    expected = [
        (n,)
        for n, text in read_normalized("documents").items()
        if any(i in text for i in item_texts)
    ]
    assert (
        rows(result.filter("contaminated").select("doc_id")) == sorted(expected) != []
    )
    assert "Exchange" not in explain_plan(result)
