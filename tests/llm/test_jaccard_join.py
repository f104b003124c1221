"""Tests for the Jaccard similarity join, checked against brute-force pairwise comparison."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ridelake.llm import exact_links
from ridelake.llm.chosen_path import SearchConfig
from ridelake.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from ridelake.llm.queries import near_duplicate_classes
from ridelake.llm.shingles import count_shared_shingles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support.compare import rows


def brute_force_classes(
    texts: dict[int, str | None], threshold: float = 0.8
) -> list[tuple]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        tokens = re.findall(r"[^ \t-\r]+", (text or "").lower())
        shingles[doc_id] = {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    neighbors = {}
    for a, tokens in shingles.items():
        overlaps = Counter(b for shingle in tokens for b in inverted_index[shingle])
        neighbors[a] = [
            b
            for b, n in overlaps.items()
            if n / (len(tokens) + len(shingles[b]) - n) >= threshold
        ]
    labels, prev_labels = {doc_id: doc_id for doc_id in texts}, None
    while labels != prev_labels:
        prev_labels, labels = labels, {
            a: min(labels[b] for b in neighbors[a]) for a in texts
        }
    return sorted(
        (doc_id, labels[doc_id], len(neighbors[doc_id]) - 1) for doc_id in texts
    )


def make_variants(seed: int, count: int, length: int, max_edits: int) -> list[str]:
    rng, variants = random.Random(seed), []
    for variant_id in range(count):
        tokens = words(seed, length)
        for pos in rng.sample(range(length), rng.randint(1, max_edits)):
            tokens[pos] = f"edit{variant_id}"
        variants.append(" ".join(tokens))
    return variants


def collect_similarity_classes(docs, *args, **kwargs) -> list[tuple]:
    return rows(cluster_near_duplicates(docs, *args, **kwargs).drop("text_hash"))


def test_shared_shingle_counts_are_exact():
    rng = np.random.default_rng(5)
    sets = [
        rng.permutation(9_000)[:n].astype(np.uint64)
        for n in (1, 40, 3_000, 8_000, 9_000)
    ]
    left = sets
    right = [*sets[::-2], np.array([10**6], np.uint64)]
    assert count_shared_shingles(left, right).tolist() == [
        [len({*a} & {*b}) for b in right] for a in left
    ]
    assert count_shared_shingles(left[:1], right[-1:]).tolist() == [[0]]


def test_higher_recall_requires_more_runs():
    assert (
        SearchConfig(recall=0.5).runs()
        < SearchConfig().runs()
        < SearchConfig(recall=0.9999).runs()
    )
    assert SearchConfig(threshold=1).runs() == 1
    with pytest.raises(ValueError):
        SearchConfig(recall=1)


def test_matches_brute_force_on_generated_data(spark, generated):
    texts = read_column_by_id(generated, "documents", "text")
    assert rows(near_duplicate_classes(spark, generated)) == brute_force_classes(texts)


def test_handles_skewed_buckets_multiple_blocks_and_transitive_matches(
    spark, nothing_is_small
):
    variants = make_variants(1, 260, 150, 6)
    chain = words("chain", 400)
    boilerplate = prose("shared", 60)
    texts = [
        *variants,
        *variants[:2] * 150,
        *(" ".join(chain[i : i + 100]) for i in range(0, 300, 8)),
        *(f"{boilerplate} {prose(n, 30)}" for n in range(200)),
    ]
    random.Random(0).shuffle(texts)
    actual = collect_similarity_classes(
        make_documents(spark, texts), SearchConfig(bucket_size=8), block_bytes=300_000
    )
    assert actual == brute_force_classes(dict(enumerate(texts)))


def test_near_identical_documents_are_linked_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(exact_links, "_links_between_blocks", lambda *_: 1 / 0)
    actual = collect_similarity_classes(
        make_documents(spark, make_variants(3, 900, 200, 1)), block_bytes=100_000
    )
    assert actual == [(n, 0, 899) for n in range(900)]


@pytest.mark.parametrize(("threshold", "shared"), [(0.8, 40), (0.5, 25)])
def test_links_pairs_at_threshold_but_not_below(spark, threshold, shared):
    # A 54-word text has 50 shingles, and the shingles of its prefix are a subset of them.
    texts = [
        " ".join(words(pair, 54)[:length])
        for pair in range(600)
        for length in (54, shared + 4 - pair % 2)
    ]
    linked_ids = [
        n
        for n, _, degree in collect_similarity_classes(
            make_documents(spark, texts), SearchConfig(threshold)
        )
        if degree
    ]
    assert all(n // 2 % 2 == 0 for n in linked_ids) and len(linked_ids) >= 0.99 * 600


def test_handles_edge_case_texts(spark):
    long_text = prose(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "X",
        "a b",
        "b a",
        "A  B\n",
        "a b c d e",
        long_text,
        f"new {long_text}",
    ]
    ids = [-(2**63), *range(len(texts) - 2), 2**63 - 1]
    actual = collect_similarity_classes(
        with_conflicting_columns(make_documents(spark, texts, ids))
    )
    assert actual == brute_force_classes(dict(zip(ids, texts)))


def test_keeps_one_row_per_cluster(spark):
    variant_a, variant_b = make_variants(2, 2, 200, 1)
    ids, texts = zip(
        *[(5, variant_a), (3, variant_b)] * 2,
        (8, "a"),
        (8, "b"),
        (None, "c"),
        (9, None),
    )
    docs = with_conflicting_columns(make_documents(spark, texts, ids))
    deduped = drop_near_duplicates(docs)
    assert (deduped.columns, rows(deduped.select("doc_id"))) == (
        docs.columns,
        [(3,), (8,), (9,)],
    )


@pytest.mark.parametrize("texts", [[], [prose(1)]], ids=["none", "one"])
def test_handles_empty_and_single_document_inputs(spark, texts):
    assert collect_similarity_classes(make_documents(spark, texts)) == [
        (0, 0, 0)
    ] * len(texts)
