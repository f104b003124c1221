"""Round-trip tests for sequence packing: pieces must reproduce the tokenizer's ids exactly."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelake.llm import tokens
from ridelake.llm.packing import (
    POOL_BYTES,
    PackingLayout,
    assemble_sequences,
    balance_steps,
    fill_windows,
    align_windows_to_steps,
    pack_documents,
    plan_pools_and_tasks,
)
from ridelake.llm.queries import packed_pieces, with_checksums
from ridelake.llm.tokens import Encoder, read_tokenizer
from ridelake.session import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import records, rows
from tests.support.settings import setting
from tests.support.traffic import count_shuffled_rows

TEXT_FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\x1c\x85\u00a0\u2003\u3000aZ9'.é€😀<",
    "'s",
    "'r",
    "e",
    "<|endoftext|>",
]
FAST_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return read_tokenizer()


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def coders(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = read_tokenizer(request.param)
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def check_coverage_and_count_padding(
    pieces: list[dict], texts: dict[int, str | None], tokenizer_json: str
) -> int:
    """Assert that pieces cover each document and sequence exactly once; return total padding."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    doc_offsets = Counter()
    seq_lengths = Counter()
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False)
        for text in texts.values()
    )
    ids_by_doc = {
        doc_id: [*token_ids.ids, 0] for doc_id, token_ids in zip(texts, encodings)
    }
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids, start = ids_by_doc[piece["doc_id"]], doc_offsets[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            start,
            len(token_ids),
        ) and piece["length"] > 0
        assert piece["ids_crc32"] == zlib.crc32(
            as_bytes(token_ids[start : start + piece["length"]])
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == seq_lengths[piece["sequence_id"]]
        seq_lengths[piece["sequence_id"]] += piece["length"]
        assert seq_lengths[piece["sequence_id"]] <= piece["window"] <= 1024
    return sum(
        1024 - length for length in seq_lengths.values() if length.bit_count() > 1
    )


@FAST_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_encoder_matches_tokenizer(coders, texts):
    encoder, tokenizer = coders
    expected = [
        as_bytes(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert list(encoder.encode(pa.array(texts))) == expected


def test_full_cache_does_not_change_token_ids(vocabulary, monkeypatch):
    texts = pa.array([prose(n, 900) for n in range(6)])
    expected = list(Encoder(vocabulary).encode(texts))
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 150_000)
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 1)
    assert list(Encoder(vocabulary).encode(texts)) == expected


def test_long_windows_accept_shorter_pieces_and_split_only_to_fill_gaps():
    windows = fill_windows([21, 3, 6, 4, 3, 2, 1, 3], tiers=(2, 4, 8))
    assert [(size, [tuple(piece) for piece in pieces]) for size, pieces in windows] == [
        (8, [(0, 0, 8)]),
        (8, [(0, 8, 8)]),
        (8, [(2, 0, 6), (5, 0, 2)]),
        (8, [(0, 16, 5), (7, 0, 3)]),
        (4, [(3, 0, 4)]),
        (4, [(4, 0, 3), (6, 0, 1)]),
        (8, [(1, 0, 3)]),
    ]
    assert [window.pieces for window in fill_windows([3, 3], (2, 4))] == [
        [(1, 0, 3), (0, 0, 1)],
        [(0, 1, 2)],
    ]


@FAST_SETTINGS
@given(st.lists(st.integers(1, 40), min_size=1, max_size=30))
def test_all_windows_but_the_last_are_full(lengths):
    windows = list(fill_windows(lengths, (4, 8, 16)))
    sizes = [sum(piece.length for piece in window.pieces) for window in windows]
    assert sizes[:-1] == [window.size for window in windows[:-1]] and sum(sizes) == sum(
        lengths
    )


@FAST_SETTINGS
@given(st.lists(st.integers(1, 20), min_size=1, max_size=80))
def test_alignment_preserves_tokens_with_at_most_one_partial_step(lengths):
    layout = PackingLayout(tiers=(4, 8, 16), step_tokens=32, ranks=2)
    windows = list(
        align_windows_to_steps(list(fill_windows(lengths, layout.tiers)), layout)
    )
    step_sizes = [
        sum(window.size for _, window in step)
        for step in balance_steps(windows, layout)
    ]
    assert (
        set(step_sizes[:-1]) <= {32}
        and sum(not window.is_full for window in windows) <= 1
    )
    pieces = (piece for window in windows for piece in window.pieces)
    positions = [
        (doc_index, start + i)
        for doc_index, start, length in pieces
        for i in range(length)
    ]
    assert sorted(positions) == [
        (n, i) for n, length in enumerate(lengths) for i in range(length)
    ]


@pytest.mark.parametrize(
    ("mebibytes", "expected"),
    [
        (0, (1, 1)),
        (10, (3, 3)),
        (100, (6, 6)),
        (32_000, (1_000, 200)),
        (320_000, (10_000, 625)),
    ],
)
def test_pool_and_task_counts_scale_with_corpus_size(mebibytes, expected):
    assert (
        plan_pools_and_tasks(mebibytes * 2**20, POOL_BYTES, partitions=200) == expected
    )


def test_step_cost_is_balanced_across_ranks():
    layout = PackingLayout()
    lengths = np.random.default_rng(6).lognormal(6, 1, 5_000).astype(int) + 1
    total_capacity = total_cost = 0
    for step in balance_steps(
        list(fill_windows(lengths.tolist(), layout.tiers)), layout
    ):
        (size,) = {window.size for _, window in step}
        assert len(step) * size <= layout.step_tokens
        costs = defaultdict(int)
        for rank, window in step:
            costs[rank] += window.cost
        total_capacity = total_capacity + layout.ranks * max(costs.values())
        total_cost = total_cost + sum(costs.values())
    assert total_cost > 0.98 * total_capacity


def test_packs_generated_documents(spark, generated, vocabulary):
    texts = read_column_by_id(generated, "documents", "text")
    pieces = records(packed_pieces(spark, generated))
    assert check_coverage_and_count_padding(pieces, texts, vocabulary) < 1024
    assert len({piece["window"] for piece in pieces}) > 1


def test_packs_edge_cases_across_pools_regardless_of_row_order(spark, vocabulary):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, prose(0, 60_000), "z" * 200_000, *map(prose, range(99))]
        )
    )
    input_rows = [
        *texts.items(),
        (20, texts[20]),
        (21, "~ a greater text"),
        (None, "nameless"),
    ]
    ids, input_texts = zip(*input_rows)
    docs = with_conflicting_columns(make_documents(spark, input_texts, ids))
    pieces = pack_documents(docs, vocabulary, pool_bytes=200_000)
    assert (
        check_coverage_and_count_padding(
            records(with_checksums(pieces)), texts, vocabulary
        )
        < 4 * 1024
    )
    assert rows(pieces) == rows(
        pack_documents(docs.orderBy(F.desc("text")), vocabulary, pool_bytes=200_000)
    )
    assert rows(pack_documents(make_documents(spark, []), vocabulary)) == []


def test_output_is_independent_of_task_count(spark, vocabulary):
    docs = make_documents(spark, list(map(prose, range(60))))
    expected = rows(pack_documents(docs, vocabulary, pool_bytes=15_000))
    with setting(spark, "spark.sql.shuffle.partitions", "2"):
        result = pack_documents(docs, vocabulary, pool_bytes=15_000)
        assert rows(result) == expected and result.rdd.getNumPartitions() == 2


def test_deduplicates_repeated_ids_before_shuffle(spark, vocabulary, tmp_path):
    texts = {n: f"text {n}" for n in range(10)}
    hot_key_texts = [f"version {n}" for n in range(3_000)]
    docs = materialize(
        make_documents(
            spark,
            [*hot_key_texts, *texts.values()],
            [7] * len(hot_key_texts) + [*texts],
        )
    )
    pieces = with_checksums(pack_documents(docs, vocabulary))
    assert count_shuffled_rows(spark, tmp_path / "events", pieces.collect) < 100
    assert check_coverage_and_count_padding(records(pieces), texts, vocabulary) < 1024


def test_assembles_sequences_from_pieces(spark, vocabulary):
    layout = PackingLayout(tiers=(2, 4), step_tokens=8, ranks=2)
    sequences = assemble_sequences(
        pack_documents(make_documents(spark, ["a b c d e", "x y"]), vocabulary, layout)
    )
    a, b, c, d, e, x, y = map(
        Tokenizer.from_str(vocabulary).token_to_id, "a Ġb Ġc Ġd Ġe x Ġy".split()
    )
    assert rows(sequences.select("sequence_id", "lengths", "ids")) == [
        (0, [4], as_bytes([a, b, c, d])),
        (1, [3, 1], as_bytes([x, y, 0, e])),
        (2, [1], as_bytes([0, 0, 0, 0])),
    ]


@pytest.mark.parametrize("options", [{"tiers": (100, 300)}, {"step_tokens": 1_024}])
def test_rejects_invalid_layout(options):
    with pytest.raises(ValueError):
        PackingLayout(**options)
