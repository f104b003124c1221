"""Tests for PII detection and secret scanning. All addresses, numbers and credentials are fake."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from ridelake.llm import personal_data, queries, secret_scan
from ridelake.llm.personal_data import find_personal_data
from ridelake.llm.secret_scan import scan_secrets
from ridelake.llm.spans import summary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_documents,
    with_conflicting_columns,
)
from tests.support.compare import explain_plan, records, rows

CARD = "4111 1111 1111 1111"
HEX = "abcdef012"


def extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match: re.Match) -> bool:
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return (
        14 <= len(extract_digits(match)) <= 19
        and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"(?ai)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_FRAGMENTS = [
    *"@@..--++  ()a😀٣\n",
    "0",
    "007",
    "25",
    "256",
    "1.2",
    "b.c",
    "55501",
    "+1",
    CARD,
]
SECRET_FRAGMENTS = [
    *" \"'=:=😀\n",
    "token",
    "API_Key",
    "ſecret",
    "toKen",
    "AKIA",
    "ABCD1234",
    HEX,
]


def reference_metrics(rules: dict, text: str | None) -> tuple:
    spans = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    serialized = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)
    )
    counts = (sum(span[2] == kind for span in spans) for kind in rules)
    return *counts, hashlib.sha256(serialized.encode()).hexdigest()


def make_fake_key(seed: object) -> str:
    return hashlib.sha1(str(seed).encode()).hexdigest()


@pytest.mark.parametrize(
    ("scan", "detectors", "kinds", "bits"),
    [
        (find_personal_data, personal_data.DETECTORS, PII_RULES, PII_FRAGMENTS),
        (scan_secrets, secret_scan.DETECTORS, SECRET_RULES, SECRET_FRAGMENTS),
    ],
    ids=["personal", "secret"],
)
class TestBaseSpans:
    def test_matches_reference_on_random_and_edge_case_texts(
        self, spark, scan, detectors, kinds, bits
    ):
        rng = random.Random(4)
        texts = [
            *EDGE_CASE_TEXTS,
            *("".join(rng.choices(bits, k=60)) for _ in range(1_500)),
        ]
        docs = with_conflicting_columns(
            make_documents(spark, texts, source=[None] * len(texts))
        )
        result = rows(scan(docs).select("doc_id", *summary(F.col("spans"), detectors)))
        assert [row[1:-1] for row in result] == [
            reference_metrics(kinds, text) for text in texts
        ]
        assert all(sum(row[i] for row in result) > 10 for i in range(1, len(kinds) + 1))

    def test_finds_spans_at_end_of_long_repetitive_texts(
        self, spark, scan, detectors, kinds, bits
    ):
        suffix = f" @x.y 1.2.3.4 {make_fake_key(1)}"
        texts = [
            fragment * 1_000_000 + suffix
            for fragment in ("z", "9", "9 ", "z@", "+9-", "eyJ", "Z:")
        ]
        result = scan(make_documents(spark, texts, source=["a"] * len(texts)))
        last_ends = rows(result.select("doc_id", F.array_max("spans.end")))
        assert all(len(texts[n]) - last_end <= 41 for n, last_end in last_ends)

    def test_handles_duplicate_rows_and_empty_input(
        self, spark, scan, detectors, kinds, bits
    ):
        text = f"a@b.test {make_fake_key(1)}"
        result = scan(make_documents(spark, [text] * 3, [7, 7, None], source=["a"] * 3))
        assert rows(result.select("doc_id", F.size("spans"))) == [
            (None, 1),
            (7, 1),
            (7, 1),
        ]
        assert rows(scan(make_documents(spark, [], source=[]))) == []


@pytest.mark.parametrize(
    ("query", "kinds"),
    [(queries.personal_data_spans, PII_RULES), (queries.secret_spans, SECRET_RULES)],
)
def test_matches_reference_on_generated_documents(spark, generated, query, kinds):
    texts = read_column_by_id(generated, "documents", "text")
    result = [row[: len(kinds) + 2] for row in rows(query(spark, generated))]
    assert result == [(n, *reference_metrics(kinds, text)) for n, text in texts.items()]


def test_pii_scan_runs_in_one_pass_without_shuffle(spark, generated):
    plan = explain_plan(queries.personal_data_spans(spark, generated))
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1


def test_redaction_depends_on_checksums_and_context(spark):
    cases = {
        "to GB82 WEST 1234 5698 7654 32 now": "to <iban> now",
        "to GB82WEST12345698765433 now": None,
        "SSN: 123-45-6789": "SSN: <ssn>",
        "see 123-45-6789": None,
        "sample SSN 000-45-6789": None,
        "routing 123456780 or 123456789": "routing <routing> or 123456789",
        "call (555) 010-0199.": "call <local_phone>.",
        "call +1 (555) 010-0199.": "call <phone>.",
        "from 2001:db8::1 at 1200:30:15": "from <ipv6> at 1200:30:15",
        "version 2001:db8::1": None,
        "😀 1.2.3.4@mail.test and 1.2.3.256": "😀 <email> and 1.2.3.256",
        f"{CARD}, {CARD[:-1]}2": f"<card>, {CARD[:-1]}2",
        None: None,
    }
    result = find_personal_data(make_documents(spark, list(cases))).select(
        "doc_id", "redacted"
    )
    assert [text for _, text in rows(result)] == [
        redacted or original for original, redacted in cases.items()
    ]


def test_context_words_adjust_score_without_dropping_base_spans(spark):
    result = find_personal_data(
        make_documents(spark, [f"Order {CARD}", CARD, f"{CARD} (Visa)"])
    )
    assert rows(result.select("doc_id", "spans.score")) == [
        (0, [0.35]),
        (1, [0.6]),
        (2, [0.95]),
    ]


def test_owner_count_distinguishes_examples_from_live_secrets(spark, nothing_is_small):
    single_owner_key, copied_key, forked_key = (make_fake_key(n) for n in range(3))
    input_rows = [
        *[(single_owner_key, "ann")] * 30,
        *((f"token = {copied_key}", f"owner {n % 50}") for n in range(600)),
        *((forked_key, owner) for owner in ["ann", None] * 10),
        ("password: changeme1 secret=aaaaaaaa", "bo"),
        (f"ghp_{single_owner_key.upper()} https://bo:Zq8vLw2k@db.test", "bo"),
        *((f"ghp_{copied_key.upper()}", owner) for owner in ("ann", "bo", "cy")),
    ]
    texts, owners = zip(*input_rows)
    result = records(scan_secrets(make_documents(spark, texts, source=owners)))
    span_fields = ("kind", "n_owners", "n_repositories", "verdict")
    assert len(result) == len(input_rows)
    assert {
        tuple(map(span.get, span_fields)) for row in result for span in row["spans"]
    } == {
        ("hex", 1, 30, "live"),
        ("assign", 50, 600, "example"),
        ("hex", 50, 600, "example"),
        ("hex", 2, 20, "example"),
        ("assign", 1, 1, "placeholder"),
        ("vendor", 1, 1, "live"),
        ("url_password", 1, 1, "live"),
    }
