"""PII detection using regex matching, checksum validation and context-word scoring.

Emails, IP addresses, payment cards and international phone numbers are always reported. The other
kinds are prone to false positives, so they are reported only if they meet the score threshold.
"""

from __future__ import annotations

import ipaddress
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.spans import Detector, find_matches, mask_spans, to_span_array
from ridelake.llm.text import map_text_batches

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
_CONTEXT_GAIN, _CONTEXT_LOSS = 0.35, 0.25
_WORD_PATTERN = regex.compile(r"\p{L}+")


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    """Validate a payment card's Luhn checksum, which doubles every second digit from the right."""
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Validate an IBAN's length and mod-97 checksum (ISO 7064)."""
    compact = iban.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_ip(match: regex.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: regex.Match) -> bool:
    digits = extract_digits(match[0])
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: regex.Match) -> bool:
    return 10 <= len(extract_digits(match[0])) <= 15


def _is_routing_number(match: regex.Match) -> bool:
    weighted = (
        digit * weight for digit, weight in zip(extract_digits(match[0]), (3, 7, 1) * 3)
    )
    return sum(weighted) % 10 == 0


def _is_ipv6(match: regex.Match) -> bool:
    try:
        return not ipaddress.IPv6Address(match[0]).is_reserved
    except ValueError:
        return False


# (*SKIP) skips the consumed characters if the rest fails to match, keeping long inputs linear-time.
DETECTORS = (
    Detector(
        "email",
        r"@[A-Za-z0-9-]+\.",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        base=True,
    ),
    Detector(
        "ip",
        r"[0-9](\.[0-9]+){3}",
        r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
        _is_ip,
        base=True,
    ),
    Detector(
        "card",
        r"[0-9]([ -]?[0-9]){13}",
        r"[0-9]++(?:[ -][0-9]++)*+",
        _is_card,
        base=True,
    ),
    Detector("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, base=True),
    Detector(
        "iban",
        r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        lambda match: passes_mod_97(match[0]),
    ),
    Detector(
        "routing", r"[0-9]{9}", r"(?<![\w.+-])[0-9]{9}(?![\w-])", _is_routing_number
    ),
    Detector(
        "ssn",
        r"[0-9]-[0-9]{2}-[0-9]",
        r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
    ),
    Detector(
        "local_phone",
        r"[0-9]{3}[ .-][0-9]{4}",
        r"(?<![\w+(]|[0-9)][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
    ),
    Detector(
        "ipv6",
        r"[0-9A-Fa-f]:[0-9A-Fa-f]*:",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        _is_ipv6,
    ),
)


class ScoringRule(NamedTuple):
    """A PII kind's base score (pattern and checksum only) and the context words that boost it."""

    alone: float
    raised_by: str


_PHONE_CONTEXT_WORDS = (
    "phone tel telephone call mobile cell fax telefon téléphone teléfono"
)
_IP_CONTEXT_WORDS = "ip ipv address host client login adresse dirección"
SCORING_RULES = {
    "email": ScoringRule(0.8, "email mail contact write kontakt courriel correo"),
    "ip": ScoringRule(0.5, _IP_CONTEXT_WORDS),
    "card": ScoringRule(
        0.6, "card credit debit visa mastercard amex karte carte tarjeta"
    ),
    "phone": ScoringRule(0.6, _PHONE_CONTEXT_WORDS),
    "iban": ScoringRule(0.8, "iban bank account transfer konto compte cuenta"),
    "routing": ScoringRule(0.2, "routing aba bank wire"),
    "ssn": ScoringRule(0.4, "ssn social security taxpayer"),
    "local_phone": ScoringRule(0.4, _PHONE_CONTEXT_WORDS),
    "ipv6": ScoringRule(0.6, _IP_CONTEXT_WORDS),
}
# Context words that suggest a match is not personal data.
NEGATIVE_CONTEXT_WORDS = (
    "version isbn order invoice serial part sku example sample dummy"
)


def detect_pii_spans(text: Column, min_score: float = MIN_SCORE) -> Column:
    """Return the PII spans in the full text as ``kind``, ``start``, ``end`` and ``score``.

    Offsets are in code points, and ``end`` is exclusive. Spans are sorted by start, then by
    ``DETECTORS`` order. Spans of different kinds may overlap.
    """
    return map_text_batches(
        partial(_detect_spans_batch, min_score), _SPANS_SCHEMA, text
    )


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return ``doc_id``, the ``spans`` from ``detect_pii_spans``, and the ``redacted`` text.

    Each input row produces one output row, including duplicates and rows with a null id, so empty
    input produces empty output. Other columns are ignored. A null or empty text has no spans and is
    unchanged. Detection runs in linear time on texts of any length.
    """
    text = F.col("text").cast("string")
    with_spans = docs.select(
        "doc_id", text, detect_pii_spans(text, min_score).alias("spans")
    )
    return with_spans.select(
        "doc_id", "spans", mask_spans(text, F.col("spans")).alias("redacted")
    )


def _detect_spans_batch(min_score: float, texts: pa.Array) -> pa.Array:
    spans = [
        [
            (detector.kind, *match.span(), score)
            for detector, match in matches
            if (score := _score_match(detector.kind, match)) >= min_score
            or detector.base
        ]
        for matches in find_matches(texts, DETECTORS)
    ]
    return to_span_array(spans, score=pa.float64())


def _score_match(kind: str, match: regex.Match) -> float:
    text, (start, end) = match.string, match.span()
    left_context = text[max(start - CONTEXT_CHARACTERS, 0) : start]
    words = set(
        _WORD_PATTERN.findall(
            f"{left_context} {text[end : end + CONTEXT_CHARACTERS]}".lower()
        )
    )
    score, boost_words = SCORING_RULES[kind]
    score += _CONTEXT_GAIN * (not words.isdisjoint(boost_words.split()))
    score -= _CONTEXT_LOSS * (not words.isdisjoint(NEGATIVE_CONTEXT_WORDS.split()))
    return round(min(max(score, 0.0), 1.0), 2)
