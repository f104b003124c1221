"""Detect credentials and distinguish likely live secrets from widely copied examples.

Regex detectors find candidates, and the distinct repositories and owners of each value's hash are
counted across the corpus. A value with many owners is assumed to be copied from documentation.
A high-entropy value with few owners is probably live. Values leave the scanning task only as hashes.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.spans import Detector, find_matches, to_span_array
from ridelake.llm.text import map_text_batches
from ridelake.operators.bounded import join_lookup
from ridelake.session import materialize

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"
EXAMPLE_OWNERS, EXAMPLE_REPOSITORIES = 3, 20

# The secret value is capture group 1, if present. Non-base kinds follow published formats.
DETECTORS = (
    Detector(
        "assign",
        r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=]",
        r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[1]) >= 6,
        base=True,
    ),
    Detector("access", r"AKIA", r"AKIA[A-Z0-9]{16,}", base=True),
    Detector("hex", r"[0-9a-f]{24}", r"[0-9a-f]{24,}", base=True),
    Detector(
        "vendor",
        r"gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_|AIza",
        r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]{20,}",
    ),
    Detector("jwt", r"\.eyJ", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Detector("bearer", r"Bearer ", r"\bBearer ([\w.~+/-]{20,}=*)"),
    Detector(
        "url_password", r"://[^\s:/@]+:[^\s/@]+@", r"://[^\s:/@]++:([^\s/@]{6,}+)@"
    ),
    Detector(
        "private_key",
        r"PRIVATE KEY-----",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]{40,}+)"
        r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
)

_CANDIDATES_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, hash: string, random: boolean>>"
# Common dummy values used in place of real credentials.
_PLACEHOLDER_PATTERN = regex.compile(
    r"example|sample|dummy|change_?me|your|password|xxxx|123456", regex.I
)
_MIN_ENTROPY_PER_CHARACTER = 2.5


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Return ``doc_id`` and its secret ``spans``, sorted by start and then by ``DETECTORS`` order.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive), the ``n_owners`` and
    ``n_repositories`` of its value, and a ``verdict``. The value is an 'example' if it has at least
    ``example_owners`` owners, or at least ``example_repositories`` repositories across multiple
    owners. Otherwise it is 'live' if it has high entropy and no placeholder text, else a
    'placeholder'. Non-base kinds are reported only if live.

    ``owner`` and ``repository`` are column names; extra columns are ignored. Null counts as one
    distinct owner or repository. Each input row produces one output row, but duplicate rows don't
    inflate the counts. Null or empty texts have no spans, long texts are scanned in full, and an
    empty input produces an empty result.
    """
    scanned_df = materialize(
        docs.select(
            "doc_id",
            F.xxhash64(docs[owner]).alias("owner"),
            F.xxhash64(docs[repository]).alias("repository"),
            map_text_batches(
                _detect_candidates_batch, _CANDIDATES_SCHEMA, F.col("text")
            ).alias("candidates"),
        ).withColumn("row", F.monotonically_increasing_id())
    )
    exploded_df = scanned_df.select(
        "*", F.posexplode("candidates").alias("place", "candidate")
    )
    candidates_df = exploded_df.select(
        "row", "doc_id", "owner", "repository", "place", "candidate.*"
    )
    counts_df = materialize(count_owners_and_repositories(candidates_df))
    classified_df = join_lookup(
        candidates_df, counts_df, ["hash"], counts_df.count()
    ).withColumn("verdict", _classify_secret(example_owners, example_repositories))
    base_kinds = [detector.kind for detector in DETECTORS if detector.base]
    span = F.struct(
        "kind", "start", "end", "n_owners", "n_repositories", "verdict"
    ).alias("span")
    should_report = F.col("kind").isin(base_kinds) | (F.col("verdict") == LIVE)
    sorted_spans = F.sort_array(
        F.collect_list(F.when(should_report, F.struct("place", span)))
    )
    spans_df = (
        classified_df.groupBy("row", "doc_id")
        .agg(sorted_spans["span"].alias("spans"))
        .drop("row")
    )
    empty_spans = F.array().cast(spans_df.schema["spans"].dataType)
    return spans_df.union(
        scanned_df.filter(F.size("candidates") == 0).select("doc_id", empty_spans)
    )


def count_owners_and_repositories(candidates_df: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per ``hash``, pre-aggregating before each shuffle."""
    return (
        candidates_df.select("hash", "owner", "repository")
        .distinct()
        .groupBy("hash", "owner")
        .count()
        .groupBy("hash")
        .agg(F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )


def _classify_secret(example_owners: int, example_repositories: int) -> Column:
    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    is_example = (n_owners >= example_owners) | (
        (n_owners > 1) & (n_repositories >= example_repositories)
    )
    return (
        F.when(is_example, EXAMPLE).when(F.col("random"), LIVE).otherwise(PLACEHOLDER)
    )


def _detect_candidates_batch(texts: pa.Array) -> pa.Array:
    candidates = [
        [_build_candidate(*pair) for pair in matches]
        for matches in find_matches(texts, DETECTORS)
    ]
    return to_span_array(candidates, hash=pa.string(), random=pa.bool_())


def _build_candidate(detector: Detector, match: regex.Match) -> tuple:
    value = match[match.lastindex or 0]
    char_probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in char_probabilities)
    looks_random = (
        entropy >= _MIN_ENTROPY_PER_CHARACTER and not _PLACEHOLDER_PATTERN.search(value)
    )
    return (
        detector.kind,
        *match.span(),
        hashlib.sha256(value.encode()).hexdigest()[:32],
        looks_random,
    )
