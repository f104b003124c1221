"""Classify URLs using a small set of host and path rules and a blocklist of any size.

The blocklist is loaded into a size-limited blocked Bloom filter, which every task probes.
Only possible hits go on to an exact hash join with the blocklist, which removes false positives.
All other rows are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.values import ascii_lower
from ridelake.operators.bounded import join_lookup
from ridelake.session import materialize, materialize_with_counts

ALLOW, BLOCK = "allow", "block"
MAX_FILTER_BYTES = 64 * 2**20

_HOST_PATH_QUERY_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid|ref)(=|\z)"
# A percent sign that doesn't encode an RFC 3986 unreserved character (letter, digit or "-._~").
_PRESERVED_PERCENT_PATTERN = r"(?i)%(?!2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"
_PARENT_SEGMENT_PATTERN = r"/\.\.(?=/|\z)"
_BLOCK_WORDS = [f"bits_{i}" for i in range(8)]
_BLOCK_BYTES = 8 * len(_BLOCK_WORDS)


class UrlRule(NamedTuple):
    """An allow or block rule for the path prefix ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if missing.

    Only ASCII letters are lowercased.
    """
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_QUERY_PATTERN, group)


def canonicalize_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, fragment, tracking parameters, and empty
    or ``.`` path segments. Resolves ``..`` segments, decodes percent-encoded unreserved characters,
    and sorts the remaining query parameters.
    """
    url = F.trim(url)
    host = F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    segments = F.filter(
        F.split(_decode_unreserved(extract_path(url)), "/"),
        lambda segment: ~segment.isin("", "."),
    )
    path = _resolve_dot_segments(F.concat_ws("/", F.lit(""), segments))
    raw_params = F.split(_decode_unreserved(_extract_url_part(url, 3)), "&")
    params = F.filter(
        raw_params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    return F.when(
        _extract_url_part(url, 1) != "", F.concat_ws("?", F.concat(host, path), query)
    )


def _decode_unreserved(part: Column) -> Column:
    """Decode only unreserved characters, preserving other escapes, malformed escapes and ``+``."""
    escaped = F.regexp_replace(part, _PRESERVED_PERCENT_PATTERN, "%25")
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def _resolve_dot_segments(path: Column) -> Column:
    """Remove each ``..`` segment and the segment before it; ``..`` at the root is dropped."""

    def append_to_parent(resolved: Column, suffix: Column) -> Column:
        last_segment = F.substring_index(resolved, "/", -1)
        return F.concat(
            F.left(resolved, F.length(resolved) - F.length(last_segment) - 1), suffix
        )

    return F.reduce(F.split(path, _PARENT_SEGMENT_PATTERN), F.lit(""), append_to_parent)


class UrlBlocklist:
    """A blocklist of the distinct canonical URLs in a ``url`` column, with a Bloom filter.

    A URL sets one bit in each of the eight words of one block, so a probe is a single lookup.
    The filter is capped at ``max_filter_bytes``. A larger blocklist sends more false positives to
    the join, but never changes a verdict.
    """

    def __init__(
        self,
        blocklist_df: DataFrame,
        bits_per_url: int = 12,
        max_filter_bytes: int = MAX_FILTER_BYTES,
    ):
        urls_df = blocklist_df.select(canonicalize_url(F.col("url")).alias("canonical"))
        self._urls, url_count = materialize_with_counts(urls_df.dropna().distinct())
        filter_bytes = min(url_count * bits_per_url / 8, max_filter_bytes)
        self._block_count = max(1, math.ceil(filter_bytes / _BLOCK_BYTES))
        word_aggs = (
            F.bit_or(_bloom_bit_mask(word)).alias(word) for word in _BLOCK_WORDS
        )
        self._blocks = materialize(
            self._hashed(self._urls).groupBy("block").agg(*word_aggs)
        )

    def probe(self, df: DataFrame) -> DataFrame:
        """Add the Bloom filter result ``possible``; false means ``canonical`` is not listed."""
        probed_df = self._hashed(df).join(F.broadcast(self._blocks), "block", "left")
        all_bits_set = reduce(
            and_,
            (
                F.col(word).bitwiseAND(_bloom_bit_mask(word)) != 0
                for word in _BLOCK_WORDS
            ),
        )
        might_contain = F.isnotnull("canonical") & F.equal_null(
            all_bits_set, F.lit(True)
        )
        return probed_df.select(*df.columns, might_contain.alias("possible"))

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the exact membership flag ``listed``, verifying each distinct URL only once."""
        probed_df = self.probe(df)
        hits_df = probed_df.filter("possible")
        misses_df = probed_df.filter(~F.col("possible"))
        candidates_df = hits_df.select("canonical").distinct().hint("shuffle_hash")
        # Join back on fixed-size digests, so that the row count also bounds the lookup's byte size.
        digest = F.unhex(F.sha2("canonical", 256)).alias("digest")
        confirmed_df, confirmed_count = materialize_with_counts(
            self._urls.join(candidates_df, "canonical").select(
                digest, F.lit(True).alias("listed")
            )
        )
        checked_df = join_lookup(
            hits_df.select("*", digest), confirmed_df, ["digest"], confirmed_count
        )
        flagged_df = checked_df.unionByName(misses_df, allowMissingColumns=True)
        return flagged_df.select(*df.columns, F.isnotnull("listed").alias("listed"))

    def _hashed(self, df: DataFrame) -> DataFrame:
        block = F.pmod(
            F.xxhash64(F.lit("block"), "canonical"), F.lit(self._block_count)
        )
        return df.withColumns({"block": block, "bit_hash": F.xxhash64("canonical")})


def _bloom_bit_mask(word: str) -> Column:
    """Return the single-bit mask for a block's word, selected by six bits of ``bit_hash``."""
    return F.expr(
        f"shiftleft(1L, int(shiftright(bit_hash, {6 * _BLOCK_WORDS.index(word)}) & 63))"
    )


def classify_urls(
    pages: DataFrame, blocklist: UrlBlocklist, rules: Iterable[UrlRule] = ()
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``canonical`` and ``listed``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page
    is blocked when its ``url`` is on the blocklist. Each input row, including duplicates, produces
    one output row, and extra columns are ignored. URLs that are null, empty or have no ``://`` are
    allowed, and long URLs are not truncated. Both ``pages`` and the blocklist may be empty.
    """
    host = F.col("host")
    path = F.col("path")
    url = F.col("url").cast("string")
    urls_df = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        canonicalize_url(url).alias("canonical"),
    )
    rule_name = F.lit(None).cast("string")
    verdict = F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    for rule in sorted(
        rules, key=lambda rule: (len(rule.name), rule.verdict == BLOCK, rule.name)
    ):
        rule_name = F.when(rule.fits(host, path), rule.name).otherwise(rule_name)
        verdict = F.when(rule.fits(host, path), rule.verdict).otherwise(verdict)
    return blocklist.mark(urls_df).select(
        "page_id",
        host,
        path,
        rule_name.alias("rule"),
        verdict.alias("verdict"),
        "canonical",
        "listed",
    )
