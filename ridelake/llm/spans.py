"""Regex-based detection, masking and formatting of text spans."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F


class Detector(NamedTuple):
    """Defines a span kind as the leftmost non-overlapping ``pattern`` matches that pass ``valid``.

    ``cue`` is a simple prefilter regex that must match every text containing a span. It runs on a
    whole batch at once, so most texts skip the full search. ``base`` kinds are always reported.
    """

    kind: str
    cue: str
    pattern: str
    valid: Callable[[regex.Match], bool] = bool
    base: bool = False


def find_matches(
    texts: pa.Array, detectors: Sequence[Detector]
) -> Iterator[list[tuple[Detector, regex.Match]]]:
    """Return each text's valid matches, sorted by start offset and then by detector order."""
    matches_by_row = [[] for _ in range(len(texts))]
    prefilter = "|".join(f"(?:{detector.cue})" for detector in detectors)
    candidate_rows = pc.indices_nonzero(pc.match_substring_regex(texts, prefilter))
    texts = texts.take(candidate_rows)
    for detector in detectors:
        has_cue = pc.match_substring_regex(texts, detector.cue)
        pattern = regex.compile(detector.pattern, regex.ASCII)
        for row, text in zip(
            candidate_rows.filter(has_cue).to_pylist(),
            texts.filter(has_cue).to_pylist(),
        ):
            matches_by_row[row] += [
                (detector, m) for m in pattern.finditer(text) if detector.valid(m)
            ]
    return (
        sorted(matches, key=lambda pair: pair[1].start()) for matches in matches_by_row
    )


def to_span_array(spans: list[list[tuple]], **extra_fields: pa.DataType) -> pa.Array:
    """Convert per-text ``(kind, start, end, *extra_fields)`` tuples to Arrow lists of structs."""
    fields = {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        **extra_fields,
    }
    return pa.array(spans, pa.list_(pa.struct(fields)))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end``; empty if there are no spans."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def summary(spans: Column, detectors: Sequence[Detector]) -> list[Column]:
    """Return ``n_<kind>`` per base kind, the base spans' hash ``base_sha256`` and all ``spans``."""

    def count_by_kind(kind: str) -> Column:
        return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("long")

    base_kinds = [detector.kind for detector in detectors if detector.base]
    base_spans = F.filter(spans, lambda span: span.kind.isin(base_kinds))
    return [
        *(count_by_kind(kind).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with ``<kind>``, merging overlaps and preserving nulls."""

    def mask_batch(texts: pa.Array, batch_spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_text, texts.to_pylist(), batch_spans.to_pylist()), pa.string()
        )

    text_to_mask = F.when(F.size(spans) > 0, text)
    return F.coalesce(F.arrow_udf(mask_batch, "string")(text_to_mask, spans), text)


def _mask_text(text: str | None, spans: list[dict]) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind']}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
