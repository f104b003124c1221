"""Rule-based document quality filtering on length, repetition and content share.

A conditional random field (CRF) labels each line as content or boilerplate. The content share is
the fraction of a text's word characters in content lines. Applying the rules requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.arrays import to_list_array, to_struct_array
from ridelake.llm.line_crf import CONTENT, LineCrf, Lines
from ridelake.llm.sampling import SampleBound, sample_labelled_texts
from ridelake.llm.text import (
    SYMBOLS,
    TextBuffer,
    join_lines_excluding,
    split_lines,
    map_text_batches,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_REPEAT_WINDOW = 3
# A line is boilerplate if its document frequency is at least this multiple of its text's median.
_BOILERPLATE_SPREAD = 3
_METRICS_SCHEMA = (
    f"struct<{', '.join(f'{name}: bigint' for name in COUNT_COLUMNS)}, "
    "content_share: double, boilerplate: array<int>>"
)


def train_line_crf(
    docs: DataFrame, labels: DataFrame, bound: SampleBound = SampleBound()
) -> LineCrf:
    """Fit the CRF on a sample, limited by ``bound``, of the documents with a ``quality`` label.

    Line-level labels aren't available, so they are inferred. All lines of a bad document are
    boilerplate. In a good document, a line is boilerplate if its document frequency across ``docs``
    is far above the median for that text; this relative threshold preserves the lines of heavily
    duplicated documents. Duplicate rows count as separate copies, and null or empty texts don't
    contribute to training. Without labels, the CRF keeps its prior weights.
    """
    valid_labels = (
        labels.select("doc_id", F.col("quality").alias("label")).dropna().distinct()
    )
    negatives, positives = (
        valid_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(bound.texts)
        for label in (0, 1)
    )
    examples = docs.select("doc_id", "text").join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )
    sample = sample_labelled_texts(examples, bound)
    if not sample:
        return LineCrf.prior()
    texts = [text for _, text in sample]
    doc_freqs = count_document_frequencies(
        docs, {line for text in texts for line in text.split("\n")}
    )
    content_masks = [
        mark_document_specific_lines(text.split("\n"), doc_freqs) & (quality == 1)
        for quality, text in sample
    ]
    return LineCrf.fit(
        Lines(TextBuffer(pa.array(texts))),
        np.concatenate(content_masks).astype(np.int64),
    )


def count_document_frequencies(docs: DataFrame, lines: set[str]) -> dict[str, int]:
    """Count the rows of ``docs`` that contain each of ``lines``, a bounded sample of their lines.

    The lines are broadcast, and each task shuffles at most one partial count per line.
    """
    sorted_lines = sorted(lines)
    lookup = pa.table(
        {"line": pa.array(sorted_lines, pa.string()), "number": np.arange(len(lines))}
    )
    doc_lines = docs.select(
        F.explode(F.array_distinct(split_lines(F.col("text")))).alias("line")
    )
    matched = doc_lines.join(
        F.broadcast(docs.sparkSession.createDataFrame(lookup)), "line"
    )
    return {
        sorted_lines[idx]: count
        for idx, count in matched.groupBy("number").count().collect()
    }


def mark_document_specific_lines(
    lines: list[str], doc_freqs: Mapping[str, int]
) -> np.ndarray:
    """Flag lines whose document frequency isn't far above the text's length-weighted median."""
    freqs = np.array([doc_freqs[line] for line in lines])
    weights = [len(line) + 1 for line in lines]
    median_freq = np.quantile(freqs, 0.5, weights=weights, method="inverted_cdf")
    return freqs < _BOILERPLATE_SPREAD * median_freq


def apply_rules(
    docs: DataFrame, field: LineCrf, min_content_share: float = MIN_CONTENT_SHARE
) -> DataFrame:
    """Evaluate the quality rules for each document.

    Returns ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept``, ``content_share`` and
    ``content``, which is the text with boilerplate lines removed.

    Words are split on ASCII whitespace. The counts are words, their code points, characters in
    ``#*$%&|<>``, non-blank lines that duplicate an earlier line, and words in a repeated trigram.
    A document fails the base rules if it has fewer than ``MIN_WORDS`` words or more than
    ``MAX_REPEAT_PERCENT`` percent repeated words. It is kept if it passes them and its content
    share is at least ``min_content_share``.

    Each input row produces one output row, including duplicates and rows with a null id, so empty
    input produces empty output. Rows are evaluated on their untruncated text alone; other columns
    are ignored. A null or empty text has no words and isn't kept.
    """
    metrics = map_text_batches(
        partial(_compute_metrics_batch, field), _METRICS_SCHEMA, F.col("text")
    )
    with_metrics = docs.select(
        "doc_id", split_lines(F.col("text")).alias("lines"), metrics.alias("found")
    )
    word_count = F.col("found.n_words")
    repeat_count = F.col("found.n_repeat_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * repeat_count > MAX_REPEAT_PERCENT * word_count
    )
    return with_metrics.select(
        "doc_id",
        *(f"found.{name}" for name in COUNT_COLUMNS),
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("found.content_share") >= min_content_share)).alias(
            "kept"
        ),
        "found.content_share",
        join_lines_excluding(F.col("lines"), F.col("found.boilerplate")).alias(
            "content"
        ),
    )


def _compute_metrics_batch(field: LineCrf, batch: pa.Array) -> pa.Array:
    texts = TextBuffer(batch)
    words, lines = texts.words, Lines(texts)
    is_content = field.decode(lines) == CONTENT
    word_chars = np.bincount(lines.rows, lines.characters)
    content_chars = np.bincount(lines.rows, lines.characters * is_content)
    boilerplate_indices = lines.numbers[~is_content].astype(np.int32)
    return to_struct_array(
        n_words=texts.tally(words.rows),
        word_chars=word_chars.astype(np.int64),
        n_symbols=texts.count(SYMBOLS),
        n_dup_lines=texts.tally(lines.rows[lines.duplicate]),
        n_repeat_words=texts.tally(
            words.rows[words.in_repeated_window(_REPEAT_WINDOW)]
        ),
        content_share=content_chars / np.maximum(word_chars, 1),
        boilerplate=to_list_array(
            boilerplate_indices, lines.rows[~is_content], len(texts)
        ),
    )
