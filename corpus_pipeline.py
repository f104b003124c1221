"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the directory containing
the ``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns, and
empty input produces empty output. See the operators' docstrings for edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.decontamination import decontaminate
from ridelake.llm.jaccard_join import drop_near_duplicates
from ridelake.llm.line_dedup import deduplicate_lines
from ridelake.llm.packing import pack_documents
from ridelake.llm.quality_classifier import (
    filter_by_quality,
    train_quality_model,
    extract_document_features,
)
from ridelake.llm.queries import read_table, read_training_labels, with_checksums
from ridelake.llm.tokens import read_tokenizer
from ridelake.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Null text is scored as empty text."""
    return filter_by_quality(
        docs,
        train_quality_model(
            extract_document_features(docs), read_training_labels(spark, sf_dir)
        ),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each long line only in its first document and recompute ``n_chars``. Drops no rows."""
    other_columns = F.expr("struct(* EXCEPT (text))").alias("rest")
    deduplicated = deduplicate_lines(docs.select("doc_id", "text", other_columns))
    passthrough = F.col("rest")
    updated_columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return deduplicated.select(
        *(
            updated_columns.get(name, passthrough[name]).alias(name)
            for name in docs.columns
        )
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per cluster. Null ids are dropped."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item or a passage of one. Keep null and empty texts."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed sequence segments with their token ids. Null or empty text yields one token."""
    return with_checksums(pack_documents(docs, read_tokenizer()))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
