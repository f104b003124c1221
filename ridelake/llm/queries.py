"""Queries that run each operator with its production settings on the full tables in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import personal_data, secret_scan
from ridelake.llm.decontamination import with_leaks
from ridelake.llm.jaccard_join import cluster_near_duplicates
from ridelake.llm.language_id import train_language_model
from ridelake.llm.line_dedup import deduplicate_lines
from ridelake.llm.packing import pack_documents
from ridelake.llm.quality_classifier import (
    ACCEPT_SCORE,
    train_quality_model,
    extract_document_features,
)
from ridelake.llm.quality_rules import apply_rules, train_line_crf
from ridelake.llm.sampling import in_fold
from ridelake.llm.spans import summary
from ridelake.llm.tokens import read_tokenizer
from ridelake.session import materialize


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_quality_holdout() -> Column:
    """Flag the 20% of documents whose quality labels are held out from all training."""
    return in_fold(F.col("doc_id"), 5, 0).alias("held_out")


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quality labels, excluding the holdout set."""
    return read_table(spark, folder, "labels").filter(~is_quality_holdout())


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and a hash of the remaining text."""
    return deduplicate_lines(read_table(spark, sf_dir).select("doc_id", "text")).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item count and best match."""
    docs = read_table(spark, sf_dir).select("doc_id", "text")
    leaks_df = with_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    leak_count = F.size("leaks").cast("long")
    best_match = F.get("leaks", 0)
    return leaks_df.select(
        "doc_id",
        (leak_count > 0).alias("contaminated"),
        leak_count.alias("n_items"),
        *(
            best_match[name].alias(name)
            for name in ("item_id", "whole", "n_words", "distance")
        ),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being labelled good and the thresholded prediction."""
    features_df = materialize(extract_document_features(read_table(spark, sf_dir)))
    model = train_quality_model(features_df, read_training_labels(spark, sf_dir))
    score = model.score(F.col("statistics")).alias("score")
    return features_df.select("doc_id", is_quality_holdout(), score).withColumn(
        "predicted", (F.col("score") >= ACCEPT_SCORE).cast("int")
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, sf_dir)
    held_out = in_fold(F.col("doc_id"), 4, 2)
    predicted = train_language_model(docs.filter(~held_out)).predict(F.col("text"))
    return docs.select(
        "doc_id", held_out.alias("held_out"), predicted.alias("predicted")
    ).select("doc_id", "held_out", "predicted.*")


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word and line counts, content ratio and quality rule verdict."""
    docs = read_table(spark, sf_dir)
    return apply_rules(
        docs, train_line_crf(docs, read_training_labels(spark, sf_dir))
    ).drop("content")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's personal data (PII) spans and their counts by kind."""
    spans_df = personal_data.find_personal_data(read_table(spark, sf_dir))
    return spans_df.select("doc_id", *summary(F.col("spans"), personal_data.DETECTORS))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its edge count."""
    return cluster_near_duplicates(read_table(spark, sf_dir)).drop("text_hash")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans and counts by verdict, using ``source`` as the owner."""

    def count_by_verdict(verdict: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.verdict == verdict)
        return F.size(matching_spans).cast("long").alias(f"n_{verdict}")

    return secret_scan.scan_secrets(read_table(spark, sf_dir)).select(
        "doc_id",
        *summary(F.col("spans"), secret_scan.DETECTORS),
        *map(
            count_by_verdict,
            (secret_scan.LIVE, secret_scan.EXAMPLE, secret_scan.PLACEHOLDER),
        ),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum."""
    return with_checksums(
        pack_documents(read_table(spark, sf_dir), read_tokenizer())
    ).drop("ids")


def with_checksums(packed_df: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so that readers can verify each packed chunk's token ids."""
    leading_cols = ["doc_id", "start", "length"]
    return packed_df.select(
        *leading_cols,
        F.crc32("ids").alias("ids_crc32"),
        *packed_df.drop(*leading_cols).columns,
    )
