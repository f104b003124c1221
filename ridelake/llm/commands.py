"""CLI with one subcommand per operator. Each reads a Parquet table and writes a new one."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.chosen_path import SearchConfig
from ridelake.llm.decontamination import MatchTolerance, decontaminate
from ridelake.llm.jaccard_join import drop_near_duplicates
from ridelake.llm.language_id import train_language_model
from ridelake.llm.line_dedup import LineIndex, deduplicate_lines
from ridelake.llm.packing import assemble_sequences, pack_documents
from ridelake.llm.personal_data import MIN_SCORE, find_personal_data
from ridelake.llm.quality_classifier import (
    ACCEPT_SCORE,
    filter_by_quality,
    train_quality_model,
    extract_document_features,
)
from ridelake.llm.quality_rules import apply_rules, train_line_crf
from ridelake.llm.secret_scan import scan_secrets
from ridelake.llm.tokens import DEFAULT_TOKENIZER, read_tokenizer
from ridelake.llm.url_filter import UrlBlocklist, classify_urls
from ridelake.session import build_session
from ridelake.storage.files import Location


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand in ``spark`` or a new session. Return exit code 2 on invalid input."""
    args = _build_parser().parse_args(argv)
    session = spark or build_session(f"ridelake-{args.command}")
    try:
        if Location(session, args.output).exists():
            raise ValueError(f"{args.output} exists already.")
        args.action(session.read.parquet(args.input), args).write.parquet(args.output)
    except (AnalysisException, FileNotFoundError, ValueError) as exc:
        print(f"ERROR: {exc}", file=sys.stderr)
        return 2
    finally:
        if spark is None:
            session.stop()
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m ridelake.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[DataFrame, Namespace], DataFrame]
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument("--input", required=True, help="the table to read")
        subparser.add_argument(
            "--output", required=True, help="a folder that doesn't exist yet"
        )
        return subparser.add_argument

    labels_kwargs = {"required": True, "help": "a table of doc_id and quality (1 or 0)"}
    add_option = add_command("quality", _run_quality_filter)
    add_option("--labels", **labels_kwargs)
    add_option(
        "--accept",
        type=float,
        default=ACCEPT_SCORE,
        help="the least score that is kept",
    )
    add_option = add_command("rules", _run_quality_rules)
    add_option("--labels", **labels_kwargs)
    add_option = add_command("language", _run_language_id)
    add_option(
        "--examples", required=True, help="a table of text and lang to learn from"
    )
    add_option = add_command("urls", _urls)
    add_option("--blocked", required=True, help="a table with the column url")
    add_option = add_command("lines", _run_line_dedup)
    add_option("--index", help="a folder that remembers the lines of earlier batches")
    add_option("--batch", type=int, help="this batch's number in the index, from 0")
    add_option = add_command("near-duplicates", _run_near_dedup)
    add_option(
        "--threshold",
        type=float,
        default=SearchConfig.threshold,
        help="the least similarity",
    )
    add_option(
        "--recall",
        type=float,
        default=SearchConfig.recall,
        help="of pairs at the threshold",
    )
    add_option = add_command("decontaminate", _run_decontamination)
    add_option("--benchmark", required=True, help="a table of item_id and text")
    add_option(
        "--error-rate",
        type=float,
        default=MatchTolerance.error_rate,
        help="edits per word",
    )
    add_option = add_command("personal-data", _run_pii_redaction)
    add_option(
        "--min-score", type=float, default=MIN_SCORE, help="for the doubtful kinds"
    )
    add_option = add_command("secrets", _run_secret_scan)
    add_option(
        "--owner", default="source", help="the column that names a document's owner"
    )
    add_option(
        "--repository", default="doc_id", help="the column that names its repository"
    )
    add_option = add_command("pack", _run_packing)
    add_option(
        "--tokenizer", default=DEFAULT_TOKENIZER, help="the name of a tokenizer's file"
    )
    add_option("--tokenizer-dir", help="its folder, by default $TOKENIZER_DIR")
    return parser


def _run_quality_filter(docs: DataFrame, args: Namespace) -> DataFrame:
    """Train a quality classifier on the labels and filter documents by its score."""
    labels = docs.sparkSession.read.parquet(args.labels)
    return filter_by_quality(
        docs, train_quality_model(extract_document_features(docs), labels), args.accept
    )


def _run_quality_rules(docs: DataFrame, args: Namespace) -> DataFrame:
    """Compute each document's counts and quality verdict, and strip its boilerplate."""
    return apply_rules(
        docs, train_line_crf(docs, docs.sparkSession.read.parquet(args.labels))
    )


def _run_language_id(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add a language column with the predicted language, its score and a rejection flag."""
    model = train_language_model(docs.sparkSession.read.parquet(args.examples))
    return docs.withColumn("language", model.predict(F.col("text")))


def _urls(pages: DataFrame, args: Namespace) -> DataFrame:
    """Classify each page's URL against a blocklist."""
    return classify_urls(
        pages, UrlBlocklist(pages.sparkSession.read.parquet(args.blocked))
    )


def _run_line_dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """Deduplicate long lines, keeping each in its first document, optionally across batches."""
    if (args.index is None) != (args.batch is None):
        raise ValueError("Give --index and --batch together.")
    if args.index is None:
        return deduplicate_lines(docs)
    return LineIndex(docs.sparkSession, args.index).deduplicate(docs, args.batch)


def _run_near_dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, SearchConfig(args.threshold, args.recall))


def _run_decontamination(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents that contain a benchmark item or a passage from one."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    return decontaminate(docs, benchmark, MatchTolerance(args.error_rate))


def _run_pii_redaction(docs: DataFrame, args: Namespace) -> DataFrame:
    """Detect PII spans in each document and produce its redacted text."""
    return find_personal_data(docs, args.min_score)


def _run_secret_scan(docs: DataFrame, args: Namespace) -> DataFrame:
    """Detect credential spans and classify them as live, example or placeholder."""
    return scan_secrets(docs, args.owner, args.repository)


def _run_packing(docs: DataFrame, args: Namespace) -> DataFrame:
    """Pack documents into padded sequences of token ids, grouped into training steps."""
    return assemble_sequences(
        pack_documents(docs, read_tokenizer(args.tokenizer, args.tokenizer_dir))
    )
