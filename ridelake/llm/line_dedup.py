"""Incremental line-level deduplication across documents.

Previously seen lines are stored as runs of 128-bit hashes: Parquet folders bucketed and sorted by
hash. Each batch is aggregated to one row per hash, sort-merge anti-joined against the existing
runs, and written as a new level-0 run. When a level is full, its runs are compacted into one run at
the next level. A batch therefore joins a logarithmic number of runs, none of which is shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.values import ascii_lower
from ridelake.llm.text import WHITE_SPACE, join_lines_excluding, split_lines
from ridelake.operators.keyed import union_all
from ridelake.session import materialize, get_shared_folder
from ridelake.storage.files import Journal, Location

MIN_KEY_LENGTH = 10

_HASH_COLUMNS = ["hash_high", "hash_low"]
_RUN_COLUMNS = "hash_high bigint, hash_low bigint, doc_id bigint"


class Run(NamedTuple):
    """A folder of distinct line hashes, each with the id of the document that retains the line."""

    folder: str
    level: int


class LineIndex:
    """A single-writer index of line hashes, stored as sorted runs under ``path``.

    A level is compacted once it has ``fanout`` runs. ``buckets`` defaults to the session's shuffle
    partition count and is fixed by the first batch. Each batch commits by writing one small journal
    file listing the active runs, so a job that fails partway leaves the index unchanged. Compacted
    runs are not deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("A level needs room for at least two runs.")
        self._spark = spark
        self._root = Location(spark, path)
        self._fanout = fanout
        self._journal = Journal(self._root / "batches")
        if len(self._journal):
            buckets = self._journal.read(0)["buckets"]
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def runs(self) -> list[Run]:
        """Return the active runs that the next batch will join against, oldest first."""
        num_batches = len(self._journal)
        return (
            [Run(*run) for run in self._journal.read(num_batches - 1)["runs"]]
            if num_batches
            else []
        )

    def deduplicate(self, docs: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate a batch like ``deduplicate_lines``, also dropping lines seen in prior batches.

        Batch ids start at 0, as in ``foreachBatch``. Replaying a batch is idempotent.
        """
        lines = materialize(_hash_lines(docs))
        return _drop_duplicate_lines(docs, lines, self.claim(lines, batch_id))

    def claim(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Index a batch of hashed lines and return each new hash with its minimum ``doc_id``."""
        next_batch_id = len(self._journal)
        if batch_id > next_batch_id:
            raise ValueError(
                f"Batch {next_batch_id} has to come before batch {batch_id}."
            )
        if batch_id == next_batch_id:
            runs = self.runs()
            first_occurrences = lines.groupBy(*_HASH_COLUMNS).agg(
                F.min("doc_id").alias("doc_id")
            )
            new_hashes = first_occurrences.repartition(self._buckets, *_HASH_COLUMNS)
            for run in runs:
                new_hashes = new_hashes.join(
                    self._read(run.folder).hint("merge"), _HASH_COLUMNS, "left_anti"
                )
            batch_folder = self._write(new_hashes)
            runs = self._compacted([*runs, Run(batch_folder, 0)])
            self._journal.write(
                batch_id, {"buckets": self._buckets, "own": batch_folder, "runs": runs}
            )
        return self._read(self._journal.read(batch_id)["own"])

    def _compacted(self, runs: list[Run]) -> list[Run]:
        """Compact full levels and return the resulting runs.

        Runs are ordered by descending level, so a full level is always at the end of the list.
        """
        while len(runs) >= self._fanout and runs[-self._fanout].level == runs[-1].level:
            runs, to_compact = runs[: -self._fanout], runs[-self._fanout :]
            # Spark unions matching buckets in one task only in row-based execution, which the filter forces.
            run_dfs = (
                self._read(run.folder).filter(F.isnotnull("doc_id"))
                for run in to_compact
            )
            merged = union_all(run_dfs).dropDuplicates(_HASH_COLUMNS)
            runs.append(Run(self._write(merged), to_compact[0].level + 1))
        return runs

    def _write(self, hashes: DataFrame) -> str:
        folder = f"runs/{uuid.uuid4().hex}"
        writer = (
            hashes.write.format("parquet")
            .bucketBy(self._buckets, *_HASH_COLUMNS)
            .sortBy(*_HASH_COLUMNS)
        )
        with self._table_name() as name:
            writer.saveAsTable(name, path=(self._root / folder).path)
        return folder

    def _read(self, folder: str) -> DataFrame:
        keys = ", ".join(_HASH_COLUMNS)
        path = (self._root / folder).path.replace("'", r"\'")
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({_RUN_COLUMNS}) USING parquet CLUSTERED BY ({keys}) "
                f"SORTED BY ({keys}) INTO {self._buckets} BUCKETS LOCATION '{path}'"
            )
            return self._spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark tracks bucketing only in its catalog. Dropping an external table keeps its files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


def deduplicate_lines(docs: DataFrame, num_batches: int = 4) -> DataFrame:
    """Deduplicate lines of ``text``, adding ``n_lines`` (the original count) and ``n_dropped``.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. A line is dropped if
    its key has at least ``MIN_KEY_LENGTH`` code points and occurs under a smaller ``doc_id``.
    Documents are added to a new index in ``num_batches`` id ranges; the number of batches doesn't
    affect the result. Texts are hashed once and shuffled once.

    All rows and other columns are preserved; the two counts overwrite columns of the same name.
    A null or empty text counts as one empty line and is unchanged. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from deduplication. There
    is no limit on lines per text, and empty input produces empty output.
    """
    spark = docs.sparkSession
    folder = get_shared_folder(spark, "lines")
    bounds = _compute_batch_bounds(docs, num_batches)
    batch_id = sum(
        ((F.col("doc_id") > bound).cast("int") for bound in bounds), F.lit(0)
    )
    hashed = _hash_lines(docs).withColumn("batch", batch_id)
    hashed.write.partitionBy("batch").parquet(f"{folder}/hashed")
    lines = spark.read.schema(hashed.schema).parquet(f"{folder}/hashed")
    index = LineIndex(spark, f"{folder}/index")
    first_occurrences = [
        index.claim(lines.filter(F.col("batch") == n), n)
        for n in range(len(bounds) + 1)
    ]
    return _drop_duplicate_lines(docs, lines, union_all(first_occurrences))


def _compute_batch_bounds(docs: DataFrame, num_batches: int) -> list[int]:
    """Return inclusive upper ``doc_id`` bounds for roughly equal batches, omitting the last."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = docs.agg(
        F.percentile_approx(F.col("doc_id").cast("long"), quantiles)
    ).first()[0]
    return sorted(set((upper_bounds or [])[:-1]))


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return the key hash and position of each line long enough to be deduplicated."""
    valid_docs = docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")
    )
    lines = valid_docs.select(
        "doc_id",
        "text_hash",
        F.posexplode(split_lines(F.col("text"))).alias("number", "line"),
    )
    trimmed = F.btrim("line", F.lit(WHITE_SPACE.decode()))
    keyed_lines = lines.filter(
        F.substring(trimmed, MIN_KEY_LENGTH, 1) != ""
    ).withColumn("key", trimmed)
    return keyed_lines.withColumn("key", ascii_lower(F.col("key"))).select(
        *(
            F.xxhash64(F.lit(hash_col), "key").alias(hash_col)
            for hash_col in _HASH_COLUMNS
        ),
        "doc_id",
        "text_hash",
        "number",
    )


def _drop_duplicate_lines(
    docs: DataFrame, lines: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    # Including doc_id in the join key avoids skew from lines that occur in every document.
    duplicates = (
        lines.join(first_occurrences, [*_HASH_COLUMNS, "doc_id"], "left_anti")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("number").alias("lost"))
    )
    keyed_docs = docs.select(
        F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_hash")
    )
    joined = keyed_docs.join(
        duplicates.hint("shuffle_hash"), ["doc_id", "text_hash"], "left"
    )
    deduped_text = join_lines_excluding(F.col("lines"), F.col("lost"))
    updated_doc = (
        F.col("doc")
        .withField(
            "text", F.when(F.isnull("lost"), F.col("doc.text")).otherwise(deduped_text)
        )
        .withField("n_lines", F.size("lines").cast("long"))
        .withField("n_dropped", F.zeroifnull(F.array_size("lost")).cast("long"))
    )
    with_lines = joined.withColumn("lines", split_lines(F.col("doc.text")))
    return with_lines.select(updated_doc.alias("doc")).select("doc.*")
