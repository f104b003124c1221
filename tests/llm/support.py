"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    a b batch block blocks candidates canonical class_id copies doc found hash host key label leaks
    line lines listed lost n_dropped n_lines number owner path pool possible quality rank rest root
    row score spans statistics text_hash verdict weight
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\n\n \t\r\n",
    "x",
    "a\x00b a\x00b a\x00 a",
    "no\u00a0break\u2003space\x1cand\x85more\u2028lines",
    "😀 ẞ İ ǅ 漢字 😀 ẞ İ ǅ 漢字",
    "tab\tform\x0cfeed\x0bvertical\r\ntab\tform\x0cfeed\x0bvertical\r\n",
]


def words(seed: object, count: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: object, count: int = 120, syllables: list[str] = SYLLABLES) -> str:
    """Generate text with ten words per sentence and three sentences per line."""
    tokens = words(seed, count, syllables)
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def junk(seed: int, count: int = 120) -> str:
    """Generate low-quality text: symbol-heavy, all caps, menu-like or repetitive."""
    tokens = words(seed, count)
    variants = [
        "### ".join(tokens),
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        " ".join(word for word in tokens[: count // 8] for _ in range(8)),
    ]
    return variants[seed % len(variants)]


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: list | None = None,
    **extra_cols: list,
) -> DataFrame:
    """Build a three-partition documents DataFrame, with ids from 0 unless ``ids`` is given."""
    texts = pa.array(texts, pa.string())
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    }
    columns |= {
        "text": texts,
        **{name: pa.array(v, pa.string()) for name, v in extra_cols.items()},
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a Parquet table into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    columns = {
        name: F.create_map(F.lit("mine"), F.lit(name))
        for name in CONFLICTING_COLUMN_NAMES
    }
    return df.withColumns({**columns, "dotted.name": F.lit(1)})
