"""Helpers for running DuckDB SQL over a directory of tables and comparing results row by row."""

from __future__ import annotations

import io
import json
import math
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# JSON whitespace and escaping can differ between engines, so compare these by parsed value.
JSON_COLUMNS = ("before_json", "after_json")


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def make_dataframe(spark: SparkSession, **columns) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps converted to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(name, value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    return sorted((tuple(record.values()) for record in records(result)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns match in order and rows match in any order, with floats within 1e-9."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for left, right in zip(rows(actual), rows(expected)):
        assert all(map(_values_equal, left, right)), f"{left} != {right}"


def _normalize_value(name: str, value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if name in JSON_COLUMNS and value is not None:
        return json.dumps(json.loads(value))
    return value


def _sort_key(row: tuple) -> list:
    # Sort by floats last so that rounding differences can't misalign the rows being compared.
    exact_keys = [
        (v is not None, v) if not isinstance(v, float) else (True, 0) for v in row
    ]
    return exact_keys + [
        (True, v) for v in row if isinstance(v, float) and not math.isnan(v)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right
