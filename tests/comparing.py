"""Assertion helpers for comparing Spark results with DuckDB results or expected rows."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from chatmere.sinks.lake import LakeTable
from chatmere.sources.datasets import DATASET_COLUMNS

DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the datasets in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in DATASET_COLUMNS:
        if (path := Path(data_dir) / f"{name}.parquet").exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query."""
    assert_collected_matches_sql(result.dtypes, result.collect(), sql, data_dir)


def assert_collected_matches_sql(
    dtypes: list, rows: list, sql: str, data_dir: str
) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    assert dtypes == [
        (name, DUCKDB_TO_SPARK_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    _assert_rows_equal(dict(dtypes), rows, expected.fetchall())


def assert_same_rows(result: DataFrame, expected: list) -> None:
    """Assert that the rows match, ignoring order but counting duplicates. Dicts are matched by column name."""
    _assert_rows_equal(dict(result.dtypes), result.collect(), expected)


def _assert_rows_equal(dtypes: dict[str, str], rows: list, expected: list) -> None:
    expected_rows = [
        tuple(row[name] for name in dtypes) if isinstance(row, dict) else tuple(row)
        for row in expected
    ]
    actual_rows = [tuple(row) for row in rows]
    if "double" not in dtypes.values():
        unexpected = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        assert (list(unexpected)[:3], list(missing)[:3]) == ([], [])
        return
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(
        sorted(actual_rows, key=_non_float_sort_key),
        sorted(expected_rows, key=_non_float_sort_key),
    ):
        assert all(map(_is_close, left, right)), (left, right)


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def list_data_files(table: LakeTable) -> set[Path]:
    """Return the Parquet files under the table's location."""
    return set(Path(table.location.removeprefix("file:")).rglob("*.parquet"))
