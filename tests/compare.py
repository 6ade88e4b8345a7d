"""Helpers for comparing query results as multisets of rows, with a floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    conn = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        conn.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
    return conn


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, counting duplicates and ignoring order."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    # Nearly equal doubles can sort differently, so compare mismatched rows again in any order.
    mismatches = [pair for pair in zip(actual, expected) if not _rows_equal(*pair)]
    unmatched = [expected_row for _, expected_row in mismatches]
    for row, nearest in mismatches:
        match = next(
            (candidate for candidate in unmatched if _rows_equal(row, candidate)), None
        )
        assert (
            match is not None
        ), f"unexpected row\n{tuple(row)}\nnearest\n{tuple(nearest)}"
        unmatched.remove(match)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that `df` has the same columns, types and rows as DuckDB's result for `sql`."""
    with connect_duckdb(data_dir) as conn:
        conn.execute(f"CREATE TEMP TABLE expected AS {sql}")
        expected_schema = conn.sql("DESCRIBE expected").fetchall()
        assert dict(df.dtypes) == {
            row[0]: SPARK_TYPES.get(row[1]) for row in expected_schema
        }
        columns = ", ".join(f'"{name}"' for name in df.columns)
        assert_rows_equal(df, conn.sql(f"SELECT {columns} FROM expected").fetchall())


def _sort_key(row: Sequence) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{round(value, 6):.7g}") for value in row if isinstance(value, float)
    ]


def _rows_equal(left: Sequence, right: Sequence) -> bool:
    return len(left) == len(right) and all(map(_values_equal, left, right))


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right
