"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a data folder."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(folder).glob("*.parquet"):
        file_pattern = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, folder: str | Path, sql: str) -> None:
    """Assert that columns, types and rows match the SQL result, allowing only floating-point rounding differences."""
    found = actual_df.toArrow()
    expected = run_sql(folder, sql)
    assert _column_types(found) == _column_types(expected)
    found_rows = _sorted_rows(found)
    expected_rows = _sorted_rows(expected)
    if len(found_rows) == len(expected_rows) and all(
        map(_rows_match, found_rows, expected_rows)
    ):
        return
    unexpected = Counter(found_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(found_rows)
    raise AssertionError(
        f"{len(found_rows)} rows, expected {len(expected_rows)}\n"
        f"unexpected: {list(unexpected)[:5]}\nmissing: {list(missing)[:5]}"
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_timestamp(data_type):
            return "instant"
        return "list" if pa.types.is_list(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def to_python_values(column: pa.ChunkedArray) -> list:
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us", "UTC"))
        return [
            tuple(value) if isinstance(value, list) else value
            for value in column.to_pylist()
        ]

    def floats_last_sort_key(row: tuple) -> list:
        ordered_values = [row[i] for i in column_order]
        return [
            (value is not None, repr(value) if isinstance(value, tuple) else value)
            for value in ordered_values
        ]

    column_order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )
    return sorted(zip(*map(to_python_values, table.columns)), key=floats_last_sort_key)


def _rows_match(found: tuple, expected: tuple) -> bool:
    return found == expected or all(
        (
            math.isclose(a, b, rel_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(found, expected)
    )
