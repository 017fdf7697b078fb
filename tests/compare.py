"""Helpers for comparing results as multisets of rows, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "watchlist",
    "price_bars",
    "daily_bars",
    "quote_messages",
    "stock_prices",
    "load_runs",
)


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a snapshot directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect a result as plain tuples with timezone-aware timestamps."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def assert_same_rows(
    actual, expected, rel: float = 1e-9, absolute: float = 1e-12
) -> None:
    """Assert that both results have the same rows, ignoring order and treating NaNs as equal."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(collect_rows(expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        rows_match = len(left) == len(right) and all(
            _is_close(a, b, rel, absolute) for a, b in zip(left, right, strict=True)
        )
        assert (
            rows_match
        ), f"got {left}, expected {right} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``result_df`` matches the DuckDB query's column names, types and rows."""
    actual = result_df.toArrow()
    expected = run_duckdb_query(data_dir, query)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def _is_close(a, b, rel: float, absolute: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=rel, abs_tol=absolute)
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Return a key that compares floats last, so rounding error does not reorder rows."""
    exact_values = [
        value for value in row if value is not None and not isinstance(value, float)
    ]
    float_keys = [
        (1, 0.0) if math.isnan(v) else (0, v) for v in row if isinstance(v, float)
    ]
    return [value is None for value in row], exact_values, float_keys
