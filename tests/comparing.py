"""Helpers for comparing a Spark result with a DuckDB query over the same data directory."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from swipelake.sources.datasets import TABLES, table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{files}', can_have_nan = true)"
        )
    return conn


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the DuckDB result, ignoring row order.

    Floats are compared with a tolerance because sums may differ in their last digits.
    """
    with connect(data_dir) as conn:
        expected = pa.table(conn.sql(query))
    actual = result_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            _values_match(row[name], expected_row[name]) for name in row
        ), f"{row} != {expected_row}"


def query_rows(query: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as conn:
        return conn.sql(query).fetchall()


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-15)
    return actual == expected
