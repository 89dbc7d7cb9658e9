"""Helpers for comparing Spark results against DuckDB results and expected rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.building import arrow_table


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with each table in the extract registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect the DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def assert_rows(df: DataFrame, expected: Sequence[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order. Dates and amounts may be strings."""
    expected_table = arrow_table(
        ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes), expected
    )
    assert collect_row_counts(df) == Counter(zip(*expected_table.to_pydict().values()))


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that the schema and rows match DuckDB's, ignoring row order. Only doubles are compared approximately."""
    with connect_duckdb(data_dir) as connection:
        assert_same_table(df.toArrow(), connection.sql(sql).to_arrow_table())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not all(actual[name].equals(expected[name]) for name in exact_cols):
        actual_rows, expected_rows = (
            Counter(zip(*table.select(exact_cols).to_pydict().values()))
            for table in (actual, expected)
        )
        raise AssertionError(
            f"unexpected rows: {list(actual_rows - expected_rows)[:3]}\nmissing rows: {list(expected_rows - actual_rows)[:3]}"
        )
    for name in float_cols:
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-9, err_msg=name
        )
