"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first, optionally selecting columns."""
    selected_df = df.select(*columns) if columns else df
    rows = map(tuple, selected_df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the result has the same column names, order, types and rows as the SQL query.

    Row order is ignored, and doubles are compared with a small tolerance.
    """
    connection = connect(data_dir)
    actual, expected = connection.from_arrow(result), connection.sql(sql)
    assert actual.columns == expected.columns
    assert [str(dtype) for dtype in actual.types] == [
        str(dtype) for dtype in expected.types
    ]

    double_cols = [
        name for name, dtype in zip(actual.columns, actual.types) if dtype == "DOUBLE"
    ]
    exact_cols = [name for name in actual.columns if name not in double_cols]
    order_by = ", ".join(f'"{name}"' for name in exact_cols + double_cols)
    actual, expected = (
        rel.order(order_by).to_arrow_table() for rel in (actual, expected)
    )
    assert actual.num_rows == expected.num_rows
    for name in exact_cols:
        if not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            spark_row, sql_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs:\n  Spark: {spark_row}\n  SQL:   {sql_row}"
            )
    for name in double_cols:
        assert actual[name].is_null().equals(expected[name].is_null())
        np.testing.assert_allclose(actual[name], expected[name], rtol=1e-9, atol=1e-9)
