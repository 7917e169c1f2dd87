"""Helpers for comparing DataFrames with DuckDB reference results on the same tables."""

from __future__ import annotations

import importlib
import importlib.util
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorloom.catalog import Runnable
from sensorloom.sources.platform import SCHEMAS

TOLERANCE = {"rtol": 1e-7, "atol": 1e-9}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process database with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def assert_equals_sql(
    actual: DataFrame | pa.Table, sql: str, data_dir: str | Path
) -> None:
    with connect(data_dir) as connection:
        assert_same_rows(actual, connection.sql(sql).to_arrow_table())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        assert (
            pa.types.is_nested(field.type) or actual_col.type == expected_col.type
        ), field.name
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col, expected_col, err_msg=field.name, **TOLERANCE
            )
        elif not actual_col.equals(expected_col):
            pairs = enumerate(
                zip(actual_col.to_pylist(), expected_col.to_pylist(), strict=True)
            )
            diff_index = next((n for n, (left, right) in pairs if left != right), None)
            assert diff_index is None, (
                actual.slice(diff_index, 1).to_pylist(),
                expected.slice(diff_index, 1).to_pylist(),
            )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Return the rows as tuples in ascending order, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_reference_sql(runnable: Runnable) -> str | None:
    """Return the reference SQL for a job or report from its companion ``_sql`` module, if any."""
    sql_module_name = f"{runnable.__module__}_sql"
    if importlib.util.find_spec(sql_module_name) is None:
        return None
    return getattr(
        importlib.import_module(sql_module_name), runnable.__name__.upper(), None
    )
