"""Helpers for comparing Spark results with DuckDB or other Spark results, ignoring row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def connect_duckdb(folder: str):
    """Return an in-memory connection with one view per Parquet table in ``folder``."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection


def parallel_map(func: Callable, inputs: Iterable) -> list:
    """Map ``func`` over ``inputs`` in a thread pool, as Spark jobs on tiny tables mostly wait."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return list(pool.map(func, inputs))


def _to_arrow(data) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else pa.table(data)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(actual, expected) -> None:
    """Assert equal column names and rows, counting duplicates. Only floats use a tolerance."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert actual.column_names == expected.column_names
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_rows, expected_rows = (
        _to_tuples(table.drop_columns(float_cols)) for table in (actual, expected)
    )
    extra = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    assert (
        not extra and not missing
    ), f"extra: {list(extra)[:3]}, lacking: {list(missing)[:3]}"
    if float_cols:
        by_key = dict(
            zip(expected_rows, _to_tuples(expected.select(float_cols)), strict=True)
        )
        for key, values in zip(
            actual_rows, _to_tuples(actual.select(float_cols)), strict=True
        ):
            approx_values = [
                v if v is None else pytest.approx(v, rel=1e-9, abs=1e-9)
                for v in by_key[key]
            ]
            assert list(values) == approx_values, key
