"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tripkit.sources.dataset import INPUT_TABLES


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return conn.sql(query).to_arrow_table()


def to_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def _row_sort_key(row: tuple) -> tuple:
    exact_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        (1, 0.0) if math.isnan(value) else (0, value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_keys, [value is None for value in row], float_keys


def _values_match(first: object, second: object) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(first) and math.isnan(second)
        )
    return first == second


def assert_same_rows(actual, expected) -> None:
    """Assert that rows and duplicate counts match, ignoring order. Floats are compared with a tolerance."""
    actual = sorted(to_tuples(actual), key=_row_sort_key)
    expected = sorted(to_tuples(expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that ``result_df`` has the same columns, types and rows as the DuckDB result of ``query``."""
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)

    def get_schema(table: pa.Table) -> list[tuple]:
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    assert get_schema(actual) == get_schema(
        expected
    ), f"{get_schema(actual)} != {get_schema(expected)}"
    assert_same_rows(actual, expected)
