"""Order-insensitive assertions for DataFrame results."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support.tables import run_sql


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-7)
    return actual == expected


def assert_same_rows(
    actual_df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats may differ by the relative ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key)
        for rows in (actual_df.collect(), expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if not all(
            _values_match(*values, tolerance)
            for values in zip(actual_row, expected_row, strict=True)
        ):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the column names, column types and rows match the result of the DuckDB query."""
    expected = run_sql(data_dir, query)
    assert (
        actual_df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_same_rows(actual_df, (tuple(row.values()) for row in expected.to_pylist()))


def ride_ids(df: DataFrame) -> list[str]:
    return sorted(ride_id for (ride_id,) in df.select("ride_id").collect())
