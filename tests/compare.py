"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(table: pa.Table | DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, via Arrow so that the system time zone does not affect timestamps."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    selected = table.select(columns) if columns else table
    return list(zip(*(column.to_pylist() for column in selected.columns), strict=True))


def assert_same_rows(
    actual: Iterable[tuple] | DataFrame,
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    def values_match(actual_value: object, expected_value: object) -> bool:
        if isinstance(actual_value, float) and isinstance(expected_value, float):
            return math.isclose(
                actual_value, expected_value, rel_tol=1e-10, abs_tol=tolerance
            )
        return actual_value == expected_value

    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        str(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]
