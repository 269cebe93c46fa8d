"""Helpers for comparing query results as multisets of rows."""

from collections.abc import Iterable

import pytest
from pyspark.sql import DataFrame


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert rows match in any order, counting duplicates and tolerating float summation error."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    assert _sort_rows(rows) == [
        tuple(map(_with_tolerance, row)) for row in _sort_rows(expected)
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_fields = [
            "float" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_fields, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _with_tolerance(value):
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
    return value
