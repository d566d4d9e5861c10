"""Assertions that compare a DataFrame with expected rows, ignoring row order."""

import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

TOLERANCE = 1e-6


def assert_rows(actual: DataFrame, schema: str, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has this schema and these rows, with doubles within tolerance."""
    assert ", ".join(f"{name} {dtype}" for name, dtype in actual.dtypes) == schema
    _assert_rows_match(actual.toArrow(), list(expected))


def assert_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that the DataFrame has the same columns, types and rows as an Arrow table."""
    table = actual.toArrow()
    assert [(field.name, field.type) for field in table.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    _assert_rows_match(table, _to_tuples(expected))


def _assert_rows_match(table: pa.Table, expected: list[tuple]) -> None:
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    sort_indices = sorted(range(len(is_float)), key=is_float.__getitem__)

    def sort_rows(rows: list[tuple]) -> list[tuple]:
        return sorted(
            rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
        )

    actual = _to_tuples(table)
    mismatches = [
        (got, wanted)
        for got, wanted in zip(sort_rows(actual), sort_rows(expected))
        if len(got) != len(wanted) or not all(map(_values_match, got, wanted))
    ]
    assert (len(actual), len(mismatches), mismatches[:3]) == (len(expected), 0, [])


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_match(got: object, wanted: object) -> bool:
    if not isinstance(got, float) or wanted is None:
        return got == wanted
    if math.isnan(got):
        return math.isnan(wanted)
    return math.isclose(got, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
