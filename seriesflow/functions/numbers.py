"""Numeric column helpers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def is_finite(number: Column | str) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return F.abs(number) < math.inf


def coefficient_array(*names: str) -> Column:
    """Combine coefficient columns into an array, replacing unused (null) coefficients with 0."""
    return expr(f"array({', '.join(f'coalesce({name}, 0D)' for name in names)})")


def array_to_columns(array_col: str, count: int) -> list[Column]:
    """Expand an array into columns ``<array_col>1`` to ``<array_col><count>``, padding with null."""
    return [
        expr(f"get({array_col}, {index}) AS {array_col}{index + 1}")
        for index in range(count)
    ]
