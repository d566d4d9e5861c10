"""Expressions over lists of column names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Wrap each name in backticks for use as a SQL identifier."""
    return [f"`{name}`" for name in names]


def all_not_null(names: Iterable[str]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this pushes down to Parquet scans."""
    return expr(
        " AND ".join(f"{name} IS NOT NULL" for name in quote_identifiers(names))
    )
