"""Strict parsing of string fields into typed values.

A plain cast accepts many formats that detectors never send (``2024-3-1``, a bare year, a time zone
suffix) and raises on other input. Here, values that do not match the exact format become null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, concat, lit, raise_error, when
from pyspark.sql.types import DataType, IntegralType, StringType, TimestampNTZType

WHITESPACE = " \t\r\n"

# Accepted formats: integer, decimal, and yyyy-MM-dd HH:mm:ss timestamp.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def trim(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs, CR and LF from ``text``."""
    return btrim(text, lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or contains only whitespace."""
    return ~text.rlike(f"[^{WHITESPACE}]")


def parse_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign, returning null if malformed or out of range."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_time(text: Column, strict: bool = False) -> Column:
    """Parse a timestamp in ``yyyy-MM-dd HH:mm:ss`` format.

    Invalid input becomes null, or fails the job if ``strict`` is set.
    """
    timestamp = when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))
    if not strict:
        return timestamp
    parse_error = raise_error(concat(lit("Not a time: "), text))
    return when(text.isNotNull(), coalesce(timestamp, parse_error))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null for invalid values."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, TimestampNTZType):
        return parse_time(text)
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    raise TypeError(f"No strict text form is defined for {data_type.simpleString()}.")
