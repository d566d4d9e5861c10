"""Serialization and parsing for the JSON Lines wire format (one record per line)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    element_at,
    from_json,
    get,
    inline,
    left,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, TimestampNTZType

from seriesflow.functions.clock import format_time
from seriesflow.functions.text import parse_as
from seriesflow.schemas import RECORD_SCHEMA, column_name

IS_OBJECT = "is_object"

# The fast path matches the standard producer layout: all four fields in order, with no escapes.
_PLAIN_STRING = r'"([^"\\\x00-\x1f]*+)"'
_PLAIN_INTEGER = r"(-?(?:0|[1-9][0-9]*+))"
_FAST_PATH_PATTERN = (
    rf'\A\{{"ID": ?{_PLAIN_STRING}, ?"DateTime": ?{_PLAIN_STRING}, ?'
    rf'"Junction": ?{_PLAIN_INTEGER}, ?"Vehicles": ?{_PLAIN_INTEGER}\}}\z'
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_LITERAL = r'("(?:[^"\\]++|\\.)*+)("?)'
_STRING_MARKER = "~"
_END_FIELD = "end"


def encode_record(records_df: DataFrame) -> Column:
    """Serialize each row as a JSON object. Timestamps that are already strings are unchanged."""
    fields = []
    for field in RECORD_SCHEMA:
        name = column_name(field.name)
        if not isinstance(field.dataType, TimestampNTZType):
            value = col(name).cast(field.dataType)
        elif isinstance(records_df.schema[name].dataType, StringType):
            value = col(name)
        else:
            value = format_time(col(name))
        fields.append(value.alias(field.name))
    return to_json(struct(*fields))


def decode_records(lines_df: DataFrame) -> DataFrame:
    """Parse ``line``, adding the typed record fields and an ``is_object`` flag.

    ``is_object`` is true if the line is exactly one strictly valid JSON object. A field that is
    missing or has the wrong JSON type becomes null without affecting the others. Lines in the
    standard layout use a regex fast path; only the rest fall back to the slower JSON parser.
    """
    fast_path_fields = col("_usual")
    parsed_json = col("_scanned")
    is_fast_path = element_at(fast_path_fields, -1) != ""
    is_single_object = (
        get(parsed_json, 0).isNotNull() & get(parsed_json, 1)[_END_FIELD].isNotNull()
    )
    raw_fields = {
        f"_{field.name}": when(is_fast_path, fast_path_fields[index]).when(
            is_single_object, _extract_field_text(parsed_json, field)
        )
        for index, field in enumerate(RECORD_SCHEMA)
    }
    typed_fields = [
        parse_as(col(raw_col), field.dataType).alias(column_name(field.name))
        for raw_col, field in zip(raw_fields, RECORD_SCHEMA)
    ]
    # Exploding a single-element array blocks predicate pushdown. Otherwise, each downstream filter
    # would be pushed below the parse and would parse the line again.
    return (
        lines_df.withColumn("_usual", _extract_fast_path_fields(col("line")))
        .withColumn("_scanned", when(~is_fast_path, _parse_json_line(col("line"))))
        .withColumns({IS_OBJECT: is_fast_path | is_single_object, **raw_fields})
        .select(*lines_df.columns, inline(array(struct(IS_OBJECT, *typed_fields))))
    )


def _extract_fast_path_fields(line: Column) -> Column:
    """Extract raw field values with the fast-path regex. All are empty if it does not match."""
    return split(
        regexp_replace(line, f"{_FAST_PATH_PATTERN}|(?s).+", '$1"$2"$3"$4'), '"'
    )


def _parse_json_line(line: Column) -> Column:
    """Parse a line into an array: its raw fields, then a sentinel if there is no trailing content.

    This works around two lenient behaviors of ``from_json``. It ignores anything after the first
    value, so the line is wrapped in an array ending with a sentinel that the parser must reach. It
    also reads ``"13"`` and ``13`` as the same string, so a marker is appended to every JSON string
    first. Keys get the marker too, so an object in the input cannot be mistaken for the sentinel.
    """
    marked_line = regexp_replace(line, _STRING_LITERAL, f"$1{_STRING_MARKER}$2")
    json_array = concat(lit("["), marked_line, lit(f',{{"{_END_FIELD}":1}}]'))
    names = [field.name + _STRING_MARKER for field in RECORD_SCHEMA] + [_END_FIELD]
    fields_ddl = ", ".join(f"`{name}`: string" for name in names)
    return from_json(json_array, f"array<struct<{fields_ddl}>>", _STRICT_JSON)


def _extract_field_text(parsed_json: Column, field: StructField) -> Column:
    """Extract a field's raw value. Strings in integer fields keep the marker and fail to parse."""
    token = get(parsed_json, 0)[field.name + _STRING_MARKER]
    if isinstance(field.dataType, IntegralType):
        return token
    return when(token.endswith(_STRING_MARKER), left(token, length(token) - 1))
