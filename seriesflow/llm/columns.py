"""Column expressions and DataFrame helpers shared by the text operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    lpad,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    transform,
    translate,
    unhex,
    xxhash64,
)

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\v\f\r"


def sanitize_text(text_col: str) -> Column:
    """Cast a column to string, converting null to an empty string and replacing invalid UTF-8."""
    return make_valid_utf8(coalesce(col(text_col).cast("string"), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(text: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 hash of ``text``."""
    return unhex(substring(sha2(text, 256), 1, 32))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a 16-byte surrogate key that distinguishes documents even with null or duplicate ids."""
    hashes = (xxhash64(id_col), xxhash64(sanitize_text(text_col)))
    return unhex(concat(*(lpad(F.hex(hash_value), 16, "0") for hash_value in hashes)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda x: body(x))[0]


def unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields to ``df`` as top-level columns, overwriting any with the same name."""
    temp_col = unused_column_name(df, "_result")
    struct_df = df.withColumn(temp_col, struct_col)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator`` to filter rows or update ``text``, preserving all other columns.

    Only ``doc_id`` and ``text`` are exposed to the operator directly. The other columns are packed
    into a struct so that they cannot collide with its output columns.
    """
    result_df = operator(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("_row"))
    )
    output_cols = (
        col(name) if name == "text" else col("_row")[name] for name in docs.columns
    )
    return result_df.select(*output_cols).toDF(*docs.columns)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by the hash of ``key``, independent of partitioning.

    Rows are prefiltered to about twice the limit so that the final sort and limit does not collect
    ``max_rows`` rows from every partition.
    """
    normalized_hash = xxhash64(key) / 2.0**64 + 0.5
    fraction = 2 * max_rows / max(df.count(), 1)
    return (
        df.filter(normalized_hash <= fraction).orderBy(normalized_hash).limit(max_rows)
    )
