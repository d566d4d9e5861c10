"""Helpers for reading text files as numbered lines and classifying them by parse status."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, shiftrightunsigned, when, xxhash64

from seriesflow.functions.columns import all_not_null
from seriesflow.functions.text import is_blank
from seriesflow.operators.numbering import POS, add_partitioned_row_numbers
from seriesflow.operators.series import order_series
from seriesflow.operators.skew import Lookup
from seriesflow.sources.tables import load_input

FILE_ORDER = ("file_id", "line_no")

STATUS = "status"

# Parse statuses: record with all fields, record with a null field, not a record, whitespace only.
COMPLETE = "complete"
INCOMPLETE = "incomplete"
MALFORMED = "malformed"
BLANK = "blank"


def line_status(line: Column, is_record: Column, fields: Iterable[str]) -> Column:
    """Return a line's parse status. The typed ``fields`` must already be parsed."""
    return (
        when(is_record, when(all_not_null(fields), COMPLETE).otherwise(INCOMPLETE))
        .when(is_blank(line), BLANK)
        .otherwise(MALFORMED)
    )


def clear_redundant_raw_text(parsed: DataFrame) -> DataFrame:
    """Set ``line`` to null for complete records, so raw text is stored only for invalid lines."""
    return parsed.withColumn("line", when(col(STATUS) != COMPLETE, col("line")))


def filter_records(parsed: DataFrame) -> DataFrame:
    """Return complete and incomplete records, dropping malformed and blank lines."""
    return parsed.filter(col(STATUS).isin(COMPLETE, INCOMPLETE)).drop("line")


def filter_complete_records(parsed: DataFrame) -> DataFrame:
    """Return the records with no null fields."""
    return parsed.filter(col(STATUS) == COMPLETE).drop("line", STATUS)


def read_text_lines(
    spark: SparkSession, path: str, stable_ids: bool = False
) -> DataFrame:
    """Read text as ``(file_id, line_no, line)``, numbering files by path and lines by position.

    Large files are read in parallel splits, without sorting or loading a whole file in one task.
    With ``stable_ids``, each file's id is a hash of its path and is independent of the other files.
    """
    raw_lines = load_input(
        spark.read.format("text").option("lineSep", "\n"), path
    ).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS line",
    )
    numbered = add_partitioned_row_numbers(raw_lines, ["file"], col("split"))
    if stable_ids:
        file_id = shiftrightunsigned(xxhash64("file"), 1).alias("file_id")
        return numbered.rows.select(file_id, col(POS).alias("line_no"), "line")
    files = order_series(numbered.lengths, [], ["file"]).rows()
    lines = Lookup(files.select("file", col(POS).alias("file_id")), ["file"]).join(
        numbered.rows
    )
    return lines.select("file_id", col(POS).alias("line_no"), "line")
