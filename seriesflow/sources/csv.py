"""CSV input: training records and forecast requests."""

import csv
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    from_csv,
    get,
    inline,
    lit,
    nullif,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from seriesflow.functions.text import (
    DECIMAL_PATTERN,
    is_blank,
    parse_as,
    parse_integer,
    parse_time,
    trim,
)
from seriesflow.operators.skew import Lookup
from seriesflow.schemas import RECORD_SCHEMA, column_name
from seriesflow.sources.lines import (
    STATUS,
    line_status,
    read_text_lines,
    clear_redundant_raw_text,
)
from seriesflow.sources.tables import MissingInputError, load_input, read_with_schema
from seriesflow.sources.versioned import overwrite_table
from seriesflow.workspace import materialize

# Each distinct header requires a separate scan, so folders that exceed this limit are rejected.
MAX_HEADERS = 32


@dataclass(frozen=True)
class CsvLines:
    """Raw, possibly malformed CSV lines as ``(file_id, line_no, line)``, with parsing options.

    ``headers`` maps each distinct header line to its column names, so each file is parsed using
    its own header. Columns default to the schema's fields in order. By default, values must match
    their type's format exactly and quoting is not supported. ``lenient`` allows quoted fields and
    any value Spark can cast, such as a timestamp without seconds.
    """

    lines: DataFrame
    schema: StructType
    headers: Mapping[str, Sequence[str]] | None = None
    lenient: bool = False

    def parse(self) -> DataFrame:
        """Add the schema's typed columns and a ``status`` to the non-blank lines after each header.

        A line is a record if its field count matches the header. Empty or unparseable fields
        become null.
        """
        headers = self.headers or {"": self.schema.names}
        if len(headers) == 1:
            return self._parse(self.lines, *headers.values())
        header_lines = materialize(self.lines.filter("line_no = 1"))
        parsed_dfs = []
        for header_line, names in headers.items():
            file_lookup = Lookup(
                header_lines.filter(col("line") == header_line).select("file_id"),
                ["file_id"],
            )
            parsed_dfs.append(
                self._parse(file_lookup.join(self.lines, "left_semi"), names)
            )
        return reduce(DataFrame.unionByName, parsed_dfs)

    def load(
        self, path: str, observe: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Parse the lines into a table at ``path`` and return it.

        The table is partitioned by ``status``, so a single scan and commit writes both the typed
        records and the quarantined malformed lines with their file id, line number and raw text.
        ``observe`` can attach an observation to that scan.
        """
        parsed = clear_redundant_raw_text(self.parse())
        return overwrite_table(
            observe(parsed) if observe else parsed, path, partition_by=[STATUS]
        )

    def _parse(self, lines: DataFrame, names: Sequence[str]) -> DataFrame:
        header = list(map(column_name, names))
        types = {column_name(field.name): field.dataType for field in self.schema}
        raw_cols = {name: _field_text(header.index(name)) for name in types}
        typed_cols = {
            name: (
                text.try_cast(types[name])
                if self.lenient
                else parse_as(text, types[name])
            )
            for name, text in raw_cols.items()
        }
        data_lines = lines.filter((col("line_no") > 1) & ~is_blank(col("line")))
        return (
            _split_fields(data_lines, len(header), quoted=self.lenient)
            .withColumns(typed_cols)
            .withColumn(STATUS, line_status(col("line"), col("_is_record"), typed_cols))
            .select(*lines.columns, *typed_cols, STATUS)
        )


def open_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    lenient: bool = False,
    stable_ids: bool = False,
) -> CsvLines:
    """Open CSV files whose column order may vary from file to file.

    A path ending in ``.parquet`` is read as a table of raw lines with fields in schema order.
    See :func:`read_text_lines` for ``stable_ids``.
    """
    if path.rstrip("/").endswith(".parquet"):
        return CsvLines(
            read_with_schema(spark, path, "train_lines"), schema, lenient=lenient
        )
    lines = read_text_lines(spark, path, stable_ids)
    distinct_headers = (
        lines.filter("line_no = 1").select("line").distinct().take(MAX_HEADERS + 1)
    )
    if len(distinct_headers) > MAX_HEADERS:
        raise ValueError(
            f"The files of {path} have more than {MAX_HEADERS} different headers."
        )
    headers = {}
    for (header_line,) in distinct_headers:
        (names,) = csv.reader([header_line.removeprefix("\ufeff").strip()])
        headers[header_line] = _validate_header(names, path, schema)
    return CsvLines(lines, schema, headers, lenient)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = RECORD_SCHEMA
) -> DataFrame:
    """Read well-formed CSV files with Spark's built-in reader.

    The job fails on a malformed line or if headers differ between files. ``schema=None`` enables
    schema inference, which requires a second scan and converts all-digit ids to numbers. In both
    cases the timestamp column, if present, is returned as ``date_time`` with type
    ``timestamp_ntz``.
    """
    reader = spark.read.format("csv").options(header=True, mode="FAILFAST")
    schema = schema or load_input(reader.option("inferSchema", True), path).schema
    types = {column_name(field.name): field.dataType for field in schema}
    source_names = load_input(
        spark.read.format("csv").option("header", True), path
    ).columns
    names = _validate_header(source_names, path, schema)
    file_schema = StructType()
    for source_name, name in zip(source_names, names):
        data_type = (
            "timestamp_ntz" if name == "date_time" else types.get(name, "string")
        )
        file_schema.add(source_name, data_type)
    validating_reader = reader.schema(file_schema).option("enforceSchema", False)
    return load_input(validating_reader, path).toDF(*names).select(*types)


def infer_column_types(lines: DataFrame, names: list[str]) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per file and column.

    Returns ``(file_id, column_name, inferred_type, filled)``. Each task shuffles only a count and
    three flags per column.
    """
    type_summaries = array(
        *(_column_type_summary(index, name) for index, name in enumerate(names))
    )
    per_file = (
        _split_fields(lines, len(names))
        .groupBy("file_id")
        .agg(type_summaries.alias("findings"))
    )
    return per_file.select("file_id", inline("findings"))


def _validate_header(
    names: Sequence[str], path: str, schema: StructType
) -> tuple[str, ...]:
    """Check that the header contains every schema field and return its normalized column names."""
    header = tuple(column_name(name.strip()) for name in names)
    missing = [name for name in schema.names if column_name(name) not in header]
    if missing:
        raise MissingInputError(f"The header of {path} lacks {', '.join(missing)}.")
    return header


def _split_fields(lines: DataFrame, num_fields: int, quoted: bool = False) -> DataFrame:
    """Add an ``_is_record`` flag and, for records, the trimmed fields for :func:`_field_text`."""
    names = [f"_field_{index}" for index in range(num_fields)]
    tokens = col("_cut")
    if quoted:
        schema_ddl = ", ".join(f"{name} string" for name in [*names, "_misfit"])
        split_expr = from_csv(
            "line", schema_ddl, {"escape": '"', "columnNameOfCorruptRecord": "_misfit"}
        )
        is_well_formed, fields = tokens["_misfit"].isNull(), [
            tokens[name] for name in names
        ]
    else:
        split_expr = split("line", ",")
        is_well_formed, fields = size(tokens) == num_fields, [
            get(tokens, index) for index in range(num_fields)
        ]
    is_record = (col("line_no") > 1) & is_well_formed
    trimmed = {name: when(is_record, trim(field)) for name, field in zip(names, fields)}
    return lines.withColumn("_cut", split_expr).withColumns(
        {"_is_record": is_record, **trimmed}
    )


def _field_text(index: int) -> Column:
    return nullif(col(f"_field_{index}"), lit(""))


def _column_type_summary(index: int, name: str) -> Column:
    text = _field_text(index)
    non_empty_count = count(text)
    inferred_type = (
        when(non_empty_count == 0, "string")
        .when(count(parse_integer(text)) == non_empty_count, "bigint")
        .when(bool_and(text.rlike(DECIMAL_PATTERN)), "double")
        .when(count(parse_time(text)) == non_empty_count, "timestamp")
        .otherwise("string")
    )
    return struct(
        lit(name).alias("column_name"),
        inferred_type.alias("inferred_type"),
        non_empty_count.alias("filled"),
    )
