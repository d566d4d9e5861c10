"""Readers for Parquet input tables with explicit schemas."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from seriesflow.schemas import TABLE_SCHEMAS


class MissingInputError(FileNotFoundError):
    """Raised when an input path or a required column does not exist."""


def load_input(reader: DataFrameReader, path: str) -> DataFrame:
    """Load ``path``, raising :class:`MissingInputError` if it does not exist."""
    try:
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingInputError(f"Input not found: {path}") from None
        raise


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet at ``path`` with the schema declared for ``table_name``."""
    return load_input(
        spark.read.format("parquet").schema(TABLE_SCHEMAS[table_name]), path
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` by name."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)
