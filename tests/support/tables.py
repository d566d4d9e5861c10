"""Helpers to write small test datasets and read any data directory without Spark."""

from functools import cached_property
from itertools import groupby
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from seriesflow.queries.inputs_sql import JUNCTION_SERIES, NETWORK_SERIES
from seriesflow.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
}


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], ARROW_TYPES[dtype])
            for index, (name, dtype) in enumerate(fields)
        }
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def read_output_lines(output_dir: Path | str) -> list[str]:
    """Read the lines of the Spark part files in a directory, in file name order."""
    parts = sorted(Path(output_dir).glob("part-*"))
    return [line for part in parts for line in part.read_text().splitlines()]


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write tuples as one Parquet file with the schema of ``table``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, TABLE_SCHEMAS[table]), path)


def write_tables(data_dir: Path, **rows: list[tuple]) -> "Tables":
    """Write every table to a data directory; omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, rows.get(table, []))
    return Tables(data_dir)


class Tables:
    """DuckDB views over the Parquet tables in a data directory."""

    def __init__(self, data_dir: Path):
        self.path = str(data_dir)
        self._connection = duckdb.connect()
        for table in TABLE_SCHEMAS:
            self._connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(
                table
            )

    def arrow(self, sql: str) -> pa.Table:
        return self._connection.sql(sql).to_arrow_table()

    def frame(self, spark: SparkSession, sql: str) -> DataFrame:
        table = self.arrow(sql)
        return spark.createDataFrame(table, from_arrow_schema(table.schema, True))

    def rows(self, sql: str) -> list[dict]:
        return self.arrow(sql).to_pylist()

    def grouped(self, sql: str, key: str) -> dict[object, list[dict]]:
        """Group the query's rows by ``key``. The query must already be ordered by ``key``."""
        return {
            value: list(rows)
            for value, rows in groupby(self.rows(sql), lambda row: row[key])
        }

    @cached_property
    def junctions(self) -> dict[int, list[dict]]:
        """Valid records for each junction, ordered by position."""
        sql = f"WITH {JUNCTION_SERIES} FROM junction_series ORDER BY junction, pos"
        return self.grouped(sql, "junction")

    @cached_property
    def network(self) -> list[dict]:
        """All valid records, ordered by position."""
        return self.rows(f"WITH {NETWORK_SERIES} FROM network_series ORDER BY pos")


def counts(records: list[dict]) -> list[int]:
    return [record["vehicles"] for record in records]
