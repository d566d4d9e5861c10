"""File sinks for downstream systems: forecast CSV, submission CSV and JSON Lines."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql.functions import col, count_if

from seriesflow.functions.columns import all_not_null
from seriesflow.functions.wire import encode_record
from seriesflow.operators.skew import get_shuffle_partitions
from seriesflow.schemas import RECORD_COLUMNS
from seriesflow.sources.versioned import VersionedFolder, overwrite_table
from seriesflow.workspace import exists

log = logging.getLogger(__name__)

# Run timestamps are formatted as yyyyMMdd_HHmmss.
RUN_STAMP_FORMAT = "%Y%m%d_%H%M%S"

# With one small file per series, per-file overhead dominates write time, so limit files per task.
_FILES_PER_TASK = 50

# On a local filesystem, Hadoop would write a checksum file per output file, doubling that overhead.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_forecast_csv(
    forecasts: DataFrame,
    output_dir: str,
    keys: Sequence[str],
    num_series: int | None = None,
    run_time: datetime | None = None,
) -> str:
    """Write ``<Keys>,DateTime,Forecast`` CSV to ``<output>/predictions/<run stamp>``.

    Given the number of series as ``folders``, the keys name subfolders instead of fields. Every run
    keeps its own files: a stamp that is taken moves on by a second. Returns the run's folder.
    """
    spark = forecasts.sparkSession
    run_time = run_time or datetime.now(UTC)
    while exists(spark, _run_folder(output_dir, run_time)):
        run_time += timedelta(seconds=1)
    run_dir = _run_folder(output_dir, run_time)

    time_col = col("date_time").cast("string").alias("DateTime")
    df = forecasts.select(*keys, time_col, col("forecast").alias("Forecast"))
    if num_series:
        num_partitions = min(
            2 + num_series // _FILES_PER_TASK, get_shuffle_partitions(spark)
        )
        df = df.repartition(num_partitions, *keys)
        partition_cols = keys
    else:
        df = df.withColumnsRenamed({key: key.capitalize() for key in keys})
        partition_cols = []
    writer = _csv_writer(df.sortWithinPartitions(df.columns)).partitionBy(
        *partition_cols
    )
    writer.options(**(_NO_CHECKSUM_OPTIONS if num_series else {})).save(run_dir)
    return run_dir


def publish_forecasts(
    forecasts: DataFrame, output_dir: str, keys: Sequence[str]
) -> DataFrame:
    """Overwrite ``<output_dir>/forecasts``, export this run as CSV, and return the table."""
    stored_df = overwrite_table(forecasts, f"{output_dir}/forecasts")
    write_forecast_csv(stored_df, output_dir, keys)
    return stored_df


def write_submission(
    predictions: DataFrame, output_dir: str, order_by: Sequence[str]
) -> str:
    """Overwrite ``<output_dir>/submission`` with ``ID,Vehicles`` CSV and return the version path.

    Rows are sorted by ``order_by`` when the files are read in filename order.
    """
    sorted_df = predictions.orderBy(*order_by).selectExpr(
        "id AS ID", "vehicles AS Vehicles"
    )
    submission = VersionedFolder(predictions.sparkSession, f"{output_dir}/submission")
    return submission.publish(_csv_writer(sorted_df)).path


@dataclass(frozen=True)
class JsonExport:
    """The exported records with their JSON ``line``, the output path and the dropped row count."""

    records: DataFrame
    folder: str
    left_out: int


def export_json_lines(records: DataFrame, path: str) -> JsonExport:
    """Overwrite the JSON Lines export at ``path``, dropping records with null fields."""
    is_complete = all_not_null(RECORD_COLUMNS)
    json_line = encode_record(records)
    observation = Observation()
    observed_df = records.observe(observation, count_if(~is_complete).alias("left_out"))
    writer = observed_df.filter(is_complete).select(json_line).write.format("text")
    version = VersionedFolder(records.sparkSession, path).publish(writer)
    dropped_count = observation.get["left_out"]
    log.info(
        "Exported JSON lines to %s; left out %d rows with nulls.",
        version.path,
        dropped_count,
    )
    return JsonExport(
        records.filter(is_complete).withColumn("line", json_line),
        version.path,
        dropped_count,
    )


def build_json_batch_writer(
    records: DataFrame, keys: Sequence[str], order_by: str, num_files: int
) -> DataFrameWriter:
    """Build a JSON Lines writer with one file for each of the ``num_files`` values of ``keys``.

    Records are encoded after repartitioning to keep the shuffle small.
    """
    num_partitions = min(
        max(num_files, 2), get_shuffle_partitions(records.sparkSession)
    )
    sorted_df = records.repartition(num_partitions, *keys).sortWithinPartitions(
        *keys, order_by
    )
    return (
        sorted_df.select(*keys, encode_record(records))
        .write.format("text")
        .partitionBy(*keys)
    )


def _run_folder(output_dir: str, run_time: datetime) -> str:
    return f"{output_dir}/predictions/{run_time.strftime(RUN_STAMP_FORMAT)}"


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("csv").options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
