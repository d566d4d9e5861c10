"""Helpers for reading the feed as a stream and running queries over all available input."""

import json
import logging
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from seriesflow.operators.skew import NumericConf
from seriesflow.schemas import TABLE_SCHEMAS
from seriesflow.session import temporary_defaults
from seriesflow.sources.tables import MissingInputError
from seriesflow.sources.versioned import StreamTable
from seriesflow.workspace import (
    exists,
    is_local,
    is_local_filesystem,
    scratch_scope,
    write_small_file,
)

log = logging.getLogger(__name__)

# Process a backlog in batches of about this size to limit the work lost on an interruption.
MAX_BATCH_BYTES = NumericConf("spark.seriesflow.maxBatchBytes", 16 << 30)

# Spark retains progress for only the last 100 batches, far more than can run in this poll interval.
_PROGRESS_SECONDS = 2

# State grows with the number of keys, so keep it on disk in RocksDB unless the session overrides it.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Defaults for checkpoints on a local filesystem, where the default checkpoint file manager spawns
# several subprocesses per file rename and Hadoop already writes its own checksums.
_MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``(session_id, line_no, received_at, line)`` from a Parquet file or directory."""
    reader = spark.readStream.format("parquet").schema(TABLE_SCHEMAS["feed_lines"])
    # The file source needs a directory or a glob; a ``{name}`` glob also matches a single file.
    glob_pattern = re.sub(r"[^/]+$", lambda match: f"{{{match[0]}}}", path.rstrip("/"))
    return _configure_file_source(spark, reader, path, files_per_batch).load(
        glob_pattern
    )


def read_json_lines(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    with_paths: bool = False,
) -> DataFrame:
    """Stream a directory of text files as ``line``, plus any ``name=value`` partition columns.

    With ``with_paths``, read all subdirectories recursively instead and add the source ``path``.
    """
    reader = _configure_file_source(
        spark, spark.readStream.format("text"), path, files_per_batch
    )
    text_df = reader.options(lineSep="\n", recursiveFileLookup=with_paths).load(path)
    if with_paths:
        text_df = text_df.withColumn("path", col("_metadata.file_path"))
    return text_df.withColumnRenamed("value", "line")


def run_until_caught_up(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    seconds_per_batch: float | None = None,
) -> None:
    """Run a streaming query over all available input, checkpointing in ``folder``.

    Batches run back to back, or on a ``seconds_per_batch`` trigger interval. Failures propagate so
    that downstream steps never run on partial input. Each batch's size and throughput are logged
    and stored for :func:`read_progress`.
    """
    has_interval = seconds_per_batch is not None
    trigger = (
        {"processingTime": f"{seconds_per_batch} seconds"}
        if has_interval
        else {"availableNow": True}
    )
    defaults = _get_stream_defaults(spark, folder)
    with temporary_defaults(spark, defaults), ThreadPoolExecutor(1) as pool:
        query = (
            writer.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
        last_batch_id = -1
        try:
            future = pool.submit(
                query.processAllAvailable if has_interval else query.awaitTermination
            )
            while wait([future], _PROGRESS_SECONDS).not_done:
                last_batch_id = _record_progress(spark, query, folder, last_batch_id)
            future.result()
        finally:
            query.stop()
            _record_progress(spark, query, folder, last_batch_id)


def read_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Read the per-batch metrics that :func:`run_until_caught_up` stored in ``folder``."""
    schema = "batch_id bigint, lines bigint, seconds double, lines_per_second double"
    if not exists(spark, f"{folder}/progress"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(f"{folder}/progress")


def for_each_batch(
    stream_df: DataFrame, folder: str, batch_handler: Callable[[DataFrame, str], object]
) -> None:
    """Process all available input, calling ``batch_handler(batch_df, label)`` per micro-batch.

    A batch replayed after a restart has the same label, which makes :meth:`StreamTable.add`
    idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_handler(batch_df, f"batch{batch_id}")

    run_until_caught_up(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        folder,
    )


def upsert_aggregate(
    agg_df: DataFrame, folder: str, name: str, key: list[str]
) -> DataFrame:
    """Keep the table ``name`` in sync with a streaming aggregation by upserting changed rows."""
    table = StreamTable(agg_df.sparkSession, f"{folder}/{name}", agg_df.schema, key)
    for_each_batch(agg_df, folder, partial(add_changes, table))
    return table.read()


def add_changes(table: StreamTable, changes: DataFrame, label: str) -> None:
    """Idempotently write the changed rows from one batch of a stateful stream."""
    if table.find(label):
        # Already written, but Spark commits a batch's state only when its rows are consumed.
        changes.write.format("noop").mode("append").save()
    else:
        table.add(changes, label)


def _configure_file_source(
    spark: SparkSession,
    reader: DataStreamReader,
    path: str,
    files_per_batch: int | None,
) -> DataStreamReader:
    if not exists(spark, path):
        raise MissingInputError(f"Input not found: {path}")
    # By default, Spark silently skips files over a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES.value(spark))


def _record_progress(
    spark: SparkSession, query: StreamingQuery, folder: str, after: int
) -> int:
    """Log and store metrics for batch IDs above ``after``, and return the last ID recorded."""
    batch_metrics = [
        {
            "batch_id": progress.batchId,
            "lines": progress.numInputRows,
            "seconds": progress.batchDuration / 1000,
            "lines_per_second": progress.processedRowsPerSecond,
        }
        for progress in query.recentProgress
        if progress.batchId > after and progress.numInputRows
    ]
    if not batch_metrics:
        return after
    for metrics in batch_metrics:
        log.info("Batch %d: %d lines in %.1f s (%.0f per second).", *metrics.values())
    path = f"{folder}/progress/{batch_metrics[0]['batch_id']}-{query.runId}.json"
    write_small_file(spark, path, "\n".join(map(json.dumps, batch_metrics)))
    return batch_metrics[-1]["batch_id"]


def _get_stream_defaults(spark: SparkSession, folder: str) -> dict[str, str]:
    defaults = _STATE_DEFAULTS | (
        _MOUNTED_DISK_DEFAULTS if is_local_filesystem(spark, folder) else {}
    )
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 is too many for local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults
