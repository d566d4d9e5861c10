"""Producer job: replay training CSV files in time order as JSON Lines batches."""

import logging
import math
import time
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    lpad,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from seriesflow.functions.columns import all_not_null
from seriesflow.functions.wire import encode_record
from seriesflow.operators.numbering import POS
from seriesflow.operators.traffic import WHOLE_NETWORK, count_series
from seriesflow.schemas import RECORD_COLUMNS, RECORD_SCHEMA
from seriesflow.sources.csv import open_csv
from seriesflow.sources.lines import filter_complete_records
from seriesflow.sources.sinks import build_json_batch_writer
from seriesflow.sources.versioned import Version, VersionedFolder, VersionedTable
from seriesflow.streaming.landing import land_lines
from seriesflow.streaming.runner import read_json_lines
from seriesflow.workspace import hadoop_path, write_success_marker

log = logging.getLogger(__name__)

# Default replay rate: 1000 records every five seconds.
DEFAULT_BATCH_SIZE = 1000
DEFAULT_SECONDS_PER_BATCH = 5

# Spark readers ignore directories whose names start with an underscore.
_STAGING_DIR = "_staged"

# Flush metrics after this many batches to bound memory usage.
_METRICS_PER_WRITE = 10_000


class DeliveryMismatchError(RuntimeError):
    """Raised when the received records do not match the sent records."""


class ControlTotals(NamedTuple):
    """A record count and an order-independent checksum that is sensitive to duplicates."""

    records: int
    checksum: int

    @staticmethod
    def aggregates() -> list[Column]:
        """Return aggregate expressions for the count and checksum of complete records."""
        is_complete = all_not_null(RECORD_COLUMNS)
        hashes = when(is_complete, xxhash64(*RECORD_COLUMNS).cast("decimal(28,0)"))
        checksum = pmod(zeroifnull(F.sum(hashes)), lit(2**63 - 1)).cast("bigint")
        return [count_if(is_complete).alias("records"), checksum.alias("checksum")]


@dataclass(frozen=True)
class ReplayResult:
    """Replay output: the sent records with their batch ID and ``line``, and the batch directory.

    ``metrics`` holds the progress recorded after each batch.
    """

    sent: DataFrame
    metrics: DataFrame
    folder: str
    batches: int
    tally: ControlTotals


def run_replay(
    spark: SparkSession,
    train_path: str,
    output: str,
    *,
    batch_size: int = DEFAULT_BATCH_SIZE,
    seconds_per_batch: float = DEFAULT_SECONDS_PER_BATCH,
    paced: bool = False,
    lenient: bool = False,
) -> ReplayResult:
    """Write complete records to ``<output>/batches`` as one JSON Lines file per batch.

    Executors write all batches in parallel to a staging directory. The driver then publishes them
    in order by renaming them, immediately or on schedule if ``paced``, so no executor sleeps.
    Per-batch progress is written to the ``<output>/metrics`` table, and rejected lines are kept in
    ``<output>/train``. The job is idempotent: replaying the same records does not resend them.
    """
    if batch_size < 1 or seconds_per_batch < 0:
        raise ValueError(
            "The batch size must be positive and the pause must not be negative."
        )
    lines = open_csv(spark, train_path, RECORD_SCHEMA, lenient)
    observation = Observation()
    loaded = lines.load(
        f"{output}/train",
        lambda df: df.observe(observation, *ControlTotals.aggregates()),
    )
    records = filter_complete_records(loaded)
    totals = ControlTotals(**observation.get)
    batch_id = expr(f"({POS} - 1) div {batch_size}").alias("batch_id")
    batched_records = (
        count_series(records, WHOLE_NETWORK, RECORD_COLUMNS)
        .rows()
        .select("*", batch_id)
    )

    num_batches = math.ceil(totals.records / batch_size)
    fingerprint = f"{totals.records}x{totals.checksum:x}x{batch_size}"
    folder = VersionedFolder(spark, f"{output}/batches")
    metrics = VersionedTable(spark, f"{output}/metrics")
    version = folder.current()
    if version is None or version.label != fingerprint:
        version = folder.next_version(fingerprint)
        start_time = time.monotonic()
        # Zero-pad batch IDs so that partition directories sort in batch order.
        padded_id = lpad(col("batch_id").cast("string"), len(str(num_batches)), "0")
        writer = build_json_batch_writer(
            batched_records.withColumn("batch_id", padded_id),
            ["batch_id"],
            POS,
            num_batches,
        )
        writer.save(f"{version.path}/{_STAGING_DIR}")
        elapsed_times = _publish_batches(
            spark, version, num_batches, start_time, seconds_per_batch * paced
        )
        elapsed_seconds = _write_metrics(
            metrics, elapsed_times, totals.records, batch_size
        )
        write_success_marker(spark, version.path)
        throughput = totals.records / elapsed_seconds if elapsed_seconds else 0
        log.info(
            "Sent %d records in %d batches to %s.",
            totals.records,
            num_batches,
            version.path,
        )
        log.info(
            "That took %.2f s, or %.0f records per second.", elapsed_seconds, throughput
        )

    due_seconds = (col("batch_id") * seconds_per_batch).alias("due_seconds")
    line = encode_record(records).alias("line")
    sent = batched_records.select(POS, "batch_id", due_seconds, *RECORD_COLUMNS, line)
    return ReplayResult(sent, metrics.read(), version.path, num_batches, totals)


def receive_replay(
    replay: ReplayResult,
    state_dir: str,
    files_per_batch: int | None = None,
    seconds_per_batch: float | None = None,
) -> DataFrame:
    """Ingest a replay as a stream, reconcile its control totals, and return the records.

    Each replay has its own landing table and streaming checkpoint under ``state_dir``.
    """
    lines = read_json_lines(replay.sent.sparkSession, replay.folder, files_per_batch)
    batch_id = col("batch_id") if replay.batches else lit(None)
    landed = land_lines(
        lines.withColumn("batch_id", batch_id.cast("bigint")),
        f"{state_dir}/{replay.folder.rsplit('/', 1)[-1]}",
        seconds_per_batch,
    )
    received = filter_complete_records(landed)
    totals = ControlTotals(*received.agg(*ControlTotals.aggregates()).first())
    if totals != replay.tally:
        raise DeliveryMismatchError(
            f"Sent {replay.tally.records} records but received {totals.records}, "
            f"with checksums {replay.tally.checksum:x} and {totals.checksum:x}."
        )
    return received


def summarize_batches(received: DataFrame) -> DataFrame:
    """Return each batch's record, distinct ID and junction counts, time range and vehicle total."""
    return received.groupBy("batch_id").agg(
        count("*").alias("records"),
        count_distinct("id").alias("ids"),
        count_distinct("junction").alias("junctions"),
        F.min("date_time").alias("first_time"),
        F.max("date_time").alias("last_time"),
        F.sum("vehicles").alias("vehicles"),
    )


def _publish_batches(
    spark: SparkSession,
    version: Version,
    num_batches: int,
    start_time: float,
    interval: float,
) -> Iterator[float]:
    """Publish the staged batches in order, yielding the elapsed seconds after each.

    The file stream source orders files by modification time, so each batch gets a strictly later
    timestamp than the previous one.
    """
    mtime_ms, next_publish_time = 0, start_time
    for batch_id in range(num_batches):
        time.sleep(max(next_publish_time - time.monotonic(), 0))
        next_publish_time = time.monotonic() + interval
        partition_dir = f"batch_id={batch_id:0{len(str(num_batches))}d}"
        file_system, staged_path = hadoop_path(
            spark, f"{version.path}/{_STAGING_DIR}/{partition_dir}"
        )
        mtime_ms = max(mtime_ms + 1, time.time_ns() // 10**6)
        for file_status in file_system.listStatus(staged_path):
            file_system.setTimes(file_status.getPath(), mtime_ms, -1)
        if not file_system.rename(
            staged_path, staged_path.getParent().getParent().suffix(f"/{partition_dir}")
        ):
            raise OSError(f"Could not release {partition_dir} in {version.path}")
        yield time.monotonic() - start_time


def _write_metrics(
    metrics: VersionedTable,
    elapsed_times: Iterator[float],
    total_records: int,
    batch_size: int,
) -> float:
    """Overwrite the metrics table with one row per batch and return the final elapsed time."""
    chunks = (
        batched(enumerate(elapsed_times), _METRICS_PER_WRITE) if total_records else [()]
    )
    for chunk_index, chunk in enumerate(chunks):
        timings = pa.array(
            chunk, pa.struct({"batch_id": pa.int64(), "seconds": pa.float64()})
        )
        timings_df = metrics.spark.createDataFrame(
            pa.Table.from_struct_array(timings)
        ).coalesce(1)
        progress = timings_df.selectExpr(
            "batch_id",
            f"least({total_records}L - batch_id * {batch_size}, {batch_size}) AS records",
            f"batch_id * {batch_size} + records AS sent",
            f"{total_records}L AS total",
            "100 * sent / total AS percent",
            "seconds AS elapsed_seconds",
            "sent / seconds AS records_per_second",
            "(total - sent) / records_per_second AS remaining_seconds",
        )
        (metrics.add if chunk_index else metrics.replace)(progress)
    return chunk[-1][1] if chunk else 0.0
