"""Streaming aggregations that do not depend on record order.

No watermark is set, so late records are never dropped. Each function processes all available feed
lines, stores its state and tables in ``output_dir``, and returns the current result.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, struct

from seriesflow.functions.clock import hour_number, hour_start
from seriesflow.operators.issued import get_latest_per_hour
from seriesflow.operators.summaries import (
    merge_partial_summaries,
    compute_partial_summary,
)
from seriesflow.schemas import RECORD_COLUMNS
from seriesflow.sources.feed import parse_feed_lines
from seriesflow.sources.lines import filter_records, filter_complete_records
from seriesflow.sources.versioned import StreamTable
from seriesflow.streaming.runner import add_changes, for_each_batch, upsert_aggregate
from seriesflow.workspace import cached


def summarize_sessions(lines: DataFrame, output_dir: str) -> DataFrame:
    """Compute each session's record count, time range, junction count and vehicle count range."""
    partial_summary = compute_partial_summary(
        filter_records(parse_feed_lines(lines)), ["session_id"]
    )
    junction_totals = upsert_aggregate(
        partial_summary, output_dir, "junction_totals", ["session_id", "junction"]
    )
    return merge_partial_summaries(junction_totals, ["session_id"])


def first_versions(lines: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate complete records by id, keeping the first received and counting ``copies``."""
    arrival_order = struct(
        "received_at", "session_id", "line_no", "date_time", "junction", "vehicles"
    )
    first_records = (
        filter_complete_records(parse_feed_lines(lines))
        .groupBy("id")
        .agg(F.min(arrival_order).alias("first"), count("*").alias("copies"))
        .select("id", "first.*", "copies")
        .select(*RECORD_COLUMNS, "session_id", "copies")
    )
    return upsert_aggregate(first_records, output_dir, "records", ["id"])


def hourly_totals(lines: DataFrame, output_dir: str) -> DataFrame:
    """Sum readings and vehicles per junction and hour, ignoring exact duplicates.

    Duplicates are removed with an aggregation, which unlike streaming deduplication combines them
    before the shuffle. A record is new if it has appeared in only one batch, and each batch appends
    the sums of its new records to the table.
    """
    key = ["junction", "hour_start"]
    totals_table = StreamTable(
        lines.sparkSession,
        f"{output_dir}/totals",
        "junction bigint, hour_start timestamp_ntz, readings bigint, vehicles bigint",
        combine=partial(_sum_by_key, key),
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        hour_col = hour_start(col("date_time")).alias("hour_start")
        new_records = batch_df.filter("first_seen = last_seen").withColumn(
            "readings", lit(1)
        )
        sums = _sum_by_key(
            key, new_records.select("junction", hour_col, "readings", "vehicles")
        )
        add_changes(totals_table, sums, label)

    # In a stream, current_timestamp() is the batch timestamp, which is stable across replays.
    records = filter_complete_records(parse_feed_lines(lines)).withColumn(
        "seen", current_timestamp()
    )
    seen_aggs = F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen")
    for_each_batch(
        records.groupBy(*RECORD_COLUMNS).agg(*seen_aggs), output_dir, process_batch
    )
    return totals_table.read()


def track_forecast_errors(
    lines: DataFrame, issued_forecasts: DataFrame, output_dir: str
) -> DataFrame:
    """Compute bias and MAE per junction against the latest forecast for each record's hour.

    Each batch appends its own partial sums. Records with equal vehicle counts are aggregated before
    the join with forecasts, so a busy junction and hour does not become a hot join key.
    """
    forecasts = get_latest_per_hour(issued_forecasts)
    sums = StreamTable(
        lines.sparkSession,
        f"{output_dir}/error_sums",
        "junction bigint, records bigint, matched bigint, error double, miss double",
        combine=partial(_sum_by_key, ["junction"]),
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        hour_col = hour_number(col("date_time")).alias("hour")
        errors = (
            batch_df.groupBy("junction", hour_col, "vehicles")
            .agg(count("*").alias("records"))
            .join(forecasts, ["junction", "hour"], "left")
            .selectExpr(
                "junction",
                "records",
                "IF(forecast IS NULL, 0, records) AS matched",
                "records * (forecast - vehicles) AS error",
                "records * abs(forecast - vehicles) AS miss",
            )
        )
        sums.add(_sum_by_key(["junction"], errors), label)

    records = filter_complete_records(parse_feed_lines(lines)).select(
        "junction", "date_time", "vehicles"
    )
    with cached(forecasts):
        for_each_batch(records, output_dir, process_batch)
    return sums.read().selectExpr(
        "junction",
        "records",
        "matched",
        "try_divide(error, matched) AS bias",
        "try_divide(miss, matched) AS mae",
    )


def _sum_by_key(key: list[str], sums: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in sums.columns if name not in key]
    return sums.groupBy(*key).agg(*sum_exprs)
