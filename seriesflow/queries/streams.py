"""Streaming queries that incrementally update tables from the JSON feed.

Each query processes all available input and then stops. Its checkpoint and tables are stored in
``output``, so a later call with the same folder processes only new data.
"""

from pyspark.sql import DataFrame, SparkSession

from seriesflow.schemas import RECORD_COLUMNS
from seriesflow.sources.lines import filter_records
from seriesflow.sources.tables import read_table, table_path
from seriesflow.streaming.aggregates import (
    first_versions,
    hourly_totals,
    track_forecast_errors,
    summarize_sessions,
)
from seriesflow.streaming.features import maintain_lag_features, maintain_models
from seriesflow.streaming.landing import land_lines
from seriesflow.streaming.runner import read_feed
from seriesflow.streaming.sessions import (
    count_out_of_order_records,
    track_ingest_progress,
)
from seriesflow.workspace import resolve_output_folder


def stream_land_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each feed record into a typed table exactly once and quarantine the other lines."""
    landed = land_lines(
        _read_feed_stream(spark, data_dir),
        resolve_output_folder(spark, output, "landing"),
    )
    return filter_records(landed).select(
        "session_id", "line_no", "received_at", *RECORD_COLUMNS
    )


def stream_running_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each session's record count, time range, junction count and vehicle statistics."""
    return summarize_sessions(
        _read_feed_stream(spark, data_dir),
        resolve_output_folder(spark, output, "summaries"),
    )


def stream_ingest_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each session's elapsed time and records per second every 100 records."""
    sessions = read_table(spark, data_dir, "feed_sessions")
    output_dir = resolve_output_folder(spark, output, "progress")
    return track_ingest_progress(
        _read_feed_stream(spark, data_dir), sessions, output_dir
    )


def stream_out_of_order(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each session's out-of-order record count and maximum delay."""
    return count_out_of_order_records(
        _read_feed_stream(spark, data_dir),
        resolve_output_folder(spark, output, "disorder"),
    )


def stream_drop_resends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate records by id, keeping the first version no matter how late duplicates arrive."""
    return first_versions(
        _read_feed_stream(spark, data_dir),
        resolve_output_folder(spark, output, "first-versions"),
    )


def stream_hourly_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sum vehicles per junction and hour, including late records and counting duplicates once."""
    return hourly_totals(
        _read_feed_stream(spark, data_dir),
        resolve_output_folder(spark, output, "hourly-totals"),
    )


def stream_lag_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain ten lags per record within each junction, updating them when late records arrive."""
    return maintain_lag_features(
        _read_feed_stream(spark, data_dir),
        resolve_output_folder(spark, output, "live-lags"),
    )


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each junction's error by joining incoming counts to their hour's latest forecast."""
    forecasts = read_table(spark, data_dir, "issued_forecasts")
    output_dir = resolve_output_folder(spark, output, "live-errors")
    return track_forecast_errors(
        _read_feed_stream(spark, data_dir), forecasts, output_dir
    )


def stream_model_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each junction's ARIMA(2,1,0) model and one-step forecast on every micro-batch."""
    return maintain_models(
        _read_feed_stream(spark, data_dir),
        resolve_output_folder(spark, output, "live-models"),
    )


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "feed_lines"))
