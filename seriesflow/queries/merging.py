"""Incremental updates to the stored count and forecast tables."""

from pyspark.sql import DataFrame, SparkSession

from seriesflow.operators.merge import find_new_records
from seriesflow.plans.forecast_table import upsert_forecast_runs
from seriesflow.plans.refresh import HistoryStore
from seriesflow.sources.tables import read_table
from seriesflow.workspace import resolve_output_folder


def merge_count_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new, late and corrected counts into the stored history by record id."""
    history = _open_history(spark, data_dir, output)
    history.merge(read_table(spark, data_dir, "count_updates"))
    return history.read_with_origins()


def refresh_lag_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply count updates to the stored lag table and return the added and removed rows."""
    history = _open_history(spark, data_dir, output)
    if history.lag_table().current() is None:
        history.refresh_lag_table()
    history.merge(read_table(spark, data_dir, "count_updates"))
    return history.refresh_lag_table()


def subtract_known_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new or changed records, dropping exact duplicates of rows in the history."""
    return find_new_records(
        read_table(spark, data_dir, "count_updates"),
        read_table(spark, data_dir, "traffic_counts"),
    )


def merge_latest_forecasts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert all forecast runs into a table of the latest forecast per junction and timestamp."""
    forecasts = read_table(spark, data_dir, "issued_forecasts")
    return upsert_forecast_runs(
        forecasts, resolve_output_folder(spark, output, "forecasts")
    )


def _open_history(
    spark: SparkSession, data_dir: str, output: str | None
) -> HistoryStore:
    counts = read_table(spark, data_dir, "traffic_counts")
    return HistoryStore(counts, resolve_output_folder(spark, output, "history"))
