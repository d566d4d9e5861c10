"""Queries that export previously issued forecasts and evaluate them against actuals."""

from pyspark.sql import DataFrame, SparkSession

from seriesflow.functions.numbers import is_finite
from seriesflow.operators.issued import (
    compute_error_quantiles,
    aggregate_errors_by_horizon,
    aggregate_errors_by_run,
    compute_forecast_errors,
    get_latest_run,
    union_actuals_and_forecasts,
    rank_junctions_by_error,
)
from seriesflow.operators.numbering import POS
from seriesflow.operators.pairing import join_by_position
from seriesflow.operators.series import order_series
from seriesflow.operators.traffic import BY_JUNCTION, filter_valid_counts
from seriesflow.schemas import REQUEST_SCHEMA
from seriesflow.sources.csv import CsvLines
from seriesflow.sources.lines import FILE_ORDER, filter_complete_records
from seriesflow.sources.sinks import write_submission
from seriesflow.sources.tables import read_table
from seriesflow.sources.versioned import overwrite_table
from seriesflow.workspace import resolve_output_folder


def actual_and_forecast_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each junction's actuals and latest forecast as a long-format table for charting."""
    actuals = filter_valid_counts(read_table(spark, data_dir, "traffic_counts"))
    latest_run = get_latest_run(read_table(spark, data_dir, "issued_forecasts"))
    chart_data = union_actuals_and_forecasts(
        actuals, latest_run.filter(is_finite("forecast")), BY_JUNCTION
    )
    return overwrite_table(chart_data, resolve_output_folder(spark, output, "chart"))


def submission_by_position(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join test records to their junction's latest forecasts by position and write a submission."""
    output_dir = resolve_output_folder(spark, output, "submission")
    lines = read_table(spark, data_dir, "test_lines")
    requests = filter_complete_records(
        CsvLines(lines, REQUEST_SCHEMA).load(f"{output_dir}/test")
    )
    forecasts = get_latest_run(read_table(spark, data_dir, "issued_forecasts"))
    joined = join_by_position(
        order_series(requests, BY_JUNCTION, FILE_ORDER, keep=["id"]),
        order_series(forecasts, BY_JUNCTION, ["date_time"], "forecast"),
    )
    predictions = overwrite_table(
        joined.selectExpr("junction", POS, "id", "forecast AS vehicles"),
        f"{output_dir}/predictions",
    )
    write_submission(predictions, output_dir, ["junction", POS])
    return predictions


def issued_forecast_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error per run and junction."""
    return aggregate_errors_by_run(_load_forecast_errors(spark, data_dir))


def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate errors by forecast horizon in hours, across all runs and junctions."""
    return aggregate_errors_by_horizon(_load_forecast_errors(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error bands per forecast horizon from approximate quantiles of all past errors."""
    return compute_error_quantiles(_load_forecast_errors(spark, data_dir))


def worst_forecast_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 junctions with the highest forecast error, to prioritize for retraining."""
    return rank_junctions_by_error(_load_forecast_errors(spark, data_dir), places=20)


def _load_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_forecast_errors(
        read_table(spark, data_dir, "issued_forecasts"),
        read_table(spark, data_dir, "traffic_counts"),
    )
