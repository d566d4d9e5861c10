"""Inference and diagnostics for stored ARIMA models."""

from pyspark.sql import DataFrame, SparkSession

from seriesflow.models.stored import (
    check_stability,
    get_latest_valid_models,
    forecast_margins,
    forecast_with_models,
    predict_history,
)
from seriesflow.operators.numbering import LENGTH
from seriesflow.queries.inputs import load_junction_series
from seriesflow.sources.sinks import publish_forecasts
from seriesflow.sources.tables import read_table
from seriesflow.workspace import resolve_output_folder


def score_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every count one step ahead using its junction's latest valid model."""
    models = get_latest_valid_models(read_table(spark, data_dir, "stored_models"))
    return predict_history(load_junction_series(spark, data_dir), models).drop(LENGTH)


def forecast_stored_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each junction's next 24 hours without retraining and publish the results as CSV."""
    models = get_latest_valid_models(read_table(spark, data_dir, "stored_models"))
    forecasts = forecast_with_models(load_junction_series(spark, data_dir), models)
    return publish_forecasts(
        forecasts, resolve_output_folder(spark, output, "forecast"), ["junction"]
    )


def forecast_interval_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's 95% prediction interval margin for each of the next 24 steps."""
    return forecast_margins(read_table(spark, data_dir, "stored_models"))


def model_stability_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model's stationarity and invertibility, which least squares does not guarantee."""
    return check_stability(read_table(spark, data_dir, "stored_models"))
