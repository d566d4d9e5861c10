"""End-to-end jobs: batch forecasting, replay, ingestion and refresh."""

from pyspark.sql import DataFrame, SparkSession

from seriesflow.functions.numbers import array_to_columns
from seriesflow.models.arima import DEFAULT_ORDER
from seriesflow.models.estimators import LEAST_SQUARES, LIKELIHOOD
from seriesflow.plans.batch import run_batch_forecast
from seriesflow.plans.feeds import run_feeds
from seriesflow.plans.ingest import run_ingest_forecast
from seriesflow.plans.refresh import run_refresh
from seriesflow.plans.replay import summarize_batches, receive_replay, run_replay
from seriesflow.plans.retrain import run_retraining
from seriesflow.sources.tables import read_table, table_path
from seriesflow.workspace import resolve_output_folder


def batch_forecast_submission(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Grid search 18 ARIMA orders on the training data as one series and forecast the test set.

    The k-th test record in file order gets the k-th forecast. Returns no rows if every fit fails.
    """
    return _run_network_submission(spark, data_dir, output, LEAST_SQUARES)


def likelihood_batch_submission(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Like :func:`batch_forecast_submission`, but refit the best order by maximum likelihood."""
    return _run_network_submission(spark, data_dir, output, LIKELIHOOD)


def batch_forecast_by_junction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select each junction's best ARIMA order and forecast its complete test records in time order.

    The forecast and order are null for a junction that has no model.
    """
    predictions = _run_batch_predictions(spark, data_dir, output, by_junction=True)
    return predictions.select(
        "file_id", "line_no", "id", "junction", "vehicles", "p", "d", "q"
    )


def ingest_train_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the feed, then validate ARIMA(2,1,1) and forecast 24 hours per closed session."""
    output_dir = resolve_output_folder(spark, output, "ingest")
    return run_ingest_forecast(
        spark, data_dir, f"{output_dir}/state", output_dir
    ).forecasts


def ingest_forecast_by_junction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the feed, combine the closed sessions, then validate and forecast per junction."""
    output_dir = resolve_output_folder(spark, output, "ingest")
    result = run_ingest_forecast(
        spark, data_dir, f"{output_dir}/state", output_dir, by_junction=True
    )
    return result.forecasts


def ingest_likelihood_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Like :func:`ingest_train_forecast`, but publish forecasts from a maximum-likelihood fit."""
    output_dir = resolve_output_folder(spark, output, "ingest")
    result = run_ingest_forecast(
        spark, data_dir, f"{output_dir}/state", output_dir, estimator=LIKELIHOOD
    )
    return result.forecasts


def ingest_model_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the feed and report each session's status, summary statistics and model, if any."""
    output_dir = resolve_output_folder(spark, output, "ingest")
    sessions = run_ingest_forecast(
        spark, data_dir, f"{output_dir}/state", output_dir
    ).sessions
    return sessions.select(
        *("session_id", "status", "records", "junctions", "first_time", "last_time"),
        *("min_vehicles", "mean_vehicles", "max_vehicles", "intercept"),
        *array_to_columns("ar", DEFAULT_ORDER.p),
        *array_to_columns("ma", DEFAULT_ORDER.q),
        "mae",
    )


def replay_csv_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay training records in time order as JSON Lines, scheduled at 1000 per five seconds."""
    output_dir = resolve_output_folder(spark, output, "replay")
    return run_replay(spark, table_path(data_dir, "train_lines"), output_dir).sent


def replay_throughput(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the training records without throttling and return per-batch progress metrics."""
    output_dir = resolve_output_folder(spark, output, "replay")
    return run_replay(spark, table_path(data_dir, "train_lines"), output_dir).metrics


def replay_feeds_to_forecasts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay each training file as a separate feed and forecast every received feed."""
    output_dir = resolve_output_folder(spark, output, "feeds")
    train_path = table_path(data_dir, "train_lines")
    return run_feeds(
        spark, train_path, f"{output_dir}/feed", f"{output_dir}/state", output_dir
    )


def replay_ingest_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the training records, ingest them as a stream, and summarize each batch."""
    output_dir = resolve_output_folder(spark, output, "replay")
    replay = run_replay(spark, table_path(data_dir, "train_lines"), output_dir)
    return summarize_batches(receive_replay(replay, f"{output_dir}/state"))


def refresh_forecasts_after_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge a batch of updates into the stored history and refresh the 24-hour forecasts."""
    return run_refresh(
        read_table(spark, data_dir, "traffic_counts"),
        read_table(spark, data_dir, "count_updates"),
        resolve_output_folder(spark, output, "history"),
    )


def retrain_and_promote_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain each junction's model and promote it if it outperforms the stored model."""
    return run_retraining(
        read_table(spark, data_dir, "traffic_counts"),
        read_table(spark, data_dir, "stored_models"),
        resolve_output_folder(spark, output, "retraining"),
    )


def _run_network_submission(
    spark: SparkSession, data_dir: str, output: str | None, estimator: str
) -> DataFrame:
    predictions = _run_batch_predictions(spark, data_dir, output, estimator=estimator)
    return predictions.select(
        "file_id", "line_no", "id", "vehicles", "p", "d", "q", "mae"
    )


def _run_batch_predictions(
    spark: SparkSession, data_dir: str, output: str | None, **options
) -> DataFrame:
    train_path = table_path(data_dir, "train_lines")
    test_path = table_path(data_dir, "test_lines")
    output_dir = resolve_output_folder(spark, output, "batch")
    return run_batch_forecast(
        spark, train_path, test_path, output_dir, **options
    ).predictions
