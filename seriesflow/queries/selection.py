"""Holdout validation and ARIMA order selection."""

from pyspark.sql import DataFrame, SparkSession

from seriesflow.functions.numbers import array_to_columns
from seriesflow.models.arima import (
    DEFAULT_ORDER,
    SEARCH_ORDERS,
    required_lags,
    filter_solved_models,
)
from seriesflow.models.mllib import save_model
from seriesflow.models.search import select_best_orders, mark_best, refit, score_orders
from seriesflow.models.validation import (
    backtest,
    held_out_errors,
    predict_held_out,
    predict_held_out_with_mllib,
)
from seriesflow.operators.numbering import POS
from seriesflow.queries.inputs import load_junction_series, load_network_series
from seriesflow.sources.versioned import overwrite_table
from seriesflow.workspace import resolve_output_folder


def validation_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative and one-step ARIMA(2,1,1) holdout predictions for each junction."""
    return predict_held_out(load_junction_series(spark, data_dir)).selectExpr(
        "junction", POS, "vehicles AS actual", "prediction", "one_step"
    )


def validation_predictions_network(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save an MLlib model for the network-wide series and return holdout predictions."""
    series = load_network_series(spark, data_dir, lags=DEFAULT_ORDER.depth)
    model, predictions = predict_held_out_with_mllib(series)
    if model:
        save_model(spark, model, resolve_output_folder(spark, output, "network-model"))
    return predictions.selectExpr(POS, "vehicles AS actual", "prediction", "one_step")


def validation_mae_by_junction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each junction's holdout MAE for ARIMA(2,1,1) and a naive last-value baseline."""
    return held_out_errors(load_junction_series(spark, data_dir))


def order_search_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout MAE of all 18 orders for each junction, including failed fits."""
    return score_orders(load_junction_series(spark, data_dir))


def order_search_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout MAE of all 18 orders on the network-wide series and flag the ``best``."""
    series = load_network_series(spark, data_dir, lags=required_lags(SEARCH_ORDERS))
    return mark_best(score_orders(series), series.keys).select(
        "p", "d", "q", "mae", "best"
    )


def best_order_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each junction's best order by one-step error, which ignores differencing drift."""
    series = load_junction_series(spark, data_dir)
    return select_best_orders(score_orders(series, one_step=True), series.keys)


def best_order_refit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit each junction's best order on its full history and save it as the current model."""
    series = load_junction_series(spark, data_dir)
    models = filter_solved_models(
        refit(series, select_best_orders(score_orders(series), series.keys))
    )
    coefficients = [*array_to_columns("ar", 3), *array_to_columns("ma", 2)]
    return overwrite_table(
        models.select("junction", "p", "d", "q", "mae", "intercept", *coefficients),
        resolve_output_folder(spark, output, "models"),
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest 24-step forecasts from three rolling origins against a naive last-value baseline."""
    return backtest(load_junction_series(spark, data_dir), folds=3)
