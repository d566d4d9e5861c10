"""Batch job that reads training and test CSV files and forecasts every test row."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from seriesflow.models.arima import SEARCH_ORDERS, Order, required_lags
from seriesflow.models.estimators import (
    LEAST_SQUARES,
    validate_estimator,
    fit_selected_orders,
)
from seriesflow.models.forecast import forecast_requests
from seriesflow.models.likelihood import warn_if_unconverged
from seriesflow.models.search import mark_best, score_orders
from seriesflow.operators.issued import union_actuals_and_forecasts
from seriesflow.operators.series import Series, order_series
from seriesflow.operators.traffic import BY_JUNCTION, WHOLE_NETWORK, count_series
from seriesflow.schemas import RECORD_SCHEMA, REQUEST_COLUMNS, REQUEST_SCHEMA
from seriesflow.sources.csv import open_csv
from seriesflow.sources.lines import FILE_ORDER, filter_records, filter_complete_records
from seriesflow.sources.sinks import write_submission
from seriesflow.sources.versioned import overwrite_table
from seriesflow.workspace import scratch_scope

log = logging.getLogger(__name__)

_REQUEST_ROW_COLUMNS = FILE_ORDER + REQUEST_COLUMNS
_BEST_ORDER_COLUMNS = ("p", "d", "q", "mae")


@dataclass(frozen=True)
class BatchResult:
    """Outputs of a batch run.

    ``predictions`` has one row per request, with a null ``vehicles``, order and ``mae`` where its
    junction has no model. In single-series mode it is empty if there is no model. ``submission`` is
    the directory of the ``ID,Vehicles`` files, which contain exactly those rows.
    """

    predictions: DataFrame
    models: DataFrame
    submission: str
    has_model: bool


def run_batch_forecast(
    spark: SparkSession,
    train: str,
    test: str,
    output: str,
    *,
    by_junction: bool = False,
    estimator: str = LEAST_SQUARES,
    orders: Sequence[Order] = SEARCH_ORDERS,
    lenient: bool = False,
) -> BatchResult:
    """Choose an ARIMA order by validation error, refit it, and forecast the test rows.

    By default all training records form one series, and the k-th test record in file order gets
    its k-th forecast. With ``by_junction`` each junction has its own order and model, and its
    complete test records are forecast in time order. ``estimator`` is used for the final fit. See
    :class:`CsvLines` for ``lenient``.

    Under ``output``, each run overwrites the tables ``train`` and ``test`` (including quarantined
    lines), ``scores``, ``models``, ``predictions`` and ``chart``, and the CSV ``submission``.
    """
    validate_estimator(estimator)
    with scratch_scope(spark):
        train_lines = open_csv(spark, train, RECORD_SCHEMA, lenient)
        test_lines = open_csv(spark, test, REQUEST_SCHEMA, lenient)
        history = filter_complete_records(train_lines.load(f"{output}/train"))
        requests = test_lines.load(f"{output}/test")

        num_lags = required_lags(orders)
        series = count_series(
            history, BY_JUNCTION if by_junction else WHOLE_NETWORK, lags=num_lags
        )
        scores = overwrite_table(
            mark_best(score_orders(series, orders), series.keys), f"{output}/scores"
        )
        best_orders = scores.filter("best").select(*series.keys, *_BEST_ORDER_COLUMNS)
        models = overwrite_table(
            fit_selected_orders(series, best_orders, orders, estimator),
            f"{output}/models",
        )
        forecasts = forecast_requests(
            _build_request_series(requests, by_junction),
            models,
            num_lags,
            _BEST_ORDER_COLUMNS,
        )
        all_predictions = overwrite_table(
            forecasts.select(*_REQUEST_ROW_COLUMNS, "forecast", *_BEST_ORDER_COLUMNS),
            f"{output}/predictions",
        )

    has_model = not models.isEmpty()
    if not has_model:
        log.error(
            "No order could be fitted to %s; %s/scores has the reasons.", train, output
        )
    warn_if_unconverged(models)
    non_null_predictions = all_predictions.filter(isnotnull("forecast"))
    timestamped_predictions = non_null_predictions.filter(isnotnull("date_time"))
    overwrite_table(
        union_actuals_and_forecasts(history, timestamped_predictions, ["junction"]),
        f"{output}/chart",
    )
    predictions = (
        all_predictions if by_junction else non_null_predictions
    ).withColumnRenamed("forecast", "vehicles")
    submission_path = write_submission(predictions, output, FILE_ORDER)
    return BatchResult(predictions, models, submission_path, has_model)


def _build_request_series(requests: DataFrame, by_junction: bool) -> Series:
    if by_junction:
        order_by = ["date_time", *FILE_ORDER]
        return order_series(
            filter_complete_records(requests),
            BY_JUNCTION,
            order_by,
            keep=_REQUEST_ROW_COLUMNS,
        )
    return order_series(
        filter_records(requests), WHOLE_NETWORK, FILE_ORDER, keep=_REQUEST_ROW_COLUMNS
    )
