"""Holdout validation and backtesting for ARIMA models."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, least, when

from seriesflow.models.arima import (
    DEFAULT_ORDER,
    Order,
    design_matrix,
    feature_names,
    fit_arima,
    required_lags,
    prediction_term,
    filter_solved_models,
)
from seriesflow.models.forecast import DEFAULT_HORIZON, forecast_steps
from seriesflow.models.mllib import apply_model, train_regression
from seriesflow.operators.features import HoldoutSplit
from seriesflow.operators.numbering import LENGTH, POS
from seriesflow.operators.series import Series
from seriesflow.workspace import materialize

DEFAULT_HOLDOUT = HoldoutSplit()


def fit_training(
    series: Series, orders: Sequence[Order], holdout: HoldoutSplit
) -> DataFrame:
    """Run :func:`fit_arima` on the training set of each series."""
    train_start = holdout.first_train_pos
    train_end = holdout.last_train_pos
    return fit_arima(series, orders, first_pos=train_start, last_pos=train_end)


def predict_held_out(
    series: Series,
    order: Order = DEFAULT_ORDER,
    holdout: HoldoutSplit = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Fit on each series' training set and predict its validation rows from their observed lags.

    ``one_step`` is the one-step-ahead prediction from the observed history. ``prediction`` instead
    integrates the predicted differences from the end of training, so its errors accumulate. Series
    without a unique fit are omitted.
    """
    models_df = filter_solved_models(fit_training(series, [order], holdout))
    validation_df = series.rows_after(holdout.last_train_pos, required_lags([order]))
    joined_df = series.attach(
        validation_df, models_df.select(*series.keys, "constant", "weights")
    )
    error = expr(f"{prediction_term(series, order.depth)} - {series.lagged(0)}")
    return _with_levels(series, joined_df, error, order.d).drop("constant", "weights")


def predict_held_out_with_mllib(
    series: Series,
    order: Order = DEFAULT_ORDER,
    holdout: HoldoutSplit = DEFAULT_HOLDOUT,
) -> tuple[PipelineModel | None, DataFrame]:
    """Predict as in :func:`predict_held_out`, with a pooled MLlib regression as the second stage.

    Returns the model and its predictions. Only series whose own fit is unique are included. If
    there are none, the model is None and the predictions are empty.
    """
    train_start = holdout.first_train_pos
    train_end = holdout.last_train_pos
    solved_keys_df = materialize(
        filter_solved_models(fit_training(series, [order], holdout)).select(
            *series.keys
        )
    )
    design_df = series.attach(
        design_matrix(series, order, train_start, train_end), solved_keys_df
    )
    train_df = design_df.filter(col(POS).between(train_start + order.depth, train_end))
    model = train_regression(train_df.select(*feature_names(order), "target"))
    predictions_df = apply_model(model, design_df.filter(col(POS) > train_end))
    return model, _with_levels(
        series, predictions_df, expr("prediction - target"), order.d
    )


def held_out_errors(
    series: Series,
    order: Order = DEFAULT_ORDER,
    holdout: HoldoutSplit = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Compute per-series MAE for ``prediction``, ``one_step`` and a naive last-value baseline."""
    actual = f"CAST({series.lagged(0)} AS double)"
    return (
        predict_held_out(series, order, holdout)
        .groupBy(*series.keys)
        .agg(
            expr("count(1) AS validation_rows"),
            expr(f"avg(abs(prediction - {actual})) AS mae"),
            expr(f"avg(abs(one_step - {actual})) AS one_step_mae"),
            expr(f"avg(abs(lag_1 - {actual})) AS naive_mae"),
        )
    )


def validate(
    series: Series,
    order: Order = DEFAULT_ORDER,
    holdout: HoldoutSplit = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Return ``(keys, status, intercept, ar, ma, mae)`` per series, including failed fits."""
    fit_cols = [*series.keys, "status", "intercept", "ar", "ma"]
    models_df = fit_training(series, [order], holdout).select(
        *fit_cols, "constant", "weights"
    )
    # Always include the last row so that series without validation rows are still reported.
    train_end = holdout.last_train_pos
    df = series.rows_after(least(train_end, col(LENGTH) - 1), required_lags([order]))
    error = expr(f"{prediction_term(series, order.depth)} - {series.lagged(0)}")
    df = series.attach(df, models_df).withColumn(
        "_miss", when(col(POS) > train_end, error)
    )
    errors_df = accumulate_errors(series, df, {"_miss": order.d})
    return errors_df.groupBy(*fit_cols).agg(avg(F.abs("_miss")).alias("mae"))


def backtest(
    series: Series,
    folds: int,
    order: Order = DEFAULT_ORDER,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Run a rolling-origin backtest: fold k trains on all but the last k horizons of each series.

    Returns ``(keys, fold, train_rows, mae, naive_mae)``, where the naive forecast repeats the last
    training value. All folds are fitted in the same pass.
    """
    keys = list(series.keys)
    origins = ", ".join(f"{LENGTH} - {fold * horizon}" for fold in range(1, folds + 1))
    models_df = fit_arima(
        series, [order], drift=False, last_pos=expr(f"explode(array({origins}))")
    )
    forecasts_df = forecast_steps(
        filter_solved_models(models_df), required_lags([order]), horizon
    ).select(
        *keys,
        expr(f"last_pos + step AS {POS}"),
        expr(f"CAST(({LENGTH} - last_pos) div {horizon} AS int) AS fold"),
        expr("last_pos AS train_rows"),
        expr("recent[0] AS naive"),
        "forecast",
    )
    actuals_df = series.rows_after(
        col(LENGTH) - folds * horizon, required_lags([order])
    )
    return (
        forecasts_df.join(actuals_df.select(*keys, POS, series.value), [*keys, POS])
        .groupBy(*keys, "fold", "train_rows")
        .agg(
            expr(f"avg(abs(forecast - {series.lagged(0)})) AS mae"),
            expr(f"avg(abs(naive - {series.lagged(0)})) AS naive_mae"),
        )
    )


def accumulate_errors(
    series: Series, df: DataFrame, diff_orders: dict[str, int]
) -> DataFrame:
    """Convert one-step errors to level errors with one cumulative sum per order of differencing.

    Actual differences sum to the actual level, so the level error is exactly the cumulative error
    of the predicted differences. No initial values are needed.
    """
    for stage in range(max(diff_orders.values())):
        df = series.running(
            df, {name: name for name, d in diff_orders.items() if d > stage}
        )
    return df


def _with_levels(series: Series, df: DataFrame, error: Column, d: int) -> DataFrame:
    """Add ``one_step`` and ``prediction`` from the ``error`` of each predicted difference."""
    actual = col(series.value)
    df = df.withColumn("_miss", error).withColumn("one_step", actual + col("_miss"))
    df = accumulate_errors(series, df, {"_miss": d})
    return df.withColumn("prediction", actual + col("_miss")).drop("_miss")
