"""Generate time series forecasts from fitted models.

Every model in the library reduces to the same linear recurrence, stored in four columns:

    next value = ``constant`` + ``pending[step]`` + ``weights`` . previous values

``recent`` holds the latest values, newest first. The optional ``pending`` holds the contribution
of past innovations to the first few steps. The recurrence is evaluated in Spark SQL.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    expr,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
)

from seriesflow.functions.clock import add_hours
from seriesflow.models.arima import (
    DEFAULT_ORDER,
    Order,
    fit_arima,
    required_lags,
    filter_solved_models,
)
from seriesflow.models.arrays import from_matrix, to_matrix, to_vector
from seriesflow.operators.ranges import explode_range
from seriesflow.operators.series import Series

DEFAULT_HORIZON = 24

# Long horizons are split into independent runs of this many steps.
_RUN_STEPS = 64


def recursion_path(
    depth: int, steps: str, initial_state: str = "recent", extra_term: str = "0D"
) -> Column:
    """Return an array column of the next ``steps`` values of the recurrence.

    ``extra_term`` is a SQL expression added to each value. It may reference ``step``.
    """
    lag_terms = [
        f"coalesce(get(weights, {i}) * get(path, {i}), 0D)" for i in range(depth)
    ]
    next_value = " + ".join(["constant", extra_term, *lag_terms])
    return expr(
        f"aggregate(sequence(1, {steps}), CAST({initial_state} AS array<double>), "
        f"(path, step) -> concat(array({next_value}), path), "
        f"path -> reverse(slice(path, 1, {steps})))"
    )


def forecast_steps(
    models: DataFrame, depth: int, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Expand each model to one row per ``step`` from 1 to ``horizon``, with its ``forecast``.

    ``depth`` is the maximum length of the ``weights`` arrays.
    """
    if horizon < 1:
        raise ValueError(f"The horizon must be at least 1, not {horizon}.")
    if horizon <= _RUN_STEPS:
        runs = models.selectExpr(
            "*", "0 AS _skipped", f"{horizon} AS _steps", "recent AS _start"
        )
    else:
        runs = explode_range(models, "_skipped", lit(0), lit(horizon - 1), _RUN_STEPS)
        steps = expr(f"CAST(least({horizon} - _skipped, {_RUN_STEPS}) AS int)")
        runs = _with_start_state(runs.withColumn("_steps", steps), depth)
    return (
        runs.select("*", posexplode(_run_path(runs, depth)).alias("_index", "forecast"))
        .withColumn("step", expr("CAST(_skipped + _index + 1 AS int)"))
        .select(*models.columns, "step", "forecast")
    )


def hourly_forecast(
    models: DataFrame, depth: int, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Run :func:`forecast_steps` and add ``date_time`` as ``last_time`` plus ``step`` hours."""
    forecast_time = add_hours(col("last_time"), col("step"))
    return forecast_steps(models, depth, horizon).withColumn("date_time", forecast_time)


def forecast_series(
    series: Series, order: Order = DEFAULT_ORDER, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Fit an ARIMA model to each full series and return ``(keys, last_time, step, forecast)``.

    Differenced models are fitted without an intercept, which would introduce drift. Series without
    a unique solution are omitted.
    """
    models = filter_solved_models(fit_arima(series, [order], drift=False))
    forecasts = forecast_steps(models, required_lags([order]), horizon)
    return forecasts.select(*series.keys, "last_time", "step", "forecast")


def forecast_hours(
    series: Series, order: Order = DEFAULT_ORDER, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Run :func:`forecast_series` on hourly data; return ``(keys, step, date_time, forecast)``."""
    forecast_time = add_hours(col("last_time"), col("step")).alias("date_time")
    return forecast_series(series, order, horizon).select(
        *series.keys, "step", forecast_time, "forecast"
    )


def forecast_requests(
    requests: Series,
    models: DataFrame,
    depth: int,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the model's k-th ``forecast`` and ``passthrough_cols`` to each series' k-th request.

    The added columns are null for series without a model. The horizon grows with the number of
    requests, so it is split into runs that each compute their initial state directly. No single
    task has to iterate over the full horizon.
    """
    request_cols = [name for name in requests.columns if name not in requests.keys]
    packed = requests.pack(requests.rows(), request_cols, chunk_rows=_RUN_STEPS)
    runs = requests.attach(packed, models, "left").selectExpr(
        "*", "first_pos - 1 AS _skipped", "CAST(size AS int) AS _steps"
    )
    forecasts = _with_start_state(runs, depth).withColumn(
        "forecast", _run_path(runs, depth)
    )
    return forecasts.select(
        *requests.keys, inline(arrays_zip(*request_cols, "forecast")), *passthrough_cols
    )


def collect_steps(
    forecasts: DataFrame, keys: Sequence[str], revised: DataFrame | None = None
) -> DataFrame:
    """Collect each series' ``steps`` into one row so that an upsert replaces the entire forecast.

    Series whose keys are in ``revised`` get a row even if they have no steps, which clears their
    stale forecasts.
    """
    step_struct = struct(*(name for name in forecasts.columns if name not in keys))
    collected = forecasts.groupBy(*keys).agg(
        sort_array(collect_list(step_struct)).alias("steps")
    )
    return collected if revised is None else revised.join(collected, list(keys), "left")


def explode_steps(collected: DataFrame) -> DataFrame:
    """Explode the output of :func:`collect_steps` back to one row per step."""
    return collected.select("*", inline("steps")).drop("steps")


def _run_path(runs: DataFrame, depth: int) -> Column:
    if "pending" not in runs.columns:
        return recursion_path(depth, "_steps", "_start")
    pending_term = (
        f"coalesce(get(pending, CAST(least(_skipped, {depth}) AS int) + step - 1), 0D)"
    )
    return recursion_path(depth, "_steps", "_start", pending_term)


def _with_start_state(runs: DataFrame, depth: int) -> DataFrame:
    def pad_array(name: str) -> Column:
        source = name if name in runs.columns else "array(0D)"
        return expr(f"array({', '.join(f'get({source}, {i})' for i in range(depth))})")

    advance_udf = arrow_udf(_advance_state, "array<double>")
    initial_state = advance_udf(
        "constant",
        pad_array("weights"),
        pad_array("recent"),
        pad_array("pending"),
        "_skipped",
    )
    return runs.withColumn("_start", initial_state)


def _advance_state(
    constant: pa.Array,
    weights: pa.Array,
    recent: pa.Array,
    pending: pa.Array,
    steps: pa.Array,
) -> pa.Array:
    """Advance ``recent`` by ``steps`` steps using repeated squaring of the transition matrix."""
    coefficients = to_matrix(weights)
    batch_size, depth = coefficients.shape
    # The state vector is [recent values, pending terms, 1]. Each step shifts the first two parts.
    state = np.column_stack(
        [to_matrix(recent), to_matrix(pending), np.ones(batch_size)]
    )[..., None]
    transition = np.zeros((batch_size, 2 * depth + 1, 2 * depth + 1))
    transition[:, :depth, :depth] = np.eye(depth, k=-1)
    transition[:, depth:-1, depth:-1] = np.eye(depth, k=1)
    transition[:, 0, :depth], transition[:, 0, -1] = coefficients, to_vector(constant)
    transition[:, 0, depth] = transition[:, -1, -1] = 1

    remaining = steps.to_numpy()
    with np.errstate(over="ignore", invalid="ignore"):
        while remaining.any():
            state = np.where((remaining & 1)[:, None, None], transition @ state, state)
            transition, remaining = transition @ transition, remaining >> 1
    return from_matrix(state[:, :depth, 0])
