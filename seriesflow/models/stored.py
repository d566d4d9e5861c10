"""Inference and diagnostics for pre-fitted ARIMA models stored as coefficients."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    explode,
    expr,
    first,
    forall,
    inline,
    max_by,
    posexplode,
    struct,
)

from seriesflow.functions.numbers import coefficient_array, is_finite, array_to_columns
from seriesflow.models.arrays import from_matrix, to_matrix, to_vectors
from seriesflow.models.filtering import invert_moving_average
from seriesflow.models.forecast import DEFAULT_HORIZON, hourly_forecast, recursion_path
from seriesflow.operators.differencing import difference_term
from seriesflow.operators.numbering import LENGTH, POS
from seriesflow.operators.series import BLOCK, WHOLE, Series

AR_COLUMNS = ("ar1", "ar2", "ar3")
MA_COLUMNS = ("ma1", "ma2")

# The two-sided 95% quantile of the normal distribution.
Z_SCORE_95 = 1.96

# Roots with a modulus below this threshold are treated as inside the unit circle.
STABLE_RADIUS = 0.9999

# Lag weights on the undifferenced series, derived from the ``ar`` array and a ``d`` of 0 or 1.
_LEVEL_WEIGHTS = "array(ar[0] + d, ar[1] - d * ar[0], ar[2] - d * ar[1], -d * ar[2])"
_DEPTH = len(AR_COLUMNS) + 1


def get_latest_valid_models(stored_df: DataFrame) -> DataFrame:
    """Return each junction's latest valid model as ``(junction, model_id, d, constant, ar, ma)``.

    A valid model has a d of 0 or 1, finite coefficients, and an invertible MA component.
    """
    return (
        _with_coefficient_arrays(stored_df)
        .withColumn("constant", expr("coalesce(intercept, 0D)"))
        .where("d IN (0, 1) AND abs(ma[0]) - 1 < ma[1] AND ma[1] < 1")
        .where(_all_finite(expr("concat(array(constant), ar, ma)")))
        .groupBy("junction")
        .agg(
            F.max(struct("saved_at", "model_id", "d", "constant", "ar", "ma")).alias(
                "latest"
            )
        )
        .select("junction", "latest.*")
        .drop("saved_at")
    )


def predict_history(series: Series, models_df: DataFrame) -> DataFrame:
    """Return one-step-ahead predictions: ``(keys, pos, length, model_id, actual, prediction)``."""
    exploded_cols = inline(arrays_zip(POS, series.value, "shock"))
    return (
        _chunks_with_shocks(series, models_df, keep=[POS, series.value])
        .select(
            *series.keys,
            LENGTH,
            "model_id",
            "d",
            exploded_cols.alias(POS, "actual", "shock"),
        )
        .where(f"{POS} > d")
        .withColumn("prediction", expr("actual - shock"))
        .select(*series.keys, POS, LENGTH, "model_id", "actual", "prediction")
    )


def forecast_with_models(
    series: Series, models_df: DataFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Return ``(keys, step, model_id, date_time, forecast)`` for each series that has a model."""
    # Pad pre-sample lags with the first value for differenced models, and with 0 otherwise.
    first_value = (
        f"coalesce({', '.join(f'recent[{lag}]' for lag in reversed(range(_DEPTH)))})"
    )
    state_df = (
        _chunks_with_shocks(series, models_df)
        .where("recent IS NOT NULL")
        .select(
            *series.keys,
            "model_id",
            "constant",
            "last_time",
            expr(f"{_LEVEL_WEIGHTS} AS weights"),
            expr(
                f"transform(recent, value -> coalesce(value, d * {first_value})) AS recent"
            ),
            expr(
                "array(ma[0] * latest[0] + ma[1] * latest[1], ma[1] * latest[0]) AS pending"
            ),
        )
    )
    forecasts_df = hourly_forecast(state_df, _DEPTH, horizon)
    return forecasts_df.select(
        *series.keys, "step", "model_id", "date_time", "forecast"
    )


def forecast_margins(stored_df: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Return 95% prediction interval half-widths as ``(model_id, step, junction, margin)``.

    The k-step forecast error is the sum of k shocks, weighted by the model's impulse response.
    """
    impulse_response = recursion_path(
        _DEPTH,
        str(horizon),
        "array()",
        "coalesce(get(array(1D, ma[0], ma[1]), step - 1), 0D)",
    )
    sum_squares = "aggregate(slice(response, 1, step), 0D, (total, weight) -> total + weight * weight)"
    margins = expr(
        f"transform(sequence(1, {horizon}), step -> {Z_SCORE_95}D * sigma * sqrt({sum_squares}))"
    )
    return (
        _with_coefficient_arrays(stored_df)
        .where("d IN (0, 1) AND sigma >= 0")
        .where(_all_finite(expr("concat(array(sigma), ar, ma)")))
        .selectExpr("*", "0D AS constant", f"{_LEVEL_WEIGHTS} AS weights")
        .withColumn("response", explode(array(impulse_response)))
        .select("model_id", "junction", posexplode(margins).alias("index", "margin"))
        .selectExpr("model_id", "index + 1 AS step", "junction", "margin")
    )


def check_stability(stored_df: DataFrame) -> DataFrame:
    """Return each model's largest root moduli with ``stationary`` and ``invertible`` flags.

    Least squares enforces neither property, and without them forecasts or shocks diverge.
    """
    radius_udf = arrow_udf(_root_radius, "double")
    return (
        _with_coefficient_arrays(stored_df)
        .select(
            "model_id",
            "junction",
            radius_udf("ar").alias("ar_radius"),
            radius_udf(expr("array(-ma[0], -ma[1])")).alias("ma_radius"),
        )
        .withColumns(
            {
                "stationary": (col("ar_radius") < STABLE_RADIUS).eqNullSafe(True),
                "invertible": (col("ma_radius") < STABLE_RADIUS).eqNullSafe(True),
            }
        )
    )


def _with_coefficient_arrays(stored_df: DataFrame) -> DataFrame:
    return stored_df.withColumns(
        {"ar": coefficient_array(*AR_COLUMNS), "ma": coefficient_array(*MA_COLUMNS)}
    )


def _all_finite(array_col: Column) -> Column:
    return forall(array_col, is_finite)


def _chunks_with_shocks(
    series: Series, models_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per chunk with its model, ``shock`` array and two ``latest`` shocks.

    The ``surprise`` column holds the AR residuals of the differenced series. Each task converts a
    block's residuals to shocks (innovations) chunk by chunk with the inverse MA filter. For long
    series, a first pass filters each block from a zero state; a prefix scan over the small
    per-block summaries then gives each block its true initial state.
    """
    diff_terms = [
        f"IF(d = 0, {series.lagged(lag)}, {difference_term(series, 1, lag)})"
        for lag in range(_DEPTH)
    ]
    ar_sum = " + ".join(
        f"ar[{i}] * coalesce({term}, 0D)" for i, term in enumerate(diff_terms[1:])
    )
    ar_residual = expr(f"coalesce({diff_terms[0]} - (constant + {ar_sum}), 0D)")
    residuals_df = series.attach(series.rows(_DEPTH), models_df).withColumn(
        "surprise", ar_residual
    )
    model_aggs = [
        first(name).alias(name) for name in models_df.columns if name not in series.keys
    ]
    chunk_aggs = [*model_aggs, F.max(LENGTH).alias(LENGTH), *series.ending(_DEPTH)]
    chunks_df = series.pack(residuals_df, ["surprise", *keep], chunk_aggs)
    zero_state = expr("array(0D, 0D)")
    if not series.has_long:
        return _with_shocks(series, chunks_df, zero_state)

    scalar_cols = [*array_to_columns("ma", 2), *array_to_columns("shock", 2)]
    final_state = max_by("latest", "first_pos").alias("shock")
    summaries_df = (
        _with_shocks(series, chunks_df.where(col(BLOCK) != WHOLE), zero_state)
        .groupBy(*series.block_keys, "ma")
        .agg(F.sum("size").alias("size"), final_state)
        .select(*series.block_keys, "size", *scalar_cols)
    )
    schema = summaries_df.select(
        *series.block_keys, "shock1", "shock2"
    ).schema.toNullable()
    initial_states_df = summaries_df.groupBy(*series.keys).applyInPandas(
        _propagate_block_shocks, schema
    )
    joined_df = chunks_df.join(
        initial_states_df.hint("merge"), series.block_keys, "left"
    )
    return _with_shocks(series, joined_df, coefficient_array("shock1", "shock2"))


def _with_shocks(
    series: Series, chunks_df: DataFrame, initial_state: Column
) -> DataFrame:
    """Replace AR residuals with shocks; ``initial_state`` is the two shocks before each block."""
    passthrough_ddl = chunks_df.drop("surprise").schema.toNullable().toDDL()
    return series.in_block_order(
        chunks_df.withColumn("entering", initial_state)
    ).mapInArrow(
        partial(_filter_chunks, series.block_keys),
        f"{passthrough_ddl}, shock array<double>, latest array<double>",
    )


def _filter_chunks(
    block_keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_block = None
    for batch in filter(len, batches):
        shocks, final_states = [], []
        blocks = batch.select(block_keys).to_pylist()
        ar_residuals = to_vectors(batch["surprise"])
        filter_params = zip(to_matrix(batch["ma"]), to_matrix(batch["entering"]))
        for block, chunk_residuals, (ma, initial_state) in zip(
            blocks, ar_residuals, filter_params
        ):
            if block != current_block:
                current_block, state = block, initial_state
            shocks.append(invert_moving_average(chunk_residuals, ma[None], state)[0])
            state = np.append(shocks[-1][:-3:-1], state)[:2]
            final_states.append(state)
        output_batch = batch.drop_columns(["surprise", "entering"]).append_column(
            "shock", pa.array(shocks)
        )
        yield output_batch.append_column("latest", from_matrix(np.array(final_states)))


def _propagate_block_shocks(reports: pd.DataFrame) -> pd.DataFrame:
    """Derive each block's initial shocks from the final shocks of the zero-state pass."""
    reports = reports.sort_values(BLOCK)
    zero_state_shocks = reports[["shock1", "shock2"]].to_numpy()
    sizes = reports["size"].to_numpy()
    transition = np.vstack([-reports[["ma1", "ma2"]].to_numpy()[0], [1.0, 0.0]])
    transition_powers = {
        size: np.linalg.matrix_power(transition, size) for size in np.unique(sizes)
    }
    initial_states = np.zeros_like(zero_state_shocks)
    for i in range(len(zero_state_shocks) - 1):
        initial_states[i + 1] = (
            zero_state_shocks[i] + transition_powers[sizes[i]] @ initial_states[i]
        )
    reports[["shock1", "shock2"]] = initial_states
    return reports.drop(columns=["size", "ma1", "ma2"])


def _root_radius(coefficients: pa.Array) -> pa.Array:
    """Return the largest root modulus of x^n - c1 x^(n-1) - ... - cn.

    The result is null unless all coefficients are finite.
    """
    coefficient_matrix = to_matrix(coefficients)
    num_models, degree = coefficient_matrix.shape
    finite_mask = np.isfinite(coefficient_matrix).all(axis=1)
    companion = np.tile(np.eye(degree, k=-1), (num_models, 1, 1))
    companion[finite_mask, 0] = coefficient_matrix[finite_mask]
    return pa.array(np.abs(np.linalg.eigvals(companion)).max(axis=1), mask=~finite_mask)
