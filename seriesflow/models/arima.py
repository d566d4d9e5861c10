"""Fit ARIMA by two-stage least squares, for every series and order in one pass over the rows.

An order (p, d, q) differences the series d times to get z, regresses z on p of its lags to get
residuals e, and then regresses z on p lags of z and q lags of e (the Hannan-Rissanen method).

Each lag of e is a linear combination of lags of z, so the second regression spans the same space
as one on p + q lags of z. Both stages of every order therefore follow from the cross products of
one set of lag columns, and the residuals never have to be joined back to the rows.
"""

from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from seriesflow.models.arrays import from_matrix, to_matrix, to_vector
from seriesflow.models.lag_basis import (
    fit_autoregression,
    basis_rows,
    basis_terms,
    level_weights,
)
from seriesflow.models.least_squares import MOMENT_COLUMNS, Moments, moment_aggregates
from seriesflow.operators.differencing import difference_term
from seriesflow.operators.numbering import LENGTH, POS
from seriesflow.operators.series import SKIPPED_ZEROS, Series

OK = "ok"
INSUFFICIENT_ROWS = "insufficient_rows"
SINGULAR = "singular"
STATUSES = (OK, INSUFFICIENT_ROWS, SINGULAR)

# Tolerance for treating a first-stage coefficient as zero, relative to rounding error growth.
_ZERO_COEFFICIENT = 1e-13

_FIT_SCHEMA = (
    "p int, d int, q int, status string, fit_rows bigint, intercept double, ar array<double>, "
    "ma array<double>, mse double, constant double, weights array<double>"
)


class Order(NamedTuple):
    """An ARIMA order: autoregressive lags, degree of differencing and moving-average lags."""

    p: int
    d: int
    q: int

    @property
    def depth(self) -> int:
        """The number of lagged values needed for a prediction."""
        return self.p + self.d + self.q


def order_grid(
    p_values: Sequence[int], d_values: Sequence[int], q_values: Sequence[int]
) -> tuple[Order, ...]:
    """Return every combination of the given p, d and q values."""
    return tuple(Order(*order) for order in product(p_values, d_values, q_values))


# The default order, and the p, d and q values for the grid search (18 combinations).
DEFAULT_ORDER = Order(2, 1, 1)
SEARCH_P = (1, 2, 3)
SEARCH_D = (0, 1)
SEARCH_Q = (0, 1, 2)
SEARCH_ORDERS = order_grid(SEARCH_P, SEARCH_D, SEARCH_Q)


def required_lags(orders: Sequence[Order]) -> int:
    """Return the number of lag columns needed to fit all of the orders."""
    return max(1, *(order.depth for order in orders))


def fit_arima(
    series: Series,
    orders: Sequence[Order] = (DEFAULT_ORDER,),
    drift: bool = True,
    first_pos: int = 1,
    last_pos: Column | None = None,
) -> DataFrame:
    """Fit each order to each series on the training window from ``first_pos`` to ``last_pos``.

    ``last_pos`` is an expression over ``length`` and defaults to the end of the series; use
    ``explode`` to fit several windows at once. Differenced models get intercepts only if ``drift``
    is set.

    Returns one row per series, window and order, including failed fits, with:

    - ``status``, ``fit_rows`` and, if the status is ok, ``intercept``, ``ar``, ``ma`` and ``mse``;
    - the same model as a recursion on the values: next = ``constant`` + ``weights`` . previous;
    - the end of the window: ``last_pos``, ``last_time`` and its ``recent`` values, newest first.
    """
    if not orders or min(min(order) for order in orders) < 0:
        raise ValueError(f"Need at least one order, and no negative part: {orders}")
    moments_df = _sum_lag_products(series, required_lags(orders), first_pos, last_pos)
    passthrough_schema = moments_df.drop(
        *MOMENT_COLUMNS, "_values", "_head", "_zeros"
    ).schema

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_depth = _moments_by_depth(batch)
            for order in orders:
                fitted = _fit_order(by_depth, order, intercept=drift or order.d == 0)
                yield pa.record_batch(
                    {name: batch[name] for name in passthrough_schema.names} | fitted
                )

    return moments_df.mapInArrow(
        fit_batches, f"{passthrough_schema.toNullable().toDDL()}, {_FIT_SCHEMA}"
    )


def filter_solved_models(models: DataFrame) -> DataFrame:
    """Return the fits that have a unique solution."""
    return models.filter(col("status") == OK)


def prediction_term(series: Series, depth: int, lag: int = 0) -> str:
    """Build the SQL for a model's prediction of the value ``lag`` positions before the row.

    The expression reads lag columns and the ``constant`` and ``weights`` of a joined model.
    """
    terms = (f"weights[{i}] * {series.lagged(lag + i + 1)}" for i in range(depth))
    return f"({' + '.join(['constant', *terms])})"


def in_sample_residuals(series: Series, order: Order) -> DataFrame:
    """Fit an order to each series and return the rows that have an in-sample prediction.

    Adds the model's ``mse``, the one-step-ahead ``prediction`` and the ``residual``. Series
    without a unique fit are omitted.
    """
    models = filter_solved_models(fit_arima(series, [order])).select(
        *series.keys, "constant", "weights", "mse"
    )
    rows = series.rows(required_lags([order])).filter(col(POS) > order.depth)
    return (
        series.attach(rows, models)
        .withColumn("prediction", expr(prediction_term(series, order.depth)))
        .withColumn("residual", expr(f"{series.lagged(0)} - prediction"))
        .drop("constant", "weights")
    )


def feature_names(order: Order) -> list[str]:
    """Return the feature column names of :func:`design_matrix`."""
    return [f"ar_{i + 1}" for i in range(order.p)] + [
        f"ma_{i + 1}" for i in range(order.q)
    ]


def design_matrix(
    series: Series,
    order: Order = DEFAULT_ORDER,
    first_pos: int = 1,
    last_pos: Column | None = None,
) -> DataFrame:
    """Return the series' rows with the second-stage regression terms, for use with other models.

    ``target`` is the differenced value, ``ar_i`` is its value at lag i, and ``ma_i`` is the
    first-stage residual at lag i. A row's own residual is excluded to avoid target leakage.
    The first stage is fitted from ``first_pos`` to ``last_pos``.
    """
    p, d, q = order
    rows = series.rows(order.depth).filter(col(POS) > order.depth)
    terms = [difference_term(series, d, lag) for lag in range(1, p + 1)]
    if q:
        first_stage = fit_arima(
            series, [Order(p, d, 0)], first_pos=first_pos, last_pos=last_pos
        )
        rows = series.attach(
            rows,
            filter_solved_models(first_stage).select(
                *series.keys, "constant", "weights"
            ),
        )
        terms += [
            f"{series.lagged(lag)} - {prediction_term(series, p + d, lag)}"
            for lag in range(1, q + 1)
        ]
    terms_by_name = {
        **dict(zip(feature_names(order), terms)),
        "target": difference_term(series, d),
    }
    design = rows.withColumns(
        {name: expr(term) for name, term in terms_by_name.items()}
    )
    return design.drop("constant", "weights")


def _sum_lag_products(
    series: Series, lags: int, first_pos: int, last_pos: Column | None
) -> DataFrame:
    """Aggregate the moments of rows with all lags, and boundary values, per series and window."""
    value = f"CAST({series.lagged(0)} AS double)"
    in_window = f"{POS} BETWEEN {first_pos} AND last_pos"
    has_all_lags = f"{POS} BETWEEN {first_pos + lags} AND last_pos"
    basis = basis_terms(series, lags)
    basis_cols = [f"_basis_{index}" for index in range(len(basis))]

    def values_at(positions) -> str:
        return f"array({', '.join(f'max(IF({POS} = {pos}, _value, NULL))' for pos in positions)})"

    rows = (
        series.rows(lags)
        .withColumn("last_pos", col(LENGTH) if last_pos is None else last_pos)
        .selectExpr(
            "*",
            f"IF({in_window}, {value}, NULL) AS _value",
            *(
                f"IF({has_all_lags}, {term}, NULL) AS {name}"
                for term, name in zip(basis, basis_cols)
            ),
        )
    )
    group_cols = [*series.keys, LENGTH, "last_pos"]
    aggregates = [
        expr(f"max(IF({in_window}, `{series.time}`, NULL)) AS last_time"),
        expr(f"{values_at(f'last_pos - {lag}' for lag in range(lags))} AS recent"),
        expr(f"{values_at(range(first_pos, first_pos + lags))} AS _head"),
        expr("count(_value) AS _values"),
        (F.sum(SKIPPED_ZEROS) if SKIPPED_ZEROS in series.columns else lit(0)).alias(
            "_zeros"
        ),
        *moment_aggregates(basis_cols),
    ]
    if series.is_empty:
        # An empty table is still one series, and its failed fits are reported like any other.
        zeros = {name: lit(0).cast(rows.schema[name].dataType) for name in group_cols}
        return rows.agg(*aggregates).withColumns(zeros)
    return rows.groupBy(*group_cols).agg(*aggregates)


def _moments_by_depth(batch: pa.RecordBatch) -> dict[int, Moments]:
    """Return, for each k, the moments of the rows that have at least k preceding values.

    Orders with fewer lags can use a few more initial rows, which are rebuilt from ``_head``.
    """
    head = to_matrix(batch["_head"])
    value_counts = to_vector(batch["_values"])
    lags = head.shape[1]
    zeros = np.zeros((len(head), lags + 1))
    by_depth = {lags: Moments.read(batch).with_row(zeros, to_vector(batch["_zeros"]))}
    for depth in reversed(range(lags)):
        window = head[:, np.maximum(depth - np.arange(lags + 1), 0)]
        by_depth[depth] = by_depth[depth + 1].with_row(
            basis_rows(window), value_counts > depth
        )
    return by_depth


def _fit_order(
    by_depth: dict[int, Moments], order: Order, intercept: bool
) -> dict[str, pa.Array]:
    """Regress z on p + q of its lags, then reparameterize as p lags of z and q lags of e."""
    p, d, q = order
    lags = max(by_depth)
    moments = by_depth[order.depth]
    joint_fit = fit_autoregression(moments, lags, p + q, d, intercept)
    num_models = len(joint_fit.unique)
    is_unique = joint_fit.unique
    ar = joint_fit.slopes.copy()
    ma = np.zeros((num_models, q))
    intercepts = joint_fit.intercept
    if q:
        first_stage = fit_autoregression(by_depth[p + d], lags, p, d, intercept)
        residual_coefs = np.column_stack([np.ones(num_models), -first_stage.slopes])
        # If the coefficient of lag p is zero, a lagged residual is collinear with the lags of z.
        has_last_lag = (
            np.abs(residual_coefs[:, p]) * first_stage.independence > _ZERO_COEFFICIENT
        )
        is_unique = is_unique & first_stage.unique & has_last_lag
        for lag in range(q, 0, -1):
            ma[:, lag - 1] = ar[:, p + lag - 1] / np.where(
                is_unique, residual_coefs[:, p], 1.0
            )
            ar[:, lag - 1 : p + lag] -= ma[:, lag - 1, None] * residual_coefs
        intercepts = intercepts + first_stage.intercept * ma.sum(axis=1)

    too_few_rows = moments.count < max(p + q + intercept, 1)
    return {
        **{
            name: pa.array(np.full(num_models, value, np.int32))
            for name, value in zip("pdq", order)
        },
        "status": pa.array(
            np.select([too_few_rows, ~is_unique], [INSUFFICIENT_ROWS, SINGULAR], OK)
        ),
        "fit_rows": pa.array(moments.count.astype(np.int64)),
        "intercept": pa.array(intercepts, mask=~is_unique),
        "ar": from_matrix(ar[:, :p], is_unique),
        "ma": from_matrix(ma, is_unique),
        "mse": pa.array(
            joint_fit.residual_squares / np.maximum(moments.count, 1), mask=~is_unique
        ),
        "constant": pa.array(joint_fit.intercept, mask=~is_unique),
        "weights": from_matrix(level_weights(joint_fit.slopes, d), is_unique),
    }
