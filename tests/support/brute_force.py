"""Reference implementations of the models for a single in-memory series.

Regressions are solved in exact rational arithmetic, so singularity checks never depend on a
tolerance. The code follows the model definitions without any of the library's optimizations.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, product

import numpy as np

ORDERS = list(product((1, 2, 3), (0, 1), (0, 1, 2)))
DEFAULT_ORDER = (2, 1, 1)
WARM_UP = 10


def solve(matrix: list[list], rhs: list) -> list[Fraction] | None:
    """Solve a linear system by Gauss-Jordan elimination; return None if it is singular."""
    rows = [
        [Fraction(cell) for cell in [*row, value]] for row, value in zip(matrix, rhs)
    ]
    for index in range(len(rows)):
        pivot = next((i for i in range(index, len(rows)) if rows[i][index]), None)
        if pivot is None:
            return None
        rows[index], rows[pivot] = rows[pivot], rows[index]
        pivot_row = [cell / rows[index][index] for cell in rows[index]]
        rows = [[a - row[index] * b for a, b in zip(row, pivot_row)] for row in rows]
        rows[index] = pivot_row
    return [row[-1] for row in rows]


def cross_products(columns: list[list]) -> np.ndarray:
    """Return the exact Gram matrix of columns of integers or fractions."""
    scales = [math.lcm(*{cell.denominator for cell in column}) for column in columns]
    scaled = np.array(
        [
            [cell.numerator * (scale // cell.denominator) for cell in column]
            for column, scale in zip(columns, scales)
        ],
        dtype=object,
    )
    inverse_scales = np.array([Fraction(1, scale) for scale in scales])
    return scaled.dot(scaled.T) * np.outer(inverse_scales, inverse_scales)


def regress(
    features: list[list], target: list, intercept: bool
) -> list[Fraction] | None:
    """Return the OLS intercept (0 if not fitted) and slopes, or None if they are not unique."""
    if len(target) < len(features) + intercept:
        return None
    gram = cross_products([[1] * len(target)] * intercept + features + [target])
    solution = solve(gram[:-1, :-1], gram[:-1, -1])
    return solution if intercept or solution is None else [Fraction(0), *solution]


def lagged(values: list, max_lag: int, start: int) -> list[list]:
    """Return columns of lags 1 to ``max_lag`` for the values from index ``start`` onward."""
    return [
        [values[t - k] for t in range(start, len(values))]
        for k in range(1, max_lag + 1)
    ]


def fitted_values(coefficients: list, features: list[list]) -> list:
    intercept, *slopes = coefficients
    return [
        intercept + sum(b * x for b, x in zip(slopes, row)) for row in zip(*features)
    ]


def difference_values(values: list, d: int) -> list:
    for _ in range(d):
        values = [current - previous for previous, current in zip(values, values[1:])]
    return values


def residuals(z: list, coefficients: list) -> list:
    """Return the residuals of an autoregression, with None where the lags are missing."""
    p = len(coefficients) - 1
    fitted = fitted_values(coefficients, lagged(z, p, p))
    return [None] * p + [value - prediction for value, prediction in zip(z[p:], fitted)]


def mean_absolute_error(predicted: list, actual: list) -> float:
    return math.fsum(abs(a - b) for a, b in zip(predicted, actual, strict=True)) / len(
        actual
    )


@dataclass
class TwoStageModel:
    """A two-stage ARIMA fit: an AR model of z, then a regression on lagged z and AR residuals."""

    order: tuple[int, int, int]
    status: str
    fit_rows: int
    first: list[float] | None = None
    second: list[float] | None = None

    def predicted_z(self, y: list) -> list[float]:
        """Predict each differenced value that has all its lags, plus one step past the end."""
        p, d, q = self.order
        z = [*difference_values(y, d), 0]
        residual_lags = lagged(residuals(z, self.first), q, p + q) if q else []
        return fitted_values(self.second, lagged(z, p, p + q) + residual_lags)

    def forecast(self, y: list, steps: int) -> list[float]:
        """Forecast recursively, feeding each prediction back as an observation."""
        d, lookback = self.order[1], sum(self.order)
        history = list(y[-lookback:])
        for _ in range(steps):
            window = history[-lookback:]
            offset = sum(difference_values(window, level)[-1] for level in range(d))
            history.append(self.predicted_z(window)[-1] + offset)
        return history[lookback:]


def fit(y: list, order: tuple = DEFAULT_ORDER, intercept: bool = True) -> TwoStageModel:
    p, d, q = order
    z = difference_values(y, d)
    fit_rows = max(len(z) - p - q, 0)
    if fit_rows < p + q + intercept:
        return TwoStageModel(order, "insufficient_rows", fit_rows)
    stage1 = stage2 = regress(lagged(z, p, p), z[p:], intercept)
    if stage1 and q:
        # Residuals are scaled to integers, which keeps the exact arithmetic fast.
        scale = math.lcm(*(coef.denominator for coef in stage1))
        fitted = fitted_values([int(coef * scale) for coef in stage1], lagged(z, p, p))
        shocks = [None] * p + [
            value * scale - pred for value, pred in zip(z[p:], fitted)
        ]
        stage2 = regress(
            lagged(z, p, p + q) + lagged(shocks, q, p + q), z[p + q :], intercept
        )
        stage2 = stage2 and stage2[: p + 1] + [coef * scale for coef in stage2[p + 1 :]]
    if not stage2:
        return TwoStageModel(order, "singular", fit_rows)
    return TwoStageModel(
        order, "ok", fit_rows, list(map(float, stage1)), list(map(float, stage2))
    )


def compute_train_end(y: list) -> int:
    """Return the index at which the validation split starts."""
    return WARM_UP + max(len(y) - WARM_UP, 0) * 4 // 5


@dataclass
class ValidationResult:
    status: str
    accumulated: list[float] | None = None
    one_step: list[float] | None = None
    mae: float | None = None
    one_step_mae: float | None = None


def validate(y: list, order: tuple = DEFAULT_ORDER) -> ValidationResult:
    train_end = compute_train_end(y)
    model = fit(y[WARM_UP:train_end], order)
    if model.status != "ok":
        return ValidationResult(model.status)
    accumulated = one_step = model.predicted_z(y[train_end - sum(order) : -1])
    for level in reversed(range(order[1])):
        previous_values = difference_values(y, level)[train_end - level - 1 :]
        accumulated = list(accumulate(accumulated, initial=previous_values[0]))[1:]
        one_step = [
            delta + previous for delta, previous in zip(one_step, previous_values)
        ]
    maes = (
        mean_absolute_error(predicted, y[train_end:])
        for predicted in (accumulated, one_step)
    )
    return ValidationResult("ok", accumulated, one_step, *maes)


def select_best_order(y: list, metric: str = "mae") -> tuple[tuple, float] | None:
    """Return the smallest order within 0.0001 of the lowest validation error, and its error."""
    errors = {order: getattr(validate(y, order), metric) for order in ORDERS}
    errors = {order: error for order, error in errors.items() if error is not None}
    tied = (item for item in errors.items() if item[1] <= min(errors.values()) + 1e-4)
    return min(tied, default=None)


def arma_shocks(
    z: list, constant: float, ar: list, ma: list, steps: int = 0
) -> tuple[list, list]:
    """Return the shocks from a zero initial state and ``steps`` forecasts with no future shocks."""
    values, shocks = [0.0] * len(ar), [0.0] * len(ma)
    for observed in [*z, *[None] * steps]:
        predicted = constant + sum(c * values[-k] for k, c in enumerate(ar, 1))
        predicted += sum(c * shocks[-k] for k, c in enumerate(ma, 1))
        values.append(predicted if observed is None else observed)
        shocks.append(values[-1] - predicted)
    return shocks[len(ma) :][: len(z)], values[len(ar) + len(z) :]


def kalman_filter(z: np.ndarray, ar: np.ndarray, ma: np.ndarray, steps: int) -> tuple:
    """Return the exact zero-mean ARMA log-likelihood and forecasts for each row of coefficients."""
    num_models = len(ar)
    dim = max(ar.shape[1], ma.shape[1] + 1)
    transition = np.tile(np.eye(dim, k=1), (num_models, 1, 1))
    transition[:, : ar.shape[1], 0] = ar
    loading = np.zeros((num_models, dim, 1))
    loading[:, 0], loading[:, 1 : ma.shape[1] + 1, 0] = 1, ma
    noise_cov = loading @ loading.swapaxes(1, 2)
    lyapunov_lhs = np.eye(dim * dim) - np.stack(
        [np.kron(matrix, matrix) for matrix in transition]
    )
    cov = np.linalg.solve(lyapunov_lhs, noise_cov.reshape(num_models, -1, 1)).reshape(
        noise_cov.shape
    )

    state = np.zeros((num_models, dim, 1))
    sum_squares = 0.0
    log_det = 0.0
    for value in z:
        innovation = value - state[:, :1]
        variance = cov[:, :1, :1]
        sum_squares = sum_squares + innovation**2 / variance
        log_det = log_det + np.log(variance)
        gain = cov[:, :, :1] / variance
        state = transition @ (state + gain * innovation)
        cov = (
            transition @ (cov - gain @ cov[:, :1]) @ transition.swapaxes(1, 2)
            + noise_cov
        )
    loglik = -(len(z) * (np.log(2 * np.pi * sum_squares / len(z)) + 1) + log_det) / 2
    future_states = accumulate(
        range(steps - 1), lambda acc, _: transition @ acc, initial=state
    )
    return loglik.ravel(), np.column_stack([x[:, 0, 0] for x in future_states])


def root_radius(coefficients: list[float]) -> float:
    """Return the largest modulus among the roots of x^n - c1 x^(n-1) - ... - cn."""
    return float(np.abs(np.roots([1, *(-c for c in coefficients)])).max(initial=0))
