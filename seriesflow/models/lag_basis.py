"""A numerically stable basis for aggregating a value and its lags for regression.

Consecutive values of a series are nearly collinear and may have a large mean. Each row is therefore
represented by its lag-1 value, followed by the current and lagged first differences. Only the first
column contains the level, and every lag of every difference is a linear combination of these
columns.
"""

import numpy as np

from seriesflow.models.least_squares import Moments, RegressionResult
from seriesflow.operators.differencing import difference_term
from seriesflow.operators.series import Series


def basis_terms(series: Series, lags: int) -> list[str]:
    """Return SQL expressions for the ``lags + 1`` basis columns over :meth:`Series.rows`."""
    return [
        "CAST(lag_1 AS double)",
        *(difference_term(series, 1, lag) for lag in range(lags)),
    ]


def basis_rows(windows: np.ndarray) -> np.ndarray:
    """Convert rows containing a value and its lags to basis columns."""
    return np.column_stack([windows[:, 1], -np.diff(windows)])


def fit_autoregression(
    moments: Moments, lags: int, p: int, d: int, intercept: bool
) -> RegressionResult:
    """Regress the d-th difference on p of its lags and on any columns that follow the basis."""
    identity = np.eye(moments.sums.shape[1])
    z = _differenced_lags(lags, d) @ identity[: lags + 1]
    features = np.vstack([z[1 : p + 1], identity[lags + 1 :]])
    if d or not p:
        return moments.regress(z[0], features, intercept)

    # Reparameterise undifferenced lags as a level and first differences, then map the slopes back.
    to_differences = np.eye(len(features))
    to_differences[1:p, :p] = -np.diff(np.eye(p), axis=0)
    fit = moments.regress(z[0] - z[1], to_differences @ features, intercept)
    return fit._replace(slopes=fit.slopes @ to_differences + to_differences[0])


def level_weights(slopes: np.ndarray, d: int) -> np.ndarray:
    """Convert slopes on lagged d-th differences to equivalent weights on lagged levels."""
    polynomial = np.column_stack([np.ones(len(slopes)), -slopes])
    for _ in range(d):
        polynomial = np.diff(polynomial, prepend=0, append=0)
    return -polynomial[:, 1:]


def _differenced_lags(lags: int, d: int) -> np.ndarray:
    """Return a matrix whose row k holds the basis weights of the d-th difference at lag k."""
    levels = np.zeros((lags + 1, lags + 1))
    levels[:, 0] = levels[0, 1] = 1
    levels[2:, 2:] = -np.tri(lags - 1)
    return (-1) ** d * np.diff(levels, d, axis=0)
