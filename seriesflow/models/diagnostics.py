"""Diagnostics for ARIMA order selection and residual analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    greatest,
    lit,
    posexplode,
    sqrt,
    try_divide,
)

from seriesflow.models.arima import DEFAULT_ORDER, Order, in_sample_residuals
from seriesflow.models.lag_basis import basis_terms
from seriesflow.models.least_squares import moment_aggregates, solve_regressions
from seriesflow.operators.differencing import difference_term
from seriesflow.operators.numbering import LENGTH, POS
from seriesflow.operators.series import BLOCK, Series

# Critical values at the 5% level: Dickey-Fuller with a constant, and chi-squared with 21 degrees
# of freedom (24 lags minus the default order's three coefficients).
DICKEY_FULLER_CRITICAL = -2.86
LJUNG_BOX_CRITICAL = 32.67

# A mean squared residual below this is rounding noise, so test statistics would be meaningless.
PERFECT_FIT = 1e-9


def autocorrelations(series: Series, max_lag: int = 24) -> DataFrame:
    """Return ``(keys, d, lag, acf)`` for each series (d = 0) and its first difference (d = 1).

    Values are mean-centred before they are multiplied, so the level of a series does not affect
    the result. ``acf`` is null for a constant series.
    """
    value = f"CAST({series.lagged(0)} AS double)"
    net_change = f"sum(IF({POS} = {LENGTH}, {value}, 0) - IF({POS} = 1, {value}, 0))"
    rows = series.rows(max_lag + 1)
    means = rows.groupBy(*series.keys).agg(
        expr(f"avg({value}) AS mean_0"),
        expr(f"try_divide({net_change}, count(1) - 1) AS mean_1"),
    )

    def sum_lag_products(d: int) -> Column:
        centred = [
            f"({difference_term(series, d, k)} - mean_{d})" for k in range(max_lag + 1)
        ]
        return array(*(expr(f"sum({centred[0]} * {lagged})") for lagged in centred))

    return (
        series.attach(rows, means)
        .groupBy(*series.keys)
        .agg(
            count("*").alias("n"),
            array(sum_lag_products(0), sum_lag_products(1)).alias("by_d"),
        )
        .select(*series.keys, "n", posexplode("by_d").alias("d", "products"))
        .withColumn("lag", expr(f"explode(sequence(1, {max_lag}))"))
        .filter("lag < n - d")
        .select(
            *series.keys,
            "d",
            "lag",
            expr("try_divide(products[lag], products[0]) AS acf"),
        )
    )


def dickey_fuller(series: Series) -> DataFrame:
    """Compute the one-lag augmented Dickey-Fuller ``statistic`` and the implied ``suggested_d``.

    Both are null if the test regression has too few rows, is singular or fits perfectly.
    """
    lagged_level, diff, lagged_diff = basis_terms(series, 2)
    terms = [
        f"IF({POS} > 2, {term}, NULL)" for term in (lagged_level, lagged_diff, diff)
    ]
    moments = series.rows(2).groupBy(*series.keys).agg(*moment_aggregates(terms))
    statistic = expr(
        f"CASE WHEN fit_rows > 3 AND residual_squares >= {PERFECT_FIT} * fit_rows "
        "THEN slopes[0] / sqrt(slope_variance[0] * residual_squares / (fit_rows - 3)) END"
    )
    return solve_regressions(moments, intercept=True).select(
        *series.keys,
        "fit_rows",
        statistic.alias("statistic"),
        (statistic >= DICKEY_FULLER_CRITICAL).cast("int").alias("suggested_d"),
    )


def ljung_box(
    series: Series,
    order: Order = DEFAULT_ORDER,
    lags: int = 24,
    critical_value: float = LJUNG_BOX_CRITICAL,
) -> DataFrame:
    """Compute the Ljung-Box ``statistic`` of each series' ``n`` residuals.

    ``white`` is true if the residuals are consistent with white noise. Series that cannot be
    fitted, fit perfectly or have no more residuals than lags are omitted.
    """
    residuals = in_sample_residuals(series, order).select(
        *series.keys, BLOCK, POS, "residual"
    )
    lag_range = range(1, lags + 1)
    weighted_sum = " + ".join(
        f"pow(products[{k - 1}] / squares, 2) / (n - {k})" for k in lag_range
    )
    return (
        series.with_lags(residuals, "residual", lags)
        .groupBy(*series.keys)
        .agg(
            expr("count(1) AS n"),
            expr("sum(residual * residual) AS squares"),
            expr(
                f"array({', '.join(f'sum(residual * lag_{k})' for k in lag_range)}) AS products"
            ),
        )
        .filter(f"n > {lags} AND squares >= {PERFECT_FIT} * n")
        .select(
            *series.keys, "n", expr(f"n * (n + 2D) * ({weighted_sum}) AS statistic")
        )
        .withColumn("white", col("statistic") <= critical_value)
    )


def find_anomalies(
    series: Series,
    order: Order,
    score_threshold: float = 4.0,
    min_residual: float = 1.0,
) -> DataFrame:
    """Return the rows whose absolute residual exceeds ``score_threshold`` times the series' RMSE.

    Absolute residuals up to ``min_residual`` are ignored, so that a near-perfect fit does not flag
    every row. Each row includes its ``prediction`` and a signed ``score``, the residual / RMSE.
    """
    rmse = sqrt("mse")
    return (
        in_sample_residuals(series, order)
        .filter(F.abs("residual") > greatest(score_threshold * rmse, lit(min_residual)))
        .withColumn("score", try_divide("residual", rmse))
    )
