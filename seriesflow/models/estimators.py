"""Estimators for fitting the final model that produces a job's published forecast."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from seriesflow.models.arima import Order, fit_arima, filter_solved_models
from seriesflow.models.likelihood import fit_by_likelihood
from seriesflow.models.search import refit
from seriesflow.operators.series import Series

LEAST_SQUARES = "least-squares"
LIKELIHOOD = "likelihood"
ESTIMATORS = (LEAST_SQUARES, LIKELIHOOD)


def validate_estimator(estimator: str) -> None:
    """Raise ``ValueError`` for an unknown estimator, so that a job fails before doing any work."""
    if estimator not in ESTIMATORS:
        raise ValueError(
            f"The estimator must be one of {ESTIMATORS}, not {estimator!r}."
        )


def fit_final(
    series: Series, order: Order, estimator: str = LEAST_SQUARES
) -> DataFrame:
    """Fit one order to each series' full history, reporting ``loglik`` and ``converged``.

    Differenced models have no drift term, and series whose fit fails are omitted.
    """
    if estimator == LIKELIHOOD:
        return fit_by_likelihood(series, order)
    models = filter_solved_models(fit_arima(series, [order], drift=False))
    return models.selectExpr("*", "CAST(NULL AS double) AS loglik", "true AS converged")


def fit_selected_orders(
    series: Series,
    selections: DataFrame,
    orders: Sequence[Order],
    estimator: str = LEAST_SQUARES,
) -> DataFrame:
    """Fit each series' selected ``(p, d, q)``, one of ``orders``, to its full history.

    Differenced models have no drift term. The result keeps the columns of ``selections``, and
    series whose fit fails are omitted.
    """
    validate_estimator(estimator)
    if estimator == LEAST_SQUARES:
        return filter_solved_models(refit(series, selections, orders, drift=False))

    keys = list(series.keys)
    if len(orders) == 1:
        return fit_by_likelihood(series, orders[0]).join(selections, keys)
    distinct_orders = [
        Order(*row)
        for row in selections.select("p", "d", "q").distinct().take(len(orders))
    ]
    fits = []
    for p, d, q in distinct_orders or orders[:1]:
        matching_keys = selections.filter(f"p = {p} AND d = {d} AND q = {q}").select(
            *keys
        )
        fits.append(fit_by_likelihood(series, Order(p, d, q), only=matching_keys))
    return reduce(DataFrame.unionByName, fits).join(selections, keys)
