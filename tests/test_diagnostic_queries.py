"""Check diagnostic statistics and anomaly scores against their textbook formulas."""

import math

import numpy as np

from seriesflow.queries import diagnostics
from tests.support import brute_force
from tests.support.compare import assert_rows
from tests.support.tables import counts


def dickey_fuller(y):
    z = brute_force.difference_values(y, 1)
    features, target = [y[1:-1], z[:-1]], z[1:]
    coefficients = brute_force.regress(features, target, intercept=True)
    if len(target) < 4 or not coefficients:
        return None, None
    gram = brute_force.cross_products([[1] * len(target), *features, target])
    rss = gram[-1, -1] - gram[-1, :-1].dot(coefficients)
    if rss < 1e-9 * len(target):
        return None, None
    variance = brute_force.solve(gram[:-1, :-1], [0, 1, 0])[1] * rss / (len(target) - 3)
    statistic = coefficients[1] / math.sqrt(variance)
    return statistic, 0 if statistic < -2.86 else 1


def test_unit_root_test(spark, tables):
    assert_rows(
        diagnostics.unit_root_test(spark, tables.path),
        "junction bigint, fit_rows bigint, statistic double, suggested_d int",
        (
            (junction, max(len(records) - 2, 0), *dickey_fuller(counts(records)))
            for junction, records in tables.junctions.items()
        ),
    )


def compute_model_residuals(tables, order):
    for junction, records in tables.junctions.items():
        y = counts(records)
        model = brute_force.fit(y, order)
        if model.status == "ok":
            z = brute_force.difference_values(y, order[1])[-model.fit_rows :]
            yield junction, records[sum(order) :], np.subtract(
                z, model.predicted_z(y[:-1])
            )


def test_residual_whiteness_test(spark, tables):
    expected = []
    for junction, _, u in compute_model_residuals(tables, (2, 1, 1)):
        n = len(u)
        if n > 24 and u @ u / n >= 1e-9:
            terms = ((u[k:] @ u[:-k] / (u @ u)) ** 2 / (n - k) for k in range(1, 25))
            statistic = float(n * (n + 2) * sum(terms))
            expected.append((junction, n, statistic, statistic <= 32.67))
    assert_rows(
        diagnostics.residual_whiteness_test(spark, tables.path),
        "junction bigint, n bigint, statistic double, white boolean",
        expected,
    )


def test_residual_anomalies(spark, tables):
    expected = []
    for junction, records, residuals in compute_model_residuals(tables, (3, 0, 0)):
        rmse = math.sqrt(np.mean(residuals**2))
        expected += [
            (
                junction,
                r["pos"],
                r["date_time"],
                r["vehicles"],
                r["vehicles"] - resid,
                resid / rmse,
            )
            for r, resid in zip(records, residuals, strict=True)
            if abs(resid) > max(4 * rmse, 1)
        ]
    assert_rows(
        diagnostics.residual_anomalies(spark, tables.path),
        "junction bigint, pos bigint, date_time timestamp_ntz, vehicles int, expected double, "
        "score double",
        expected,
    )
