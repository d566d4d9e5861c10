"""Verify a maximum-likelihood fit with a Kalman filter."""

import numpy as np
import pytest

from tests.support.brute_force import kalman_filter, root_radius

PERTURBATION = 0.01


def verify_fit_and_forecast(
    y: list,
    ar: list,
    ma: list,
    loglik: float,
    steps: int,
    d: int = 1,
    mean: float = 0.0,
) -> list[float]:
    """Assert that the log-likelihood is correct and locally optimal, then return the forecast."""
    p, params = len(ar), np.array([*ar, *ma])
    perturbed = [
        params + sign * PERTURBATION * axis
        for axis in np.eye(len(params))
        for sign in (1, -1)
    ]
    feasible = [
        c for c in perturbed if root_radius(c[:p]) < 1 and root_radius(-c[p:]) <= 1
    ]
    models = np.array([params, np.zeros(len(params)), *feasible])
    z = np.diff(np.array(y, dtype=float), d) - mean
    (fitted_ll, white_noise_ll, *perturbed_lls), forecasts = kalman_filter(
        z, models[:, :p], models[:, p:], steps
    )

    assert root_radius(ar) < 1 and root_radius(-params[p:]) <= 1 + 1e-6
    assert loglik == pytest.approx(fitted_ll, rel=1e-5, abs=1e-5)
    assert fitted_ll >= white_noise_ll - 1e-9
    assert fitted_ll >= max(perturbed_lls, default=fitted_ll) - 0.05
    return list(y[-1] + np.cumsum(forecasts[0]) if d else mean + forecasts[0])
