"""Inverse moving-average filtering for one block of a series.

Each innovation depends on all previous ones, so a window function cannot compute it. Because the
recursion is linear, a block can be filtered without its initial conditions and their effect added
afterwards. This allows the blocks of one series to be processed in parallel.
"""

import numpy as np

# Coefficients below this threshold are lost to rounding when added to a double.
_NEGLIGIBLE = 1e-18


def invert_moving_average(
    inputs: np.ndarray, ma: np.ndarray, preceding: np.ndarray | None = None
) -> np.ndarray:
    """Solve ``out[t] = inputs[t] - ma . (out[t-1], out[t-2], ...)`` for each row of ``ma``.

    ``preceding`` holds the outputs before the block, newest first, and defaults to zeros. Each
    pass doubles the stride between dependent terms (cyclic reduction), so a few vectorized
    operations replace the loop over time.
    """
    (num_models, order), length = ma.shape, len(inputs)
    out = np.tile(inputs.astype(float), (num_models, 1))
    if preceding is not None:
        for t in range(min(order, length)):
            out[:, t] -= ma[:, t:] @ preceding[: order - t]

    polynomial, stride = np.column_stack([np.ones(num_models), ma]), 1
    while stride < length and polynomial[:, 1:].any():
        alternating_coefs = polynomial * (-1.0) ** np.arange(order + 1)
        terms = [
            alternating_coefs[:, k, None] * out[:, : -k * stride]
            for k in range(1, order + 1)
        ]
        for k, term in enumerate(terms, start=1):
            out[:, k * stride :] += term
        # The product P(x) * P(-x) has only even powers.
        product = np.zeros((num_models, 2 * order + 1))
        for k in range(order + 1):
            product[:, k : k + order + 1] += polynomial[:, k, None] * alternating_coefs
        polynomial, stride = product[:, ::2], 2 * stride
        polynomial[np.abs(polynomial) < _NEGLIGIBLE] = 0
    return out
