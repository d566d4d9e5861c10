"""Compute the Gaussian ARMA likelihood from mergeable block summaries.

Inverting a candidate moving-average (MA) filter leaves a pure autoregressive (AR) process, whose
likelihood depends on the data only through lagged cross products. A :class:`Summary` stores those
products for a block with an unknown initial state, and adjacent summaries merge into one of the
same size. The optimal AR coefficients, mean and variance can be computed from the summary of a full
series without rescanning the data, so only the MA coefficients need a search (Ljung and Box, 1979).
"""

from functools import cache, reduce
from itertools import product
from typing import NamedTuple

import numpy as np

from seriesflow.models.filtering import invert_moving_average

# Number of values summarised at a time, chosen so that the working set fits in the CPU cache.
CHUNK_ROWS = 4096

# Inputs spanning several chunks are instead split into fixed-length strips, processed in batches.
_STRIP_ROWS = 128
_STRIPS_PER_STEP = 256

# Bound on partial autocorrelations, because the likelihood loses precision near a unit root.
_STATIONARY_LIMIT = 0.999

# Problems still improving after this many iterations are reported as not converged.
_NEWTON_STEPS = 500
_NEWTON_PROBE = 1e-3
_STEP_FRACTIONS = np.array([0, 1, 0.5, 0.1, 0.01])


class ArmaStructure(NamedTuple):
    """The AR and MA orders of a model, and whether it includes a mean."""

    p: int
    q: int
    has_mean: bool

    @property
    def inputs(self) -> int:
        """Number of input paths: the values, plus a column of ones if the model has a mean."""
        return 1 + self.has_mean

    @property
    def width(self) -> int:
        """Total number of paths: the inputs, followed by one per unknown presample value."""
        return self.inputs + self.p + self.q


class Summary(NamedTuple):
    """Sufficient statistics of a block for each MA candidate.

    ``products`` holds the lagged cross products of all paths. ``handover`` is the transition
    matrix from the block's initial state to that of the next block.
    """

    products: np.ndarray
    handover: np.ndarray

    @classmethod
    def from_flat(
        cls, products: np.ndarray, handover: np.ndarray, structure: ArmaStructure
    ) -> "Summary":
        """Rebuild a summary from its flattened array columns."""
        dim = (structure.p + 1) * structure.width
        return cls(
            products.reshape(-1, dim, dim),
            handover.reshape(-1, structure.width, structure.width),
        )

    def then(self, other: "Summary") -> "Summary":
        """Merge this summary with that of the block immediately after it."""
        lags = self.products.shape[-1] // self.handover.shape[-1]
        lag_transition = np.kron(np.eye(lags), self.handover)
        products = (
            self.products
            + lag_transition.swapaxes(1, 2) @ other.products @ lag_transition
        )
        return Summary(products, other.handover @ self.handover)


class Profile(NamedTuple):
    """The profile likelihood fit for each MA candidate."""

    deviance: np.ndarray
    squares: np.ndarray
    # Weights that express an innovation in terms of each lag (rows) of each path (columns).
    shock_weights: np.ndarray
    ar_angles: np.ndarray
    converged: np.ndarray

    def take(self, indices: np.ndarray) -> "Profile":
        """Return the fits of the candidates at ``indices``."""
        return Profile(*(field[indices] for field in self))


def lag_polynomial(partial_correlations: np.ndarray) -> np.ndarray:
    """Compute the lag polynomial ``(1, -c1, -c2, ...)`` using the Levinson recursion.

    The polynomial is stable if all inputs are in (-1, 1).
    """
    polynomial = np.ones((*partial_correlations.shape[:-1], 1))
    for index in range(partial_correlations.shape[-1]):
        polynomial = np.concatenate(
            [polynomial, np.zeros_like(polynomial[..., :1])], axis=-1
        )
        polynomial = (
            polynomial - partial_correlations[..., index, None] * polynomial[..., ::-1]
        )
    return polynomial


def summarize(values: np.ndarray, ma: np.ndarray, structure: ArmaStructure) -> Summary:
    """Summarise consecutive values for each row of MA coefficients."""
    num_presample = structure.p + structure.q

    @cache
    def get_shared_paths(length: int) -> np.ndarray:
        """Return the data-independent paths, each with ``num_presample`` leading positions."""
        paths = np.zeros((len(ma), structure.width, num_presample + length))
        paths[:, structure.inputs :, :num_presample] = np.eye(num_presample)[::-1]
        for path_idx, presample in enumerate(
            np.eye(structure.q), start=structure.inputs
        ):
            paths[:, path_idx, num_presample:] = invert_moving_average(
                np.zeros(length), ma, presample
            )
        if structure.has_mean:
            paths[:, 1, num_presample:] = invert_moving_average(np.ones(length), ma)
        return paths

    def summarize_chunk(chunk: np.ndarray) -> Summary:
        paths = get_shared_paths(len(chunk))
        paths[:, 0, num_presample:] = invert_moving_average(chunk, ma)
        transition = np.tile(np.eye(structure.width), (len(ma), 1, 1))
        transition[:, structure.inputs :] = paths[..., ::-1][
            ..., :num_presample
        ].swapaxes(1, 2)
        return Summary(_lag_products(paths, num_presample, structure.p), transition)

    summaries = []
    if len(values) > 2 * CHUNK_ROWS:
        strips, values = np.split(values, [len(values) // _STRIP_ROWS * _STRIP_ROWS])
        zero_summary = summarize_chunk(np.zeros(_STRIP_ROWS))
        paths = get_shared_paths(_STRIP_ROWS)
        summaries.append(
            _summarize_strips(
                strips.reshape(-1, _STRIP_ROWS), ma, structure, zero_summary, paths
            )
        )
    summaries += [
        summarize_chunk(values[i : i + CHUNK_ROWS])
        for i in range(0, len(values), CHUNK_ROWS)
    ]
    return reduce(Summary.then, summaries)


def conditional_profile(
    products: np.ndarray,
    count: np.ndarray,
    structure: ArmaStructure,
    ar_angles: np.ndarray,
) -> Profile:
    """Minimise the conditional sum of squares, a linear problem with presample values set to 0."""
    indices = [k * structure.width for k in range(structure.p + 1)] + [
        1
    ] * structure.has_mean
    gram = products[:, indices][:, :, indices]
    slopes = (np.linalg.pinv(gram[:, 1:, 1:], hermitian=True) @ gram[:, 1:, :1])[..., 0]
    rss = np.maximum(gram[:, 0, 0] - np.sum(slopes * gram[:, 0, 1:], axis=1), 0)
    weights = np.zeros(products.shape[:2])
    weights[:, indices] = np.column_stack([np.ones(len(slopes)), -slopes])
    deviance = count * np.log(np.maximum(rss / count, np.finfo(float).tiny))
    weights = weights.reshape(len(weights), -1, structure.width)
    return Profile(deviance, rss, weights, ar_angles, np.ones(len(weights), bool))


def exact_profile(
    products: np.ndarray,
    count: np.ndarray,
    structure: ArmaStructure,
    ar_angles: np.ndarray,
) -> Profile:
    """Maximise the exact likelihood over stationary AR models, starting from ``ar_angles``."""
    p, width = structure.p, structure.width
    by_lag_pair = products.reshape(-1, p + 1, width, p + 1, width).swapaxes(2, 3)
    forms = (by_lag_pair + _presample_precision(structure)).reshape(
        len(products), -1, width * width
    )

    def build_quadratic_form(indices: np.ndarray, angles: np.ndarray):
        correlations = _STATIONARY_LIMIT * np.tanh(angles)
        polynomial = lag_polynomial(correlations)
        pairs = (polynomial[..., :, None] * polynomial[..., None, :]).reshape(
            *angles.shape[:2], -1
        )
        return (
            correlations,
            polynomial,
            (pairs @ forms[indices]).reshape(*pairs.shape[:2], width, -1),
        )

    def compute_deviance(indices: np.ndarray, angles: np.ndarray) -> np.ndarray:
        # Eliminate one variable at a time: integrate out presample values and profile out the mean.
        correlations, _, form = build_quadratic_form(indices, angles)
        deviance = -np.log1p(-(correlations**2)) @ np.arange(1.0, p + 1)
        form = np.ascontiguousarray(form.transpose(2, 3, 0, 1))
        with np.errstate(all="ignore"):
            for k in range(width - 1, 0, -1):
                if k >= structure.inputs:
                    deviance = deviance + np.log(form[k, k])
                form = form[:k, :k] - form[:k, k, None] * (form[k, :k] / form[k, k])
            deviance = deviance + count[indices, None] * np.log(
                form[0, 0] / count[indices, None]
            )
        return np.where(np.isfinite(deviance), deviance, np.inf)

    all_indices = np.arange(len(products))
    angles, unconverged = (
        _minimize(compute_deviance, ar_angles) if p else (ar_angles, [])
    )
    _, polynomial, form = (
        part[:, 0] for part in build_quadratic_form(all_indices, angles[:, None])
    )
    unknowns = np.linalg.solve(form[:, 1:, 1:], -form[:, 1:, :1])[..., 0]
    path_weights = np.column_stack([np.ones(len(form)), unknowns])
    return Profile(
        compute_deviance(all_indices, angles[:, None])[:, 0],
        np.sum(form[:, 0] * path_weights, axis=1),
        polynomial[:, :, None] * path_weights[:, None, :],
        angles,
        ~np.isin(all_indices, unconverged),
    )


def _summarize_strips(
    strips: np.ndarray,
    ma: np.ndarray,
    structure: ArmaStructure,
    zero_summary: Summary,
    paths: np.ndarray,
) -> Summary:
    """Summarise consecutive strips of values without filtering them for every candidate.

    Within a strip, each path is a fixed linear function of the strip's values and initial state.
    The cross products of values and initial states are therefore summed over all strips, and the
    function is applied once to the sums. ``zero_summary`` and ``paths`` describe an all-zero strip.
    """
    (num_candidates, width, length), strip_size = paths.shape, strips.shape[1]
    num_presample = length - strip_size
    lags = structure.p + 1
    impulse_response = invert_moving_average(np.eye(strip_size)[0], ma)
    responses = np.zeros((num_candidates, strip_size, length))
    for i in range(strip_size):
        responses[:, i, num_presample + i :] = impulse_response[:, : strip_size - i]
    transition, state_products, state_value_products = _accumulate_strip_states(
        strips, responses[..., ::-1][..., :num_presample], zero_summary
    )

    products = np.einsum(
        "ckamb,caibj->ckimj",
        zero_summary.products.reshape(num_candidates, lags, width, lags, width),
        state_products.reshape(num_candidates, *[width] * 4),
    )
    response_products = responses.swapaxes(1, 2) @ (strips.T @ strips @ responses)
    state_response_products = (state_value_products @ responses).reshape(
        num_candidates, width, width, length
    )
    lag_slices = [slice(num_presample - k, length - k) for k in range(lags)]
    for (k, left), (m, right) in product(enumerate(lag_slices), repeat=2):
        cross_terms = np.einsum(
            "cbjt,cbt->cj", state_response_products[..., left], paths[..., right]
        )
        products[:, k, 0, m, :] += cross_terms
        products[:, m, :, k, 0] += cross_terms
        products[:, k, 0, m, 0] += np.trace(
            response_products[:, left, right], axis1=1, axis2=2
        )
    return Summary(products.reshape(zero_summary.products.shape), transition)


def _accumulate_strip_states(
    strips: np.ndarray, end_weights: np.ndarray, zero_summary: Summary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Propagate state across strips; ``end_weights`` maps a strip's values to its final state.

    Returns the final transition matrix and the summed cross products of the initial states with
    themselves and with the values.
    """
    num_candidates, width, _ = zero_summary.handover.shape
    transition = np.tile(np.eye(width), (num_candidates, 1, 1))
    state_products = 0
    state_value_products = 0
    for batch in np.split(
        strips, range(_STRIPS_PER_STEP, len(strips), _STRIPS_PER_STEP)
    ):
        initial_states = np.empty((len(batch), num_candidates, width * width))
        for i, contribution in enumerate(np.tensordot(batch, end_weights, (1, 1))):
            initial_states[i] = transition.reshape(num_candidates, -1)
            transition = zero_summary.handover @ transition
            transition[:, width - end_weights.shape[2] :, 0] += contribution
        state_products += initial_states.transpose(1, 2, 0) @ initial_states.transpose(
            1, 0, 2
        )
        state_value_products += np.tensordot(initial_states, batch, (0, 0))
    return transition, state_products, state_value_products


def _lag_products(paths: np.ndarray, start: int, lags: int) -> np.ndarray:
    """Sum the cross products of all paths at all lags, from position ``start`` onwards.

    Sums are updated incrementally: increasing both lags by one drops the last term and adds an
    earlier one.
    """
    end = paths.shape[-1]

    def sum_products(k: int, m: int, lo: int, hi: int) -> np.ndarray:
        return paths[..., lo - k : hi - k] @ paths[..., lo - m : hi - m].swapaxes(1, 2)

    sums = {}
    for k, m in product(range(lags + 1), repeat=2):
        if m < k:
            sums[k, m] = sums[m, k].swapaxes(1, 2)
        elif k == 0:
            sums[k, m] = sum_products(k, m, start, end)
        else:
            delta = sum_products(k, m, start, start + 1) - sum_products(
                k, m, end, end + 1
            )
            sums[k, m] = sums[k - 1, m - 1] + delta
    return np.block([[sums[k, m] for m in range(lags + 1)] for k in range(lags + 1)])


def _presample_precision(structure: ArmaStructure) -> np.ndarray:
    """Return the inverse covariance of the presample values for each pair of polynomial terms.

    The inverse covariance is quadratic in the AR polynomial (the Gohberg-Semencul formula).
    """
    p = structure.p
    num_presample = structure.p + structure.q
    precision = np.zeros(
        (num_presample + 1, num_presample + 1, structure.width, structure.width)
    )
    for row, column in product(range(num_presample), repeat=2):
        cell = precision[..., structure.inputs + row, structure.inputs + column]
        for k in range(min(row, column) + 1):
            cell[row - k, column - k] += 1
            cell[num_presample - row + k, num_presample - column + k] -= 1
    return precision[: p + 1, : p + 1]


def _minimize(objective, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run damped Newton minimisation on a batch of small problems, accepting only improving steps.

    ``objective(indices, points)`` evaluates several points for each problem in ``indices``.
    Returns the final points and the indices of the problems that did not converge.
    """
    points, dim = start.copy(), start.shape[1]
    stencil = np.array(list(product((-1, 0, 1), repeat=dim))) * _NEWTON_PROBE
    quadratic_terms = (stencil[:, :, None] * stencil[:, None, :] / 2).reshape(
        len(stencil), -1
    )
    derivative_weights = np.linalg.pinv(np.column_stack([stencil, quadratic_terms])).T
    active = np.arange(len(points))
    for _ in range(_NEWTON_STEPS):
        stencil_values = objective(active, points[active, None] + stencil)
        stencil_values[~np.isfinite(stencil_values).all(axis=1)] = 0
        derivatives = (
            stencil_values - stencil_values[:, [len(stencil) // 2]]
        ) @ derivative_weights
        eigvals, eigvecs = np.linalg.eigh(derivatives[:, dim:].reshape(-1, dim, dim))
        descent = -(derivatives[:, None, :dim] @ eigvecs)[:, 0] / np.maximum(
            np.abs(eigvals), 1e-6
        )
        step = (eigvecs @ np.clip(descent, -1, 1)[..., None])[..., 0]
        trials = points[active, None] + _STEP_FRACTIONS[:, None] * step[:, None]
        values = objective(active, trials)
        points[active] = trials[np.arange(len(active)), values.argmin(axis=1)]
        active = active[values.min(axis=1) < values[:, 0] - 1e-4]
        if not len(active):
            break
    return points, active
