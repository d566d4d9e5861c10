"""Coarse-to-fine grid search for moving-average (MA) coefficients.

The search state is a pandas DataFrame with one row per series, updated once per pass. The search
reads only summaries of the data, so they can come from a single task or a distributed Spark job.
"""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd

from seriesflow.models.arima import Order
from seriesflow.models.gaussian import (
    ArmaStructure,
    Summary,
    conditional_profile,
    exact_profile,
    lag_polynomial,
)
from seriesflow.models.lag_basis import level_weights

# Conditional fits ignore presample values, so the MA must be invertible for their effect to decay.
MAX_CONDITIONAL_MA = 0.999

# A search converges once its grid spacing falls below MIN_GRID_SPACING. Searches still active
# after MAX_PASSES are reported as not converged.
MIN_GRID_SPACING = 1e-3
MAX_PASSES = 200

# Deviances within this tolerance differ only by rounding error and are treated as ties.
_TIE_TOLERANCE = 1e-7

# Schemas for each series' search state and its best fit so far.
STATE_FIELDS = {
    "ma_angles": "array<double>",
    "ar_angles": "array<double>",
    "spacing": "double",
}
FIT_FIELDS = {
    "fit_rows": "bigint",
    "ar": "array<double>",
    "ma": "array<double>",
    "mse": "double",
    "loglik": "double",
    "constant": "double",
    "weights": "array<double>",
    "pending": "array<double>",
    "converged": "boolean",
}


class MaGridSearch(NamedTuple):
    """Grid search for one ARIMA order, using ``exact`` likelihood or conditional least squares.

    The grid is defined over angles whose sines determine the coefficients, so it is densest near
    -1 and 1, where the objective changes fastest.
    """

    order: Order
    exact: bool

    @property
    def structure(self) -> ArmaStructure:
        """The ARMA structure of the differenced series."""
        return ArmaStructure(self.order.p, self.order.q, has_mean=self.order.d == 0)

    @property
    def reach(self) -> int:
        """Number of grid points on each side of the centre, also used as the refinement factor.

        A finer grid needs fewer passes and separates local optima better, so it is as fine as the
        evaluation cost allows.
        """
        if self.order.q > 1:
            return 4
        return 8 if self.exact else 20

    @property
    def offsets(self) -> np.ndarray:
        """Grid offsets in units of the spacing, nearest first so that ties favour the centre."""
        points = product(range(-self.reach, self.reach + 1), repeat=self.order.q)
        return np.array(
            sorted(points, key=lambda point: sum(map(abs, point))), dtype=float
        )

    @property
    def start(self) -> dict[str, object]:
        """The initial search state, with a grid covering the full coefficient range."""
        p, _, q = self.order
        return {
            "ma_angles": [0.0] * q,
            "ar_angles": [0.0] * p,
            "spacing": np.pi / 2 / self.reach,
        }

    def candidates(self, state: pd.DataFrame) -> np.ndarray:
        """Return the candidate MA coefficients on each series' grid."""
        limit = 1.0 if self.exact else MAX_CONDITIONAL_MA
        return lag_polynomial(-limit * np.sin(self._angles(state)))[..., 1:]

    def advance(
        self, state: pd.DataFrame, summaries: Sequence[Summary]
    ) -> pd.DataFrame:
        """Recentre each grid on its best candidate; refine it unless that is a boundary point."""
        structure, offsets = self.structure, self.offsets
        count = state["fit_rows"].to_numpy(dtype=float)
        spacing = state["spacing"].to_numpy()
        profiles = (exact_profile if self.exact else conditional_profile)(
            np.concatenate([summary.products for summary in summaries]),
            count.repeat(len(offsets)),
            structure,
            np.stack(state["ar_angles"].to_list()).repeat(len(offsets), axis=0),
        )
        series_idx = np.arange(len(state))
        deviance = profiles.deviance.reshape(len(state), -1)
        best_idx = np.argmax(
            deviance <= deviance.min(axis=1, keepdims=True) + _TIE_TOLERANCE, axis=1
        )
        best_fit = profiles.take(series_idx * len(offsets) + best_idx)
        ar = -best_fit.shock_weights[:, 1:, 0]
        ma = self.candidates(state)[series_idx, best_idx]
        transitions = np.stack(
            [summary.handover[i] for summary, i in zip(summaries, best_idx)]
        )

        # The initial grid covers the full range, so it is refined even for a boundary point.
        on_boundary = (np.abs(offsets[best_idx]) == self.reach).any(axis=1)
        refinement_factor = np.where(
            on_boundary & (spacing < self.start["spacing"]), 1, self.reach
        )
        next_spacing = spacing / refinement_factor if structure.q else 0.0
        return state.assign(
            ma_angles=list(self._angles(state)[series_idx, best_idx]),
            ar_angles=list(best_fit.ar_angles),
            spacing=next_spacing,
            converged=best_fit.converged & (next_spacing < MIN_GRID_SPACING),
            ar=list(ar),
            ma=list(ma),
            mse=best_fit.squares / count,
            loglik=-(best_fit.deviance + count * (1 + np.log(2 * np.pi))) / 2,
            constant=(
                -best_fit.shock_weights[:, :, 1].sum(axis=1)
                if structure.has_mean
                else 0.0
            ),
            weights=list(level_weights(ar, self.order.d)),
            pending=list(self._pending(ma, best_fit.shock_weights, transitions)),
        )

    def _angles(self, state: pd.DataFrame) -> np.ndarray:
        spacing = state["spacing"].to_numpy()[:, None, None]
        return np.stack(state["ma_angles"].to_list())[:, None] + spacing * self.offsets

    def _pending(
        self, ma: np.ndarray, weights: np.ndarray, transitions: np.ndarray
    ) -> np.ndarray:
        """Return the contribution of each series' latest innovations to its next q values."""
        p, _, q = self.order
        last_values = transitions[:, self.structure.inputs :]
        pending = np.zeros_like(ma)
        for lag in range(q):
            innovation = np.sum(
                weights * last_values[:, lag : lag + p + 1], axis=(1, 2)
            )
            pending[:, : q - lag] += ma[:, lag:] * innovation[:, None]
        return pending
