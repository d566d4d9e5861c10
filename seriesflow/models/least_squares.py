"""Grouped least squares regression from sufficient statistics aggregated in Spark.

A regression depends on its rows only through their count, sums and cross products. Spark computes
these with partial aggregation before the shuffle, so group size is not a constraint. This leaves
one small linear system per group, which NumPy solves in batches.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.models.arrays import from_matrix, to_matrix, to_vector

MOMENT_COLUMNS = ("_count", "_sums", "_products", "_variance")

# A system scaled to a unit diagonal is considered singular if its minimum eigenvalue is below this.
SINGULARITY_THRESHOLD = 1e-11

# A residual sum of squares below this fraction of the target's sum of squares is rounding error.
_RELATIVE_NOISE_FLOOR = 1e-13


def moment_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build the aggregate expressions consumed by :meth:`Moments.read`.

    ``columns`` must be doubles that are null in the same rows. Variance computed from sums of
    products loses precision when the mean is large. The first column may have a large mean, so its
    variance comes from Spark's numerically stable ``var_pop``.
    """
    sums = ", ".join(f"sum({name})" for name in columns)
    products = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(columns, 2)
    )
    first_col = columns[0]
    exprs = [
        f"count({first_col})",
        f"array({sums})",
        f"array({products})",
        f"var_pop({first_col})",
    ]
    return [F.expr(f"{expr} AS {name}") for expr, name in zip(exprs, MOMENT_COLUMNS)]


class RegressionResult(NamedTuple):
    """Solutions for a batch of groups. The other fields are undefined where ``unique`` is false."""

    unique: np.ndarray
    intercept: np.ndarray
    slopes: np.ndarray
    residual_squares: np.ndarray
    # Variance of each slope per unit of residual variance.
    slope_variance: np.ndarray
    # Minimum eigenvalue of the scaled system. Rounding errors are amplified by roughly its inverse.
    independence: np.ndarray


class Moments(NamedTuple):
    """Row counts, column sums and centred cross products for a batch of groups."""

    count: np.ndarray
    sums: np.ndarray
    scatter: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch) -> "Moments":
        """Read moments from a record batch with the columns from :func:`moment_aggregates`."""
        count = to_vector(batch["_count"])
        sums = to_matrix(batch["_sums"])
        num_cols = sums.shape[1]
        row_idx, col_idx = np.triu_indices(num_cols)
        products = np.empty((len(count), num_cols, num_cols))
        products[:, row_idx, col_idx] = products[:, col_idx, row_idx] = to_matrix(
            batch["_products"]
        )
        safe_count = np.maximum(count, 1)[:, None, None]
        scatter = (safe_count * products - _outer_products(sums)) / safe_count
        scatter[:, 0, 0] = count * to_vector(batch["_variance"])
        return cls(count, sums, scatter)

    def with_row(self, row: np.ndarray, repeats: np.ndarray) -> "Moments":
        """Return the moments after adding ``row`` to each group ``repeats`` times."""
        delta = self.count[:, None] * row - self.sums
        weight = repeats / np.maximum(self.count * (self.count + repeats), 1)
        scatter = self.scatter + weight[:, None, None] * _outer_products(delta)
        return Moments(
            self.count + repeats, self.sums + row * repeats[:, None], scatter
        )

    def regress(
        self, target: np.ndarray, features: np.ndarray, intercept: bool
    ) -> RegressionResult:
        """Regress ``target`` on ``features``, each given as linear weights on the columns."""
        mean = self.sums / np.maximum(self.count, 1)[:, None]
        gram = self.scatter + (
            0 if intercept else self.count[:, None, None] * _outer_products(mean)
        )
        gram = np.where(np.isfinite(gram).all(axis=(1, 2), keepdims=True), gram, 0.0)

        # Scale each feature by the norms of its source columns rather than by its own norm, so a
        # feature that cancels to rounding error stays near zero instead of being amplified.
        magnitude = (
            np.sqrt(np.abs(np.diagonal(gram, axis1=1, axis2=2))) @ np.abs(features).T
        )
        scale = np.where(magnitude > 0, magnitude, 1.0)
        scaled_gram = features @ gram @ features.T / _outer_products(scale)
        min_eigenvalue = np.linalg.eigvalsh(scaled_gram).min(axis=1, initial=1.0)
        has_enough_rows = self.count >= max(len(features) + intercept, 1)
        unique = has_enough_rows & (min_eigenvalue > SINGULARITY_THRESHOLD)

        scaled_gram[~unique] = np.eye(len(features))
        covariance = features @ gram @ target
        slopes = (
            np.linalg.solve(scaled_gram, (covariance / scale)[..., None])[..., 0]
            / scale
        )
        offset = mean @ target - np.sum(mean @ features.T * slopes, axis=1)
        tss = gram @ target @ target
        rss = tss - np.sum(slopes * covariance, axis=1)
        return RegressionResult(
            unique=unique,
            intercept=offset if intercept else np.zeros_like(offset),
            slopes=slopes,
            residual_squares=np.where(rss > _RELATIVE_NOISE_FLOOR * abs(tss), rss, 0.0),
            slope_variance=np.diagonal(np.linalg.inv(scaled_gram), axis1=1, axis2=2)
            / scale**2,
            independence=min_eigenvalue,
        )


def solve_regressions(moments: DataFrame, intercept: bool) -> DataFrame:
    """Regress the last aggregated column on the others for each row of ``moments``.

    The moment columns are replaced by ``fit_rows``, ``intercept``, ``slopes``, ``slope_variance``
    and ``residual_squares``. All but ``fit_rows`` are null where the solution is not unique.
    """
    passthrough_schema = moments.drop(*MOMENT_COLUMNS).schema

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_moments = Moments.read(batch)
            identity = np.eye(batch_moments.sums.shape[1])
            fit = batch_moments.regress(identity[-1], identity[:-1], intercept)
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_schema.names}
                | {
                    "fit_rows": batch["_count"],
                    "intercept": pa.array(fit.intercept, mask=~fit.unique),
                    "slopes": from_matrix(fit.slopes, fit.unique),
                    "slope_variance": from_matrix(fit.slope_variance, fit.unique),
                    "residual_squares": pa.array(
                        fit.residual_squares, mask=~fit.unique
                    ),
                }
            )

    return moments.mapInArrow(
        solve_batches,
        f"{passthrough_schema.toNullable().toDDL()}, fit_rows bigint, intercept double, slopes array<double>, "
        "slope_variance array<double>, residual_squares double",
    )


def _outer_products(rows: np.ndarray) -> np.ndarray:
    return rows[:, :, None] * rows[:, None, :]
