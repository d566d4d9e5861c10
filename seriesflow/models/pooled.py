"""Pooled models trained across all series on lag and calendar features."""

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seriesflow.models.arrays import to_vector
from seriesflow.models.lag_basis import fit_autoregression, basis_terms
from seriesflow.models.least_squares import Moments, moment_aggregates
from seriesflow.models.mllib import FEATURES, condense, fit_stages
from seriesflow.operators.features import (
    DEFAULT_LAGS,
    HoldoutSplit,
    add_calendar_features,
)
from seriesflow.operators.numbering import POS, lag_column_names
from seriesflow.operators.series import Series

# Calendar levels encoded as indicator variables. Hour 0 and Sunday are the reference levels.
CALENDAR_LEVELS = {"hour": range(1, 24), "dayofweek": range(2, 8)}

_INDICATORS = [
    (field, level) for field, levels in CALENDAR_LEVELS.items() for level in levels
]

# (period, number of Fourier harmonics) for each calendar cycle in the next-value model.
_CYCLES = {"hour": (24, 4), "dayofweek": (7, 1), "month": (12, 1)}

# Deviations from the recent level are clipped to this multiple of `swing`, the recent range. The
# minimum swing prevents a stuck detector from dominating the sample weights.
_CLIP_SWINGS = 3
_LEAST_SWING = 2

# Minimal L2 regularization to keep the regression solvable when calendar terms are collinear.
_RIDGE = 1e-4


def build_feature_rows(series: Series, lags: int = DEFAULT_LAGS) -> DataFrame:
    """Build lag and calendar features for rows with at least ``lags`` preceding values."""
    return add_calendar_features(series.rows(lags).filter(col(POS) > lags), series.time)


def regress_on_lags_and_calendar(series: Series, lags: int = DEFAULT_LAGS) -> DataFrame:
    """Fit a pooled least-squares regression on lags and calendar indicators.

    Returns ``(term, coefficient, fit_rows)``, or no rows if the solution is not unique.

    Indicators are constant within each hour of the week. Aggregating only the lag columns per
    hour gives the same normal equations as aggregating all terms, with a twelfth of the products.
    """
    terms = [
        "intercept",
        *lag_column_names(lags),
        *(f"{field}_{level}" for field, level in _INDICATORS),
    ]

    def solve(table: pa.Table) -> pa.Table:
        batch = table.combine_chunks().to_batches()[0]
        indicators = np.column_stack(
            [to_vector(batch[field]) == level for field, level in _INDICATORS]
        )
        pooled_moments = _pool_moments(Moments.read(batch), indicators)
        fit = fit_autoregression(pooled_moments, lags, p=lags, d=0, intercept=True)
        coefficients = {
            "term": terms,
            "coefficient": np.append(fit.intercept, fit.slopes),
            "fit_rows": np.full(len(terms), pooled_moments.count[0], np.int64),
        }
        return pa.table(coefficients).slice(0, len(terms) if fit.unique[0] else 0)

    moment_aggs = moment_aggregates(basis_terms(series, lags))
    moments_df = (
        build_feature_rows(series, lags).groupBy(*CALENDAR_LEVELS).agg(*moment_aggs)
    )
    schema = "term string, coefficient double, fit_rows bigint"
    return moments_df.groupBy().applyInArrow(solve, schema)


def split_feature_rows(
    series: Series, holdout: HoldoutSplit
) -> tuple[DataFrame, DataFrame]:
    """Build features with ``holdout.warm_up`` lags and split into training and validation sets."""
    features_df = build_feature_rows(series, holdout.warm_up)
    is_train = col(POS) <= holdout.last_train_pos
    return features_df.filter(is_train), features_df.filter(~is_train)


def train_next_value_model(
    train: DataFrame, value_col: str, lags: int = DEFAULT_LAGS
) -> PipelineModel:
    """Train a pipeline that adds a ``prediction`` of ``value_col``.

    Expects the output of :func:`build_feature_rows`. Series of very different scales share the
    model, so it learns the change from a row's recent median (``level``), with calendar effects
    and sample weights scaled by its recent range (``swing``). Changes are clipped so that a spike
    or faulty reading neither skews the fit nor propagates to later predictions. If the training
    set is empty, the model predicts ``level``.
    """
    lag_cols = lag_column_names(lags)
    feature_exprs = {f"{name}_change": _clipped_change(name) for name in lag_cols}
    feature_exprs |= {
        f"{field}_{trig_fn}_{k}": f"swing * {trig_fn}(2 * pi() * {k} * {field} / {period})"
        for field, (period, harmonics) in _CYCLES.items()
        for k in range(1, harmonics + 1)
        for trig_fn in ("sin", "cos")
    }
    features_sql = ", ".join(
        f"{expr} AS {name}" for name, expr in feature_exprs.items()
    )
    feature_stage = SQLTransformer(
        statement=f"SELECT *, {features_sql} FROM ({_level_and_range_sql(lag_cols)})"
    )
    assembler = VectorAssembler(inputCols=[*feature_exprs, "year"], outputCol=FEATURES)
    labeled_df = feature_stage.transform(train).selectExpr(
        *assembler.getInputCols(),
        f"{_clipped_change(value_col)} AS label",
        "1 / swing AS weight",
    )
    regressor = LinearRegression(
        weightCol="weight", predictionCol="change", regParam=_RIDGE, solver="normal"
    )
    model = fit_stages([regressor], assembler.transform(condense(labeled_df, "weight")))
    fitted_stages, prediction_sql = (
        (model.stages, "level + change") if model else ([], "level")
    )
    prediction_stage = SQLTransformer(
        statement=f"SELECT *, {prediction_sql} AS prediction FROM __THIS__"
    )
    return PipelineModel([feature_stage, assembler, *fitted_stages, prediction_stage])


def _level_and_range_sql(lags: list[str]) -> str:
    """Build SQL adding ``level`` (median of lags 1-3) and ``swing`` (padded trimmed lag range)."""

    def order_statistic_sql(columns: list[str], index: int) -> str:
        return f"CAST(sort_array(array({', '.join(columns)}))[{index}] AS double)"

    recent_lags, trim = lags[:3], int(len(lags) > 3)
    return (
        f"SELECT *, {order_statistic_sql(recent_lags, len(recent_lags) // 2)} AS level, "
        f"{order_statistic_sql(lags, len(lags) - 1 - trim)} - {order_statistic_sql(lags, trim)} + {_LEAST_SWING} AS swing "
        "FROM __THIS__"
    )


def _clipped_change(name: str) -> str:
    return f"greatest(least({name} - level, {_CLIP_SWINGS} * swing), -{_CLIP_SWINGS} * swing)"


def _pool_moments(group_moments: Moments, constants: np.ndarray) -> Moments:
    """Pool per-group moments, appending ``constants`` as columns constant within each group."""
    means = np.column_stack(
        [group_moments.sums / group_moments.count[:, None], constants]
    )
    count = group_moments.count.sum()
    sums = group_moments.count @ means
    deviations = means - sums / count
    scatter = deviations.T @ (group_moments.count[:, None] * deviations)
    num_cols = group_moments.sums.shape[1]
    scatter[:num_cols, :num_cols] += group_moments.scatter.sum(axis=0)
    return Moments(count[None], sums[None], scatter[None])
