"""Lag features and per-junction models, updated incrementally as records arrive in any order."""

from itertools import combinations_with_replacement, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from seriesflow.functions.columns import all_not_null
from seriesflow.models.least_squares import SINGULARITY_THRESHOLD
from seriesflow.operators.features import DEFAULT_LAGS
from seriesflow.operators.numbering import lag_column_names
from seriesflow.sources.feed import parse_feed_lines
from seriesflow.sources.lines import filter_complete_records
from seriesflow.sources.versioned import StreamTable
from seriesflow.streaming.lagged import SORT_COLUMNS, LagFeatureTable
from seriesflow.streaming.runner import for_each_batch

# z0 is a record's first difference; z1 and z2 are the differences at lags 1 and 2.
_VALUES = ["vehicles", *lag_column_names(3)]
_DIFFERENCES = {
    f"z{lag}": f"CAST({current} AS decimal(10,0)) - {previous}"
    for lag, (current, previous) in enumerate(pairwise(_VALUES))
}

# Sums of products use exact decimals because a late record retracts previously added terms.
_PRODUCTS = {
    f"{a}_{b}": f"{a} * {b}" for a, b in combinations_with_replacement(_DIFFERENCES, 2)
}
_SUMS = ["records", *_PRODUCTS]

_MODEL_SCHEMA = ", ".join(
    [
        "junction bigint, records bigint",
        *(f"{name} decimal(38,0)" for name in _PRODUCTS),
        "ar1 double, ar2 double, next_value double",
    ]
)


def maintain_lag_features(
    lines: DataFrame, output_dir: str, lags: int = DEFAULT_LAGS
) -> DataFrame:
    """Maintain lagged vehicle counts per junction and return records with all ``lags`` present."""
    lag_features = LagFeatureTable(lines.sparkSession, output_dir, lags)
    for_each_batch(
        filter_complete_records(parse_feed_lines(lines)), output_dir, lag_features.add
    )
    return (
        lag_features.table.read()
        .filter(all_not_null(lag_column_names(lags)))
        .select(
            "session_id",
            "line_no",
            "junction",
            "date_time",
            "vehicles",
            *lag_column_names(lags),
        )
    )


def maintain_models(lines: DataFrame, output_dir: str) -> DataFrame:
    """Maintain each junction's ARIMA(2,1,0) coefficients and one-step forecast, ``next_value``.

    The model table stores the regression's sufficient statistics. Each batch adds the new terms of
    the recomputed records and subtracts their old terms, so unaffected history is not reaggregated.
    """
    lag_features = LagFeatureTable(
        lines.sparkSession, output_dir, lags=len(_DIFFERENCES)
    )
    models = StreamTable(
        lines.sparkSession, f"{output_dir}/models", _MODEL_SCHEMA, ["junction"]
    )

    def refit_models(batch_df: DataFrame, label: str) -> None:
        sums = _compute_sum_deltas(*lag_features.add(batch_df, label))
        if models.current():
            stored_sums = models.read().select(
                "junction", struct(*_SUMS).alias("stored")
            )
            sums = sums.join(stored_sums, "junction", "left").withColumns(
                {name: F.expr(f"{name} + coalesce(stored.{name}, 0)") for name in _SUMS}
            )
        models.add(_solve_normal_equations(sums), label)

    for_each_batch(
        filter_complete_records(parse_feed_lines(lines)), output_dir, refit_models
    )
    return models.read().drop(*_PRODUCTS)


def _compute_sum_deltas(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compute the change in each sum and the ``last`` record for every affected junction."""
    signed_df = after_df.withColumn("sign", lit(1)).unionByName(
        before_df.withColumn("sign", lit(-1))
    )
    product_sums = (
        F.expr(f"sum(IF(z2 IS NULL, 0, sign * {product})) AS {name}")
        for name, product in _PRODUCTS.items()
    )
    last_record = F.max(struct("sign", *SORT_COLUMNS, "z0", "z1")).alias("last")
    return (
        signed_df.withColumns(
            {name: F.expr(expr) for name, expr in _DIFFERENCES.items()}
        )
        .groupBy("junction")
        .agg(F.sum("sign").alias("records"), *product_sums, last_record)
    )


def _solve_normal_equations(sums: DataFrame) -> DataFrame:
    """Solve each junction's two normal equations by Cramer's rule."""
    _, z01, z02, z11, z12, z22 = (col(name).cast("double") for name in _PRODUCTS)
    determinant = z11 * z22 - z12 * z12
    is_nonsingular = determinant > SINGULARITY_THRESHOLD * z11 * z22
    coefficients = {
        "ar1": when(is_nonsingular, (z01 * z22 - z02 * z12) / determinant),
        "ar2": when(is_nonsingular, (z02 * z11 - z01 * z12) / determinant),
    }
    next_value = F.expr("last.vehicles + ar1 * last.z0 + ar2 * last.z1 AS next_value")
    return sums.withColumns(coefficients).select(
        "junction", *_SUMS, *coefficients, next_value
    )
