"""Model training on historical counts."""

from pyspark.sql import Column, DataFrame, SparkSession

from seriesflow.functions.numbers import array_to_columns
from seriesflow.models.arima import (
    DEFAULT_ORDER,
    Order,
    design_matrix,
    feature_names,
    fit_arima,
    in_sample_residuals,
)
from seriesflow.models.likelihood import fit_by_squared_shocks, warn_if_unconverged
from seriesflow.models.mllib import FEATURES, assemble_features, save_model
from seriesflow.models.pooled import (
    regress_on_lags_and_calendar,
    split_feature_rows,
    train_next_value_model,
)
from seriesflow.operators.features import HoldoutSplit
from seriesflow.operators.numbering import POS
from seriesflow.queries.inputs import load_junction_series, load_network_series
from seriesflow.sources.versioned import overwrite_table
from seriesflow.workspace import resolve_output_folder


def ar_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each junction's innovations as the AR(2) residuals of its differenced series."""
    return in_sample_residuals(
        load_junction_series(spark, data_dir), Order(2, 1, 0)
    ).selectExpr(
        "junction",
        POS,
        "CAST(vehicles AS bigint) - lag_1 AS z",
        "prediction - lag_1 AS fitted",
        "residual",
    )


def arima_design_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each junction's ARIMA(2,1,1) design matrix, with a feature vector for MLlib."""
    feature_cols = feature_names(DEFAULT_ORDER)
    design = design_matrix(load_junction_series(spark, data_dir))
    assembled = assemble_features(
        design.select("junction", POS, "date_time", *feature_cols, "target"),
        feature_cols,
    )
    return overwrite_table(
        assembled, resolve_output_folder(spark, output, "design")
    ).drop(FEATURES)


def arima_fit_by_junction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save an ARIMA(2,1,1) model per junction, reporting failed fits in ``status``."""
    models = fit_arima(load_junction_series(spark, data_dir)).select(
        "junction",
        "status",
        "fit_rows",
        "intercept",
        *_coefficient_columns(DEFAULT_ORDER)
    )
    return overwrite_table(models, resolve_output_folder(spark, output, "models"))


def arima_fit_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ARIMA(2,1,1) to the full history as a single network-wide series."""
    return fit_arima(
        load_network_series(spark, data_dir, lags=DEFAULT_ORDER.depth)
    ).select("status", "fit_rows", "intercept", *_coefficient_columns(DEFAULT_ORDER))


def arima_iterated_fit_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ARIMA(2,1,1) to the network-wide series by iteratively minimizing squared innovations."""
    model = fit_by_squared_shocks(load_network_series(spark, data_dir))
    warn_if_unconverged(model)
    return model.select("fit_rows", *_coefficient_columns(DEFAULT_ORDER), "mse")


def lag_calendar_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a pooled regression of counts on lags, hour and day of week."""
    return regress_on_lags_and_calendar(load_junction_series(spark, data_dir))


def next_value_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a pooled model for all junctions and return one-step holdout predictions."""
    train, validation = split_feature_rows(
        load_junction_series(spark, data_dir), HoldoutSplit()
    )
    model = train_next_value_model(train, "vehicles")
    save_model(spark, model, resolve_output_folder(spark, output, "next-value-model"))
    return model.transform(validation).selectExpr(
        "junction", POS, "vehicles AS actual", "lag_1 AS naive", "prediction"
    )


def _coefficient_columns(order: Order) -> list[Column]:
    return [*array_to_columns("ar", order.p), *array_to_columns("ma", order.q)]
