"""Diagnostics for ARIMA order selection and residual analysis."""

from pyspark.sql import DataFrame, SparkSession

from seriesflow.models.arima import Order
from seriesflow.models.diagnostics import (
    autocorrelations,
    dickey_fuller,
    find_anomalies,
    ljung_box,
)
from seriesflow.operators.numbering import POS
from seriesflow.queries.inputs import load_junction_series


def autocorrelation_by_junction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each junction's autocorrelations up to lag 24, before and after differencing."""
    return autocorrelations(load_junction_series(spark, data_dir))


def unit_root_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test per junction to check if differencing is needed."""
    return dickey_fuller(load_junction_series(spark, data_dir))


def residual_whiteness_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Ljung-Box test for autocorrelation in each junction's ARIMA(2,1,1) residuals."""
    return ljung_box(load_junction_series(spark, data_dir))


def residual_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies, such as spikes and failed readings, from per-junction AR(3) residuals."""
    return find_anomalies(
        load_junction_series(spark, data_dir), Order(3, 0, 0)
    ).selectExpr(
        "junction", POS, "date_time", "vehicles", "prediction AS expected", "score"
    )
