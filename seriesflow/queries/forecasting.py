"""Queries that fit models and forecast vehicle counts and other keyed series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_from_unix_date, expr, unix_date

from seriesflow.functions.clock import hour_from_number, hour_number
from seriesflow.functions.columns import all_not_null
from seriesflow.functions.numbers import is_finite, array_to_columns
from seriesflow.models.arima import DEFAULT_ORDER, Order
from seriesflow.models.forecast import forecast_hours, forecast_series, hourly_forecast
from seriesflow.models.likelihood import fit_by_likelihood, warn_if_unconverged
from seriesflow.models.seasonal import forecast_next_season
from seriesflow.operators.grid import build_zero_filled_series
from seriesflow.queries.inputs import load_junction_series
from seriesflow.sources.sinks import publish_forecasts
from seriesflow.sources.tables import read_table
from seriesflow.workspace import resolve_output_folder


def forecast_next_day(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast every junction's next 24 hours with ARIMA(2,1,1) and publish them as CSV."""
    forecasts = forecast_hours(load_junction_series(spark, data_dir))
    return publish_forecasts(
        forecasts, resolve_output_folder(spark, output, "forecast"), ["junction"]
    )


def arima_likelihood_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Like :func:`forecast_next_day`, but fit by maximum likelihood and include the coefficients.

    The stored table also includes a ``converged`` flag for each fit.
    """
    models = fit_by_likelihood(load_junction_series(spark, data_dir))
    forecasts = hourly_forecast(models, DEFAULT_ORDER.depth).select(
        "junction",
        "step",
        "date_time",
        "forecast",
        *array_to_columns("ar", DEFAULT_ORDER.p),
        *array_to_columns("ma", DEFAULT_ORDER.q),
        "loglik",
        "converged",
    )
    published = publish_forecasts(
        forecasts, resolve_output_folder(spark, output, "forecast"), ["junction"]
    )
    warn_if_unconverged(published)
    return published.drop("converged")


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each junction's next 24 hours with an AR model on day-over-day differences."""
    return forecast_next_season(read_table(spark, data_dir, "traffic_counts"))


def events_hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 24 hours of event volume per type with ARIMA(2,1,1) on a shared hourly grid."""
    events = read_table(spark, data_dir, "events").filter(
        all_not_null(["ts", "event_type"])
    )
    hour = hour_number(col("ts"))
    first_hour, last_hour = events.agg(F.min(hour), F.max(hour)).first()
    lags = DEFAULT_ORDER.depth
    series = build_zero_filled_series(
        events, ["event_type"], hour, count("*"), lags, first_hour, last_hour
    )
    forecast_time = hour_from_number(expr("last_time + step")).alias("date_time")
    return forecast_series(series).select(
        "event_type", "step", forecast_time, "forecast"
    )


def supplier_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each supplier's daily quantity for 24 days after its last shipment using AR(3)."""
    is_valid = all_not_null(["l_suppkey", "l_shipdate"]) & is_finite("l_quantity")
    line_items = read_table(spark, data_dir, "lineitem").filter(is_valid)
    order = Order(3, 0, 0)
    day = unix_date(col("l_shipdate").cast("date"))
    series = build_zero_filled_series(
        line_items, ["l_suppkey"], day, F.sum("l_quantity"), order.depth
    )
    ship_day = date_from_unix_date(expr("CAST(last_time + step AS int)")).alias(
        "ship_day"
    )
    return forecast_series(series, order).select(
        "l_suppkey", "step", ship_day, "forecast"
    )
