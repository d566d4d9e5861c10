"""Seasonal forecasting using an autoregression on day-over-day differences."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from seriesflow.functions.clock import HOURS_PER_DAY, hour_from_number
from seriesflow.models.forecast import forecast_steps
from seriesflow.models.least_squares import moment_aggregates, solve_regressions
from seriesflow.operators.grid import compute_hourly_means


def forecast_next_season(
    records_df: DataFrame, lags: int = 2, season_length: int = HOURS_PER_DAY
) -> DataFrame:
    """Forecast the ``season_length`` hours after each junction's last observed hour.

    Returns ``(junction, step, date_time, forecast)``. Lags are time-based rather than row-based,
    so an outage does not shift the seasonal cycle. A forecast is null if the hour one season
    earlier has no count. Windows run over hourly means, so each junction's partition size is
    bounded by its time span.
    """
    lag_exprs = {
        f"change_{hours}": _lag_by_hours("change", hours)
        for hours in range(1, lags + 1)
    }
    differenced_df = (
        compute_hourly_means(records_df)
        .withColumn(
            "change", col("vehicles") - _lag_by_hours("vehicles", season_length)
        )
        .withColumns(lag_exprs)
        .withColumn(
            "age", F.max("hour").over(Window.partitionBy("junction")) - col("hour")
        )
    )

    terms = [*lag_exprs, "change"]
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in terms)
    moments_df = differenced_df.groupBy("junction").agg(
        F.max("hour").alias("last_hour"),
        _collect_at_hour_offsets("change", range(lags)).alias("recent"),
        _collect_at_hour_offsets("vehicles", reversed(range(season_length))).alias(
            "last_season"
        ),
        *moment_aggregates([f"IF({is_complete}, {name}, NULL)" for name in terms]),
    )
    models_df = (
        solve_regressions(moments_df, intercept=False)
        .filter("slopes IS NOT NULL")
        .withColumnsRenamed({"intercept": "constant", "slopes": "weights"})
    )
    return forecast_steps(models_df, lags, season_length).select(
        "junction",
        "step",
        hour_from_number(expr("last_hour + step")).alias("date_time"),
        expr("last_season[step - 1] + forecast AS forecast"),
    )


def _lag_by_hours(col_name: str, hours: int) -> Column:
    """Return the value exactly ``hours`` hours earlier at the same junction, or null if missing."""
    lag_window = (
        Window.partitionBy("junction").orderBy("hour").rangeBetween(-hours, -hours)
    )
    return F.max(col_name).over(lag_window)


def _collect_at_hour_offsets(col_name: str, offsets: Iterable[int]) -> Column:
    """Collect the values ``offsets`` hours before the junction's last hour into an array."""
    return array(
        *(expr(f"max(IF(age = {offset}, {col_name}, NULL))") for offset in offsets)
    )
