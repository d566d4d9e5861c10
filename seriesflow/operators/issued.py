"""Select the latest forecasts from previous runs and evaluate their accuracy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lit,
    max_by,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
)

from seriesflow.functions.clock import (
    SECONDS_PER_HOUR,
    hour_from_number,
    hour_number,
    seconds_between,
)
from seriesflow.functions.numbers import is_finite
from seriesflow.operators.grid import compute_hourly_means
from seriesflow.operators.skew import Lookup
from seriesflow.operators.summaries import QUANTILE_ACCURACY


def get_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the rows with a finite forecast, deduplicated in case a file was loaded twice."""
    return forecasts.filter(is_finite("forecast")).distinct()


def get_latest_run(forecasts: DataFrame) -> DataFrame:
    """Return the distinct rows of each junction's latest run, even those without a forecast."""
    latest_runs = Lookup(
        forecasts.groupBy("junction").agg(F.max("issued_at").alias("last")),
        ["junction"],
    )
    return (
        latest_runs.join(forecasts)
        .filter("issued_at = last")
        .select(*forecasts.columns)
        .distinct()
    )


def get_latest_per_timestamp(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast and the version count per junction and timestamp.

    Expects the output of :func:`get_valid_forecasts`.
    """
    return forecasts.groupBy("junction", "date_time").agg(
        max_by("forecast", "issued_at").alias("forecast"),
        F.max("issued_at").alias("issued_at"),
        count("*").alias("versions"),
    )


def get_latest_per_hour(forecasts: DataFrame) -> DataFrame:
    """Return the latest valid forecast for each clock hour as ``(junction, hour, forecast)``."""
    return (
        forecasts.filter(is_finite("forecast"))
        .groupBy("junction", hour_number(col("date_time")).alias("hour"))
        .agg(
            F.max(struct("issued_at", "date_time", "forecast"))["forecast"].alias(
                "forecast"
            )
        )
    )


def union_actuals_and_forecasts(
    actuals: DataFrame, forecasts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union actuals and forecasts into a long-format ``(keys, date_time, kind, value)`` table."""
    common_cols = [*keys, "date_time"]
    labeled_actuals = actuals.selectExpr(
        *common_cols, "'actual' AS kind", "CAST(vehicles AS double) AS value"
    )
    return labeled_actuals.union(
        forecasts.selectExpr(*common_cols, "'forecast'", "forecast")
    )


def compute_forecast_errors(forecasts: DataFrame, records: DataFrame) -> DataFrame:
    """Return valid forecasts with ``lead_hours``, ``actual`` and ``error`` (forecast - actual).

    The actual is the junction's mean count in that clock hour, or null if there is none. Forecasts
    span days while the history spans years, so the history is filtered to the forecast time range
    before it is aggregated and shuffled.
    """
    timestamp = col("date_time")
    hour = hour_number(timestamp)
    start_hour, end_hour = forecasts.agg(F.min(hour), F.max(hour) + 1).first()
    start, end = (
        hour_from_number(lit(bound).cast("bigint")) for bound in (start_hour, end_hour)
    )
    actuals = compute_hourly_means(
        records.filter((timestamp >= start) & (timestamp < end))
    )
    lead_hours = seconds_between(col("issued_at"), timestamp) / SECONDS_PER_HOUR
    return (
        get_valid_forecasts(forecasts)
        .withColumn("hour", hour)
        .join(
            actuals.withColumnRenamed("vehicles", "actual"),
            ["junction", "hour"],
            "left",
        )
        .select(
            *forecasts.columns,
            ceil(lead_hours).cast("bigint").alias("lead_hours"),
            "actual",
            expr("forecast - actual AS error"),
        )
    )


def aggregate_errors_by_run(errors: DataFrame) -> DataFrame:
    """Compute the forecast count, the count matched to an actual and MAE per run and junction."""
    return errors.groupBy("issued_at", "junction").agg(
        count("*").alias("forecasts"),
        count("error").alias("matched"),
        avg(F.abs("error")).alias("mae"),
    )


def aggregate_errors_by_horizon(errors: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE per forecast horizon (``lead_hours``)."""
    return (
        _filter_with_actuals(errors)
        .groupBy("lead_hours")
        .agg(
            count("*").alias("pairs"),
            avg("error").alias("bias"),
            avg(F.abs("error")).alias("mae"),
            expr("sqrt(avg(error * error)) AS rmse"),
        )
    )


def compute_error_quantiles(errors: DataFrame) -> DataFrame:
    """Compute approximate 5%, 50% and 95% error quantiles per forecast horizon."""
    quantiles = percentile_approx("error", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (
        _filter_with_actuals(errors)
        .groupBy("lead_hours")
        .agg(
            count("*").alias("pairs"),
            quantiles[0].alias("p05"),
            quantiles[1].alias("p50"),
            quantiles[2].alias("p95"),
        )
    )


def rank_junctions_by_error(errors: DataFrame, places: int) -> DataFrame:
    """Return the ``places`` junctions with the highest MAE, with their rank in ``place``.

    MAE is compared at six decimals so that floating-point summation order cannot affect the rank.
    """
    sort_key = (-F.round("mae", 6)).alias("rank")
    return (
        _filter_with_actuals(errors)
        .groupBy("junction")
        .agg(
            count("*").alias("pairs"),
            avg(F.abs("error")).alias("mae"),
            avg("actual").alias("mean_actual"),
        )
        .select(
            struct(sort_key, "junction", "pairs", "mae", "mean_actual").alias("entry")
        )
        .orderBy("entry")
        .limit(places)
        .agg(sort_array(collect_list("entry")).alias("entries"))
        .select(posexplode("entries").alias("index", "entry"))
        .selectExpr("index + 1 AS place", "entry.*")
        .drop("rank")
    )


def _filter_with_actuals(errors: DataFrame) -> DataFrame:
    return errors.filter(isnotnull("actual"))
