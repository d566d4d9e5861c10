"""Resampling to regular time grids: hourly means, gap detection and gap filling.

Rows are first aggregated to one per key and period, so the size of each window partition is
bounded by the key's time span rather than its input row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    row_number,
    when,
)

from seriesflow.functions.clock import hour_from_number, hour_number
from seriesflow.functions.columns import quote_identifiers
from seriesflow.operators.ranges import explode_range
from seriesflow.operators.series import SKIPPED_ZEROS, Series, order_series
from seriesflow.operators.traffic import filter_valid_counts


def compute_hourly_means(records_df: DataFrame) -> DataFrame:
    """Return mean counts as ``(junction, hour, readings, vehicles)`` for each hour with data."""
    return (
        filter_valid_counts(records_df)
        .groupBy("junction", hour_number(col("date_time")).alias("hour"))
        .agg(count("*").alias("readings"), avg("vehicles").alias("vehicles"))
    )


def find_gaps(records_df: DataFrame) -> DataFrame:
    """Return each run of missing hours between two observed hours of a junction."""
    next_hour = lead("hour").over(Window.partitionBy("junction").orderBy("hour"))
    return (
        compute_hourly_means(records_df)
        .withColumn("hours", next_hour - col("hour") - 1)
        .filter("hours > 0")
        .select(
            "junction",
            hour_from_number(expr("hour + 1")).alias("first_missing"),
            hour_from_number(expr("hour + hours")).alias("last_missing"),
            "hours",
        )
    )


def interpolate_hours(records_df: DataFrame) -> DataFrame:
    """Return one row per junction and hour, filling missing hours by linear interpolation."""
    window = Window.partitionBy("junction").orderBy("hour")
    spans_df = compute_hourly_means(records_df).withColumns(
        {
            "span": coalesce(lead("hour").over(window) - col("hour"), lit(1)),
            "rise": lead("vehicles").over(window) - col("vehicles"),
        }
    )
    return explode_range(spans_df, "ahead", lit(0), col("span") - 1).select(
        "junction",
        hour_from_number(expr("hour + ahead")).alias("hour_start"),
        expr("IF(ahead = 0, readings, 0) AS readings"),
        expr("IF(ahead = 0, vehicles, vehicles + rise * ahead / span) AS vehicles"),
    )


def build_zero_filled_series(
    df: DataFrame,
    keys: Sequence[str],
    period: Column,
    agg_expr: Column,
    lags: int,
    start_period: int | None = None,
    end_period: int | None = None,
) -> Series:
    """Compute ``agg_expr`` per key and integer ``period``, filling empty periods with 0.

    Series run from ``start_period`` to ``end_period``, by default each key's first and last period.
    After ``lags`` periods, a run of zeros only repeats the same lag vector, so those rows are
    counted in ``skipped_zeros`` instead of generated. Cost is therefore independent of gap length.
    """
    totals_df = df.groupBy(*keys, period.cast("bigint").alias("own")).agg(
        agg_expr.alias("total")
    )
    window = Window.partitionBy(*keys).orderBy("own")
    current_period = col("own")
    gap_before = coalesce(
        when(row_number().over(window) == 1, current_period - start_period), lit(0)
    )
    gap_after = (
        coalesce(lead(current_period).over(window) - 1, lit(end_period), current_period)
        - current_period
    )
    # Generate the last zeros of the gap after each total so the series ends on the correct period.
    offsets = expr(f"explode(sequence(-least(before, {lags}), least(after, {lags})))")
    skipped_count = f"greatest(before - {lags}, 0) + greatest(after - {lags}, 0)"
    filled_df = (
        totals_df.withColumns({"before": gap_before, "after": gap_after})
        .withColumn("place", offsets)
        .selectExpr(
            *quote_identifiers(keys),
            f"own + place + IF(place > 0, greatest(after - {lags}, 0), 0) AS period",
            "IF(place = 0, total, 0) AS total",
            f"IF(place = 0, {skipped_count}, 0) AS {SKIPPED_ZEROS}",
        )
    )
    return order_series(
        filled_df, keys, ["period"], "total", [SKIPPED_ZEROS], sized_by=df
    )
