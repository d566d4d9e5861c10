"""Feature engineering: calendar and lag features, train/validation splits and differencing."""

from pyspark.sql import DataFrame, SparkSession

from seriesflow.operators.differencing import (
    difference,
    difference_with_initial_values,
    integrate,
)
from seriesflow.operators.features import (
    DEFAULT_LAGS,
    add_calendar_features,
    chronological_split,
    build_lag_features,
)
from seriesflow.operators.grid import interpolate_hours
from seriesflow.operators.numbering import POS, lag_column_names
from seriesflow.operators.traffic import BY_JUNCTION, WHOLE_NETWORK, build_record_series
from seriesflow.queries.inputs import load_junction_series, load_network_series
from seriesflow.schemas import RECORD_COLUMNS
from seriesflow.sources.tables import read_table
from seriesflow.sources.versioned import overwrite_table
from seriesflow.workspace import resolve_output_folder, scratch_scope

_JUNCTION_ROW = ("junction", POS, "id", "date_time", "vehicles")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add hour, day of week, month and year columns to each record."""
    return add_calendar_features(read_table(spark, data_dir, "traffic_counts"))


def lag_features_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ten lag features over the whole table, dropping incomplete rows."""
    history = read_table(spark, data_dir, "traffic_counts")
    series = build_record_series(history, WHOLE_NETWORK, RECORD_COLUMNS, DEFAULT_LAGS)
    features = build_lag_features(series, required=["date_time", "junction"])
    return features.select(POS, *RECORD_COLUMNS, *lag_column_names(DEFAULT_LAGS))


def lag_features_by_junction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ten lag features per junction, dropping incomplete rows."""
    history = read_table(spark, data_dir, "traffic_counts").filter(
        "date_time IS NOT NULL"
    )
    features = build_lag_features(
        build_record_series(history, BY_JUNCTION, keep=["id"])
    )
    return features.select(*_JUNCTION_ROW, *lag_column_names(DEFAULT_LAGS))


def chrono_split_network(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the whole history 80/20 chronologically and write it partitioned by subset."""
    with scratch_scope(spark):
        split = chronological_split(
            load_network_series(spark, data_dir, keep=RECORD_COLUMNS)
        )
        df = split.select(POS, *RECORD_COLUMNS, "subset")
        return overwrite_table(
            df, resolve_output_folder(spark, output, "split"), partition_by=["subset"]
        )


def chrono_split_by_junction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split each junction's history 80/20 chronologically and write it partitioned by subset."""
    split = chronological_split(load_junction_series(spark, data_dir, keep=["id"]))
    df = split.select(*_JUNCTION_ROW, "subset")
    return overwrite_table(
        df, resolve_output_folder(spark, output, "split"), partition_by=["subset"]
    )


def difference_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first and second differences of each junction's counts."""
    differences = difference(load_junction_series(spark, data_dir), times=2)
    return differences.select(
        "junction", POS, "date_time", "vehicles", "diff_1", "diff_2"
    )


def restore_levels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each junction's second differences and initial values, then reconstruct its counts."""
    differences = difference_with_initial_values(
        load_junction_series(spark, data_dir), times=2
    )
    stored = overwrite_table(
        differences, resolve_output_folder(spark, output, "differences")
    )
    restored = integrate(stored, BY_JUNCTION, times=2)
    return restored.select("junction", POS, "diff_2", "diff_1", "level")


def running_total_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative sum of all counts in time order (the inverse of differencing)."""
    series = load_network_series(spark, data_dir)
    totals = series.running(series.rows(), {"running_total": "vehicles"})
    return totals.select(POS, "date_time", "vehicles", "running_total")


def hourly_grid_fill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resample each junction's counts to hourly steps, interpolate gaps and write the result."""
    hourly_counts = interpolate_hours(read_table(spark, data_dir, "traffic_counts"))
    return overwrite_table(
        hourly_counts, resolve_output_folder(spark, output, "hourly")
    )
