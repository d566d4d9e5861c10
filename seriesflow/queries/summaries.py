"""Summary statistics and data quality checks for profiling the history before training."""

from pyspark.sql import DataFrame, SparkSession

from seriesflow.operators.grid import find_gaps
from seriesflow.operators.summaries import (
    count_quality_issues,
    estimate_split_time,
    compute_weekly_profile,
    summarize_days_approx,
    summarize,
    summarize_junctions,
)
from seriesflow.sources.tables import read_table


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the record count, time range, junction count and vehicle statistics."""
    return summarize(read_table(spark, data_dir, "traffic_counts"))


def junction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each junction's series, including the time and value at its forecast origin."""
    return summarize_junctions(read_table(spark, data_dir, "traffic_counts"))


def record_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues per junction that would drop or distort training rows."""
    return count_quality_issues(read_table(spark, data_dir, "traffic_counts"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each junction's hourly data, which row-based lags silently skip."""
    return find_gaps(read_table(spark, data_dir, "traffic_counts"))


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each junction's counts by day of week and hour."""
    return compute_weekly_profile(read_table(spark, data_dir, "traffic_counts"))


def approx_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts with approximate distinct junctions, ids and vehicle quantiles."""
    return summarize_days_approx(read_table(spark, data_dir, "traffic_counts"))


def approx_split_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cutoff timestamp for an 80/20 split without sorting the history."""
    return estimate_split_time(read_table(spark, data_dir, "traffic_counts"))
