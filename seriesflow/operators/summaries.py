"""Summary statistics and data quality metrics for vehicle count records.

All aggregations use partial aggregation before the shuffle, so a hot junction does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
    xxhash64,
)

from seriesflow.operators.features import DEFAULT_TRAIN_RATIO, add_calendar_features
from seriesflow.operators.traffic import WHOLE_NETWORK, filter_valid_counts
from seriesflow.schemas import RECORD_COLUMNS

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def compute_partial_summary(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute mergeable partial aggregates per group and junction. Supports streaming input.

    Grouping by junction lets the merge step get the exact distinct junction count with a plain count.
    """
    return records.groupBy(*by, "junction").agg(
        count("*").alias("records"),
        F.min("date_time").alias("first_time"),
        F.max("date_time").alias("last_time"),
        F.min("vehicles").alias("min_vehicles"),
        F.max("vehicles").alias("max_vehicles"),
        F.sum("vehicles").alias("total"),
        count("vehicles").alias("counted"),
    )


def merge_partial_summaries(
    partial_summaries: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Merge the output of :func:`compute_partial_summary` into one row per group."""
    return partial_summaries.groupBy(*by).agg(
        coalesce(F.sum("records"), lit(0)).alias("records"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        count("junction").alias("junctions"),
        F.min("min_vehicles").alias("min_vehicles"),
        try_divide(F.sum("total"), F.sum("counted")).alias("mean_vehicles"),
        F.max("max_vehicles").alias("max_vehicles"),
    )


def summarize(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row count, time range, junction count and vehicle statistics per group.

    Each metric ignores nulls in its own input column.
    """
    return merge_partial_summaries(compute_partial_summary(records, by), by)


def summarize_junctions(records: DataFrame) -> DataFrame:
    """Compute summary statistics per junction, including its latest timestamp and value."""
    return (
        filter_valid_counts(records)
        .groupBy("junction")
        .agg(
            count("*").alias("records"),
            F.min("date_time").alias("first_time"),
            F.max("date_time").alias("last_time"),
            F.min("vehicles").alias("min_vehicles"),
            avg("vehicles").alias("mean_vehicles"),
            F.max("vehicles").alias("max_vehicles"),
            F.max(struct("date_time", "id", "vehicles"))["vehicles"].alias(
                "last_vehicles"
            ),
        )
    )


def compute_weekly_profile(records: DataFrame) -> DataFrame:
    """Aggregate counts by junction, weekday and hour, with their ``ratio`` to the junction mean."""
    hourly_stats = (
        add_calendar_features(filter_valid_counts(records))
        .groupBy("junction", "dayofweek", "hour")
        .agg(
            count("*").alias("readings"),
            F.sum("vehicles").alias("total"),
            F.max("vehicles").alias("max_vehicles"),
        )
    )
    junction_window = Window.partitionBy("junction")
    hourly_mean = col("total") / col("readings")
    junction_mean = F.sum("total").over(junction_window) / F.sum("readings").over(
        junction_window
    )
    return hourly_stats.select(
        "junction",
        "dayofweek",
        "hour",
        "readings",
        hourly_mean.alias("mean_vehicles"),
        "max_vehicles",
        try_divide(hourly_mean, junction_mean).alias("ratio"),
    )


def count_quality_issues(records: DataFrame) -> DataFrame:
    """Count nulls, negative counts, duplicate rows and ids with conflicting rows per junction."""
    metric_conditions = {
        "records": "true",
        "null_ids": "id IS NULL",
        "null_times": "date_time IS NULL",
        "null_counts": "vehicles IS NULL",
        "negative_counts": "vehicles < 0",
    }
    per_row = records.groupBy(*RECORD_COLUMNS).agg(count("*").alias("copies"))
    per_id = per_row.groupBy("junction", "id").agg(
        count("*").alias("variants"),
        *(
            expr(f"sum(IF({condition}, copies, 0)) AS {name}")
            for name, condition in metric_conditions.items()
        ),
    )
    return per_id.groupBy("junction").agg(
        *(F.sum(name).alias(name) for name in metric_conditions),
        expr("sum(records - variants) AS repeats"),
        expr("count_if(id IS NOT NULL AND variants > 1) AS conflicting_ids"),
    )


def summarize_days_approx(records: DataFrame) -> DataFrame:
    """Compute exact daily row counts, with approximate distinct junctions, ids and count quantiles."""

    def approx_distinct(col_name: str):
        # Hash first so that an empty id is counted; the sketch skips empty strings.
        hashed = when(isnotnull(col_name), xxhash64(col_name))
        return hll_sketch_estimate(hll_sketch_agg(hashed, _SKETCH_BITS))

    quantiles = percentile_approx("vehicles", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        records.filter(isnotnull("date_time"))
        .groupBy(col("date_time").cast("date").alias("day"))
        .agg(
            count("*").alias("records"),
            approx_distinct("junction").alias("junctions"),
            approx_distinct("id").alias("ids"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p95"),
        )
    )


def estimate_split_time(
    records: DataFrame, train_ratio: float = DEFAULT_TRAIN_RATIO
) -> DataFrame:
    """Estimate the cutoff time for ``train_ratio``, with exact train and validation row counts.

    Uses two scans and no sort: a quantile sketch finds the cutoff, then each split is counted.
    """
    timestamps = filter_valid_counts(records, WHOLE_NETWORK).select("date_time")
    cutoff = timestamps.agg(
        percentile_approx("date_time", train_ratio, QUANTILE_ACCURACY)
    ).scalar()
    return timestamps.withColumn("cut_time", cutoff).agg(
        count("*").alias("records"),
        F.max("cut_time").alias("cut_time"),
        expr("count_if(date_time <= cut_time) AS train_rows"),
        expr("count_if(date_time > cut_time) AS validation_rows"),
    )
