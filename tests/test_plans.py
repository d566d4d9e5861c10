"""Tests for the physical plan properties that determine whether queries scale to large data."""

import re

import pytest

from seriesflow.models.arima import fit_arima
from seriesflow.operators.skew import MIN_TASK_ROWS
from seriesflow.queries import diagnostics, features, issued, jobs, selection, summaries
from seriesflow.queries.inputs import load_junction_series

UNSCALABLE_PLAN_PATTERNS = (
    "SinglePartition",
    "CartesianProduct",
    "NestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture
def executed_plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})

    def capture_plan(df) -> str:
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return capture_plan


def test_fitting_all_junctions_uses_one_shuffle(spark, awkward, executed_plan):
    plan = executed_plan(fit_arima(load_junction_series(spark, awkward.path)))
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "min_task_rows", [10_000, 100], ids=["short series", "a long series"]
)
@pytest.mark.parametrize(
    "query", [selection.order_search_scores, diagnostics.residual_anomalies]
)
def test_two_passes_share_one_scan(
    spark, awkward, executed_plan, configure, query, min_task_rows
):
    configure({MIN_TASK_ROWS.key: min_task_rows})
    plan = executed_plan(query(spark, awkward.path))
    assert plan.count("traffic_counts.parquet") == 1
    assert not any(operator in plan for operator in UNSCALABLE_PLAN_PATTERNS)


def test_single_series_lags_avoid_shuffle_after_sort(spark, awkward, executed_plan):
    plan = executed_plan(features.lag_features_network(spark, awkward.path))
    assert "Exchange" not in plan and "Window" not in plan


def test_batch_forecast_stays_within_spark_job_limit(spark, awkward):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "batch")
    try:
        jobs.batch_forecast_submission(spark, awkward.path)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("batch")) <= 35


@pytest.mark.parametrize(
    "query", [features.running_total_network, selection.order_search_network]
)
def test_single_series_is_partitioned_by_block(spark, awkward, executed_plan, query):
    plan = executed_plan(query(spark, awkward.path))
    assert re.search(r"hashpartitioning\(only_series#\d+, block#\d+L", plan)
    assert not any(operator in plan for operator in UNSCALABLE_PLAN_PATTERNS)


def test_single_series_errors_are_aggregated_in_one_scan(spark, awkward, executed_plan):
    plan = executed_plan(selection.order_search_network(spark, awkward.path))
    assert len(re.findall(r"FileScan parquet \[[^]]*vehicles", plan)) == 1
    assert not re.search(r"Exchange hashpartitioning.*\n.* Project .* AS family_", plan)


def test_weekly_profile_prunes_id_column(spark, awkward, executed_plan):
    plan = executed_plan(summaries.weekly_profile(spark, awkward.path))
    assert (
        "ReadSchema: struct<date_time:timestamp_ntz,junction:bigint,vehicles:int>"
        in plan
    )


def test_history_is_filtered_to_forecast_range_before_shuffle(
    spark, awkward, executed_plan
):
    plan = executed_plan(issued.issued_forecast_mae(spark, awkward.path))
    assert re.search(
        r"Filter .*date_time#\d+ >= 2024.*date_time#\d+ < 2024.*\n.*ColumnarTo", plan
    )
