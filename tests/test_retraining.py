"""Test that retraining shuffles the history once and evaluates every junction with holdout data."""

import random

import pytest

from seriesflow.operators.skew import MIN_TASK_ROWS
from seriesflow.operators.traffic import count_series
from seriesflow.plans.retrain import run_retraining
from seriesflow.queries.jobs import retrain_and_promote_models
from seriesflow.sources.tables import read_table
from seriesflow.sources.versioned import VersionedTable
from tests.support.odd_rows import START, make_hourly_records, generate_traffic_counts
from tests.support.tables import write_tables


@pytest.mark.parametrize(
    "min_task_rows", [10_000, 100], ids=["short series", "a long series"]
)
def test_fitting_and_evaluation_share_one_history_scan(
    spark, awkward, configure, tmp_path, min_task_rows
):
    configure({MIN_TASK_ROWS.key: min_task_rows})
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    records_df = read_table(spark, awkward.path, "traffic_counts")
    history_df = records_df.mapInArrow(count_rows, records_df.schema)
    count_series(history_df)
    rows_read_for_ordering, rows_read.value = rows_read.value, 0
    run_retraining(
        history_df, read_table(spark, awkward.path, "stored_models"), tmp_path
    )
    assert rows_read.value == rows_read_for_ordering + records_df.count()


def test_only_valid_records_count_toward_minimum_series_length(spark, tmp_path):
    # Synthetic data: ten counts is one below the minimum, and a constant series has no unique fit.
    base = {
        key: make_hourly_records(key, generate_traffic_counts(random.Random(key), 10))
        for key in (1, 2, 3)
    }
    records = [
        *(*base[1], ("no time", None, 1, 5), ("no count", START, 1, None)),
        *(*base[2], base[2][0]),
        *(*base[3], (None, START, 3, 5)),
        *make_hourly_records(4, [7] * 60),
        *make_hourly_records(5, generate_traffic_counts(random.Random(5), 60)),
        *make_hourly_records(None, generate_traffic_counts(random.Random(6), 60)),
    ]
    data = write_tables(tmp_path, traffic_counts=records)
    decisions_df = retrain_and_promote_models(spark, data.path, tmp_path)
    actual = sorted(
        decisions_df.selectExpr("junction", "new_mae IS NULL", "promoted").collect()
    )
    assert actual == [
        (2, True, False),
        (3, True, False),
        (4, True, False),
        (5, False, True),
    ]
    models_df = VersionedTable(spark, tmp_path / "models").read()
    assert models_df.select("model_id", "junction").collect() == [(1, 5)]


def test_empty_history_produces_no_decisions_or_models(spark, empty, tmp_path):
    assert retrain_and_promote_models(spark, empty.path, tmp_path).isEmpty()
    assert VersionedTable(spark, tmp_path / "models").read().isEmpty()
