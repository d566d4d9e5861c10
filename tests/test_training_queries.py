"""Test fitted models against exact reference regressions for each series."""

import math
import random

import numpy as np
import pytest

from seriesflow.models import mllib, pooled
from seriesflow.models.mllib import load_model
from seriesflow.models.pooled import split_feature_rows
from seriesflow.operators.features import HoldoutSplit
from seriesflow.queries import training
from seriesflow.queries.inputs import load_junction_series
from tests.support import brute_force
from tests.support.compare import assert_rows
from tests.support.odd_rows import make_hourly_records, generate_traffic_counts
from tests.support.tables import counts, write_tables

FIT_COLUMNS = "status string, fit_rows bigint, intercept double, ar1 double, ar2 double, ma1 double"


def expected_fit_row(records):
    model = brute_force.fit(counts(records))
    return model.status, model.fit_rows, *(model.second or [None] * 4)


def iter_first_stage_fits(tables):
    for junction, records in tables.junctions.items():
        model = brute_force.fit(counts(records), (2, 1, 0))
        if model.first:
            diffs = brute_force.difference_values(counts(records), 1)
            yield junction, records, diffs, brute_force.residuals(diffs, model.first)


def test_ar_residuals(spark, tables):
    assert_rows(
        training.ar_residuals(spark, tables.path),
        "junction bigint, pos bigint, z bigint, fitted double, residual double",
        (
            (junction, t + 2, diffs[t], diffs[t] - residuals[t], residuals[t])
            for junction, _, diffs, residuals in iter_first_stage_fits(tables)
            for t in range(2, len(diffs))
        ),
    )


def test_design_matrix_is_stored_with_its_feature_vector(spark, tables, tmp_path):
    assert_rows(
        training.arima_design_matrix(spark, tables.path, tmp_path),
        "junction bigint, pos bigint, date_time timestamp_ntz, ar_1 double, ar_2 double, "
        "ma_1 double, target double",
        (
            (
                junction,
                t + 2,
                records[t + 1]["date_time"],
                diffs[t - 1],
                diffs[t - 2],
                residuals[t - 1],
                diffs[t],
            )
            for junction, records, diffs, residuals in iter_first_stage_fits(tables)
            for t in range(3, len(diffs))
        ),
    )
    for row in spark.read.parquet(f"{tmp_path}/*").take(20):
        assert list(row.features) == [row.ar_1, row.ar_2, row.ma_1]


def test_fit_by_junction(spark, tables):
    assert_rows(
        training.arima_fit_by_junction(spark, tables.path),
        f"junction bigint, {FIT_COLUMNS}",
        (
            (junction, *expected_fit_row(records))
            for junction, records in tables.junctions.items()
        ),
    )


def test_fit_network(spark, tables):
    result = training.arima_fit_network(spark, tables.path)
    assert_rows(result, FIT_COLUMNS, [expected_fit_row(tables.network)])


def grid_search_min_mse(diffs):
    """Return the minimum MSE over a fine MA grid, fitting the AR terms by linear least squares."""
    ma_grid = 0.999 * np.sin(np.linspace(-np.pi / 2, np.pi / 2, 401))
    lags, gram = np.zeros((len(ma_grid), 3)), 0.0
    for value in diffs:
        lags = np.column_stack([value - ma_grid * lags[:, 0], lags[:, :2]])
        gram = gram + lags[:, :, None] * lags[:, None, :]
    explained_ss = gram[:, :1, 1:] @ np.linalg.pinv(gram[:, 1:, 1:]) @ gram[:, 1:, :1]
    return (gram[:, :1, :1] - explained_ss).min() / len(diffs)


def test_iterated_fit_minimizes_mse(spark, tables):
    result = training.arima_iterated_fit_network(spark, tables.path)
    assert result.columns == ["fit_rows", "ar1", "ar2", "ma1", "mse"]
    diffs = brute_force.difference_values(counts(tables.network), 1)
    rows = result.collect()
    assert len(rows) == min(len(diffs), 1)
    for row in rows:
        shocks, _ = brute_force.arma_shocks(diffs, 0, [row.ar1, row.ar2], [row.ma1])
        assert row.fit_rows == len(diffs)
        assert abs(row.ma1) <= 0.999
        assert row.mse == pytest.approx(np.mean(np.square(shocks)), rel=1e-7)
        assert row.mse <= 1.0001 * grid_search_min_mse(diffs)


def test_lag_calendar_regression(spark, tables):
    rows = [
        [
            *(records[t - lag]["vehicles"] for lag in range(11)),
            *(int(records[t]["date_time"].hour == hour) for hour in range(1, 24)),
            *(int(records[t]["date_time"].isoweekday() == day) for day in range(1, 7)),
        ]
        for records in tables.junctions.values()
        for t in range(10, len(records))
    ]
    target, *features = zip(*rows) if rows else [[]]
    terms = [
        "intercept",
        *(f"lag_{lag}" for lag in range(1, 11)),
        *(f"hour_{hour}" for hour in range(1, 24)),
        *(f"dayofweek_{day}" for day in range(2, 8)),
    ]
    coefficients = brute_force.regress(features, target, intercept=True) or []
    assert_rows(
        training.lag_calendar_regression(spark, tables.path),
        "term string, coefficient double, fit_rows bigint",
        (
            (term, float(coefficient), len(rows))
            for term, coefficient in zip(terms, coefficients)
        ),
    )


def test_next_value_model_outperforms_naive_baseline(spark, tables, tmp_path):
    result = training.next_value_model(spark, tables.path, tmp_path)
    assert result.columns == ["junction", "pos", "actual", "naive", "prediction"]
    rows = sorted(result.collect())
    series = {
        junction: counts(records) for junction, records in tables.junctions.items()
    }
    assert [row[:4] for row in rows] == [
        (junction, t + 1, values[t], values[t - 1])
        for junction, values in series.items()
        for t in range(brute_force.compute_train_end(values), len(values))
    ]
    assert all(math.isfinite(row.prediction) for row in rows)
    naive_error = sum(abs(row.naive - row.actual) for row in rows)
    assert sum(abs(row.prediction - row.actual) for row in rows) <= 0.97 * naive_error

    _, validation_df = split_feature_rows(
        load_junction_series(spark, tables.path), HoldoutSplit()
    )
    assert_rows(
        load_model(spark, tmp_path)
        .transform(validation_df)
        .select("junction", "pos", "prediction"),
        "junction bigint, pos bigint, prediction double",
        ((row.junction, row.pos, row.prediction) for row in rows),
    )


def test_condensed_training_matches_full_fit_and_caches_fewer_rows(
    spark, tmp_path, monkeypatch
):
    rng, cached_row_counts = random.Random(2), []
    records = [
        row
        for key in range(3)
        for row in make_hourly_records(key, generate_traffic_counts(rng, 1010))
    ]
    data = write_tables(tmp_path, traffic_counts=records)
    train_df, validation_df = split_feature_rows(
        load_junction_series(spark, data.path), HoldoutSplit()
    )

    def cache_spy(df, original_cached=mllib.cached):
        cached_row_counts.append(df.count())
        return original_cached(df)

    def train_and_predict():
        model = pooled.train_next_value_model(train_df.repartition(3), "vehicles")
        rows = (
            model.transform(validation_df)
            .select("junction", "pos", "prediction")
            .collect()
        )
        return [row.prediction for row in sorted(rows)]

    monkeypatch.setattr(mllib, "cached", cache_spy)
    condensed_predictions = train_and_predict()
    assert cached_row_counts == [3 * 48]
    monkeypatch.setattr(pooled, "condense", lambda df, _: df)
    assert condensed_predictions == pytest.approx(train_and_predict())
    assert cached_row_counts[1] == 3 * 800
