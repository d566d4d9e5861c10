"""Test the estimators on series with known expected results."""

import random
from functools import reduce

import numpy as np
import pytest

from seriesflow.models import gaussian, likelihood
from seriesflow.models.arima import (
    SEARCH_ORDERS,
    Order,
    design_matrix,
    fit_arima,
    order_grid,
)
from seriesflow.models.estimators import LIKELIHOOD, fit_selected_orders
from seriesflow.models.forecast import forecast_series, forecast_steps
from seriesflow.models.likelihood import fit_by_likelihood, fit_by_squared_shocks
from seriesflow.models.mllib import train_regression
from seriesflow.models.pooled import split_feature_rows, train_next_value_model
from seriesflow.models.search import select_best_orders, score_orders
from seriesflow.models.stored import get_latest_valid_models, predict_history
from seriesflow.operators.features import HoldoutSplit
from seriesflow.operators.series import PACK_ROWS, Series, order_series
from seriesflow.operators.skew import MIN_TASK_ROWS
from seriesflow.operators.traffic import count_series
from seriesflow.schemas import TABLE_SCHEMAS
from tests.support import brute_force
from tests.support.likelihood import verify_fit_and_forecast
from tests.support.odd_rows import START, make_hourly_records, generate_traffic_counts
from tests.support.tables import make_df

COUNTS = generate_traffic_counts(random.Random(5), 120)


def build_count_series(spark, *series):
    records = [
        row
        for key, values in enumerate(series)
        for row in make_hourly_records(key, values)
    ]
    return count_series(make_df(spark, records, TABLE_SCHEMAS["traffic_counts"]))


def simulate_arma(ar, ma, length, seed=0):
    """Simulate an ARMA series with mean 5000, rounded to integers."""
    innovations = np.random.default_rng(seed).normal(0, 100, length)
    values = np.convolve(innovations, [1, *ma])[:length]
    for t in range(len(ar), length):
        values[t] += np.dot(ar, values[t - len(ar) : t][::-1])
    return [5000 + round(value) for value in values]


def test_autoregression_matches_manual_calculation(spark):
    model = fit_arima(
        build_count_series(spark, [10, 12, 15, 11, 18, 20]), [Order(1, 0, 0)]
    ).first()
    assert (model.fit_rows, *model.ar, model.intercept) == pytest.approx(
        (5, 19.8 / 42.8, 9.093458)
    )


def test_orders_outside_default_grid_are_fitted_and_scored(spark):
    orders = order_grid([1, 5], [0, 2], [0, 3])
    series = build_count_series(spark, COUNTS)
    models = fit_arima(series, orders).collect()
    fits = {(r.p, r.d, r.q): [r.intercept, *r.ar, *r.ma] for r in models}
    scores = {(r.p, r.d, r.q): r.mae for r in score_orders(series, orders).collect()}
    for order in orders:
        assert fits[order] == pytest.approx(brute_force.fit(COUNTS, order).second)
        assert scores[order] == pytest.approx(brute_force.validate(COUNTS, order).mae)


@pytest.mark.parametrize("orders", [[], [Order(1, -1, 0)]])
def test_invalid_orders_are_rejected(spark, orders):
    with pytest.raises(ValueError, match="at least one order"):
        fit_arima(build_count_series(spark, COUNTS), orders)


def test_least_squares_fit_matches_mllib_on_design_matrix(spark):
    series = build_count_series(spark, COUNTS)
    design_df = design_matrix(series).select("pos", "ar_1", "ar_2", "ma_1", "target")
    mllib_fit = train_regression(design_df, exclude=["pos"]).stages[-1]
    arima_fit = fit_arima(series).first()
    assert [mllib_fit.intercept, *mllib_fit.coefficients] == pytest.approx(
        [arima_fit.intercept, *arima_fit.ar, *arima_fit.ma]
    )


def test_order_selection_breaks_ties_by_smallest_order(spark):
    scores = [
        (1, 1, 0, 0, None),
        (1, 3, 0, 0, 5.0),
        (1, 1, 1, 2, 5.00005),
        (1, 1, 1, 0, 5.0002),
    ]
    scores_df = make_df(spark, scores, "key int, p int, d int, q int, mae double")
    assert select_best_orders(scores_df, ["key"]).collect() == [(1, 1, 1, 2, 5.00005)]


def test_holdout_value_does_not_leak_into_its_own_or_earlier_predictions(spark):
    def predict_holdout(values):
        train, validation = split_feature_rows(
            build_count_series(spark, values), HoldoutSplit()
        )
        predictions_df = train_next_value_model(train, "vehicles").transform(validation)
        return [row.prediction for row in predictions_df.orderBy("pos").collect()]

    original = predict_holdout(COUNTS)
    altered = predict_holdout([*COUNTS[:-3], 0, *COUNTS[-2:]])
    assert altered[:-2] == pytest.approx(original[:-2])
    assert altered[-2] != pytest.approx(original[-2])


def test_next_value_model_fits_small_training_set(spark):
    train, validation = split_feature_rows(
        build_count_series(spark, range(0, 114, 3)), HoldoutSplit()
    )
    rows = train_next_value_model(train, "vehicles").transform(validation).collect()
    assert [row.prediction for row in rows] == pytest.approx(
        [row.vehicles for row in rows]
    )


def test_long_horizon_forecast_carries_state_across_chunks(spark):
    steps = forecast_series(
        build_count_series(spark, COUNTS), Order(3, 0, 2), horizon=300
    ).orderBy("step")
    expected = brute_force.fit(COUNTS, (3, 0, 2)).forecast(COUNTS, 300)
    assert [row.forecast for row in steps.collect()] == pytest.approx(
        expected, rel=1e-9
    )


def test_least_squares_recovers_ar_coefficients(spark):
    model = fit_arima(
        build_count_series(spark, simulate_arma([0.5, -0.3], [], 6000)),
        [Order(2, 0, 0)],
    ).first()
    assert model.ar == pytest.approx([0.5, -0.3], abs=0.05)


@pytest.mark.parametrize("fit", [fit_by_likelihood, fit_by_squared_shocks])
def test_iterative_estimators_recover_arma_coefficients(spark, fit):
    levels = np.cumsum(np.subtract(simulate_arma([0.6], [0.4], 6000), 5000)).tolist()
    model = fit(build_count_series(spark, levels), Order(1, 1, 1)).first()
    assert [*model.ar, *model.ma] == pytest.approx([0.6, 0.4], abs=0.05)
    assert model.mse == pytest.approx(100**2, rel=0.05)


@pytest.mark.parametrize("order", [(1, 0, 0), (0, 1, 1), (1, 0, 2), (3, 1, 2)], ids=str)
def test_likelihood_fits_match_kalman_filter(spark, configure, monkeypatch, order):
    configure({MIN_TASK_ROWS.key: 150})
    monkeypatch.setattr(likelihood, "CHUNK_ROWS", 64)
    monkeypatch.setattr(likelihood, "MERGE_FAN_IN", 4)
    long_and_short = simulate_arma([0.7], [0.4, -0.2], 500), COUNTS
    series = build_count_series(spark, *long_and_short)
    assert series.has_long
    steps = forecast_steps(
        fit_by_likelihood(series, Order(*order)), sum(order), 70
    ).collect()
    for junction, y in enumerate(long_and_short):
        rows = sorted(
            (row for row in steps if row.junction == junction), key=lambda row: row.step
        )
        fit = rows[0]
        mean = fit.constant / (1 - sum(fit.ar))
        expected = verify_fit_and_forecast(
            y, fit.ar, fit.ma, fit.loglik, 70, order[1], mean
        )
        assert [row.forecast for row in rows] == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize(
    "limit", [None, (likelihood, "MAX_PASSES"), (gaussian, "_NEWTON_STEPS")]
)
def test_non_convergence_is_reported_at_iteration_limit(
    spark, monkeypatch, caplog, limit
):
    if limit:
        monkeypatch.setattr(*limit, 1)
    order = Order(2, 0, 0) if limit and limit[0] is gaussian else Order(2, 1, 1)
    fits = fit_by_likelihood(build_count_series(spark, COUNTS), order)
    likelihood.warn_if_unconverged(fits)
    assert (
        fits.first().converged
        == (limit is None)
        == ("did not converge" not in caplog.text)
    )


def test_single_task_series_is_packed_into_bounded_arrays(spark, monkeypatch):
    y = simulate_arma([0.6], [0.4], 9000)
    array_sizes = []

    def pack_spy(*args, pack=Series.pack):
        array_sizes.extend(row.size for row in pack(*args).select("size").collect())
        return pack(*args)

    monkeypatch.setattr(Series, "pack", pack_spy)
    series = build_count_series(spark, y)
    fit = fit_by_likelihood(series).first()
    verify_fit_and_forecast(y, fit.ar, fit.ma, fit.loglik, 1)
    model = (1, 0, START, 1, 0, 2, 9.0, 0.5, None, None, -1.2, 0.25, 1.0)
    models = get_latest_valid_models(
        make_df(spark, [model], TABLE_SCHEMAS["stored_models"])
    )
    rows = sorted(predict_history(series, models).collect())
    residuals, _ = brute_force.arma_shocks(y, 9.0, [0.5], [-1.2, 0.25])
    assert [row.actual - row.prediction for row in rows] == pytest.approx(residuals)
    assert not series.has_long and max(array_sizes) == PACK_ROWS == 4096


def test_likelihood_fit_uses_selected_order_per_series(spark):
    values = [COUNTS, COUNTS[::-1], COUNTS]
    orders = {0: (1, 0, 1), 1: (2, 1, 0)}
    rows = [(junction, *order) for junction, order in orders.items()]
    orders_df = make_df(spark, rows, "junction bigint, p int, d int, q int")
    fits = fit_selected_orders(
        build_count_series(spark, *values), orders_df, SEARCH_ORDERS, LIKELIHOOD
    ).collect()
    assert (
        sorted((fit.junction, len(fit.ar), fit.d, len(fit.ma)) for fit in fits) == rows
    )
    for fit in fits:
        mean = fit.constant / (1 - sum(fit.ar))
        verify_fit_and_forecast(
            values[fit.junction], fit.ar, fit.ma, fit.loglik, 1, fit.d, mean
        )


@pytest.mark.parametrize(
    "model", [(3, 2, True), (2, 1, False), (1, 0, True), (0, 0, False)]
)
def test_long_series_is_summarized_without_filtering_every_value(monkeypatch, model):
    structure = gaussian.ArmaStructure(*model)
    y = np.array(simulate_arma([0.6], [0.4], 40_001), float)
    ma = np.array([[0, 0], [0.4, -0.2], [-0.999, 0.001], [-1, 0], [0, 1]])[
        :, : structure.q
    ]
    chunk_summaries = (
        gaussian.summarize(chunk, ma, structure) for chunk in np.array_split(y, 10)
    )
    expected = reduce(gaussian.Summary.then, chunk_summaries)
    filtered_lengths = []

    def invert_spy(values, *args, invert=gaussian.invert_moving_average):
        filtered_lengths.append(len(values))
        return invert(values, *args)

    monkeypatch.setattr(gaussian, "invert_moving_average", invert_spy)
    for actual_field, expected_field in zip(
        gaussian.summarize(y, ma, structure), expected
    ):
        np.testing.assert_allclose(actual_field, expected_field, rtol=1e-9, atol=1e-9)
    assert sum(filtered_lengths) < 1000


def test_distributed_fit_assigns_contiguous_chunks_to_each_partition(
    spark, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(likelihood, "CHUNK_ROWS", 16)
    y, partitions = simulate_arma([0.6], [], 640), []

    def fit_spy(chunks, *args, fit=likelihood._fit_across_tasks):
        partitions.extend(chunks.select("first_pos").rdd.glom().collect())
        return fit(chunks, *args)

    monkeypatch.setattr(likelihood, "_fit_across_tasks", fit_spy)
    df = make_df(spark, list(enumerate(y)), "t int, y int")
    series = order_series(df, [], ["t"], "y", lags=1)
    assert fit_by_likelihood(series, Order(1, 0, 0)).first().fit_rows == len(y)
    assert len(partitions) > 1
    assert [row.first_pos for rows in partitions for row in rows] == list(
        range(1, 641, 16)
    )
