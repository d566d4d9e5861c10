"""Test validation and order search against a brute-force loop over every series and ARIMA order."""

import pytest

from seriesflow.models.mllib import load_model
from seriesflow.queries import selection
from tests.support import brute_force
from tests.support.brute_force import ORDERS, mean_absolute_error
from tests.support.compare import assert_rows
from tests.support.odd_rows import make_hourly_records
from tests.support.tables import counts, write_tables

PREDICTION_COLUMNS = "pos bigint, actual int, prediction double, one_step double"


def iter_junction_series(tables):
    return (
        (junction, counts(records)) for junction, records in tables.junctions.items()
    )


def expected_prediction_rows(y):
    result = brute_force.validate(y)
    train_end = brute_force.compute_train_end(y)
    if result.status != "ok":
        return []
    return zip(
        range(train_end + 1, len(y) + 1),
        y[train_end:],
        result.accumulated,
        result.one_step,
    )


def test_validation_predictions(spark, tables):
    assert_rows(
        selection.validation_predictions(spark, tables.path),
        f"junction bigint, {PREDICTION_COLUMNS}",
        (
            (junction, *row)
            for junction, y in iter_junction_series(tables)
            for row in expected_prediction_rows(y)
        ),
    )


def test_validation_predictions_network(spark, tables, tmp_path):
    y = counts(tables.network)
    result = selection.validation_predictions_network(spark, tables.path, tmp_path)
    assert_rows(result, PREDICTION_COLUMNS, expected_prediction_rows(y))
    if expected := brute_force.fit(
        y[brute_force.WARM_UP : brute_force.compute_train_end(y)]
    ).second:
        model = load_model(spark, tmp_path).stages[-1]
        assert [model.intercept, *model.coefficients] == pytest.approx(
            expected, rel=1e-5, abs=1e-6
        )


def test_singular_network_fit_produces_no_predictions_or_saved_model(spark, tmp_path):
    y = [5, 9, 20] * 28 + list(range(16))
    data = write_tables(tmp_path / "data", traffic_counts=make_hourly_records(1, y))
    assert selection.validation_predictions_network(
        spark, data.path, tmp_path / "model"
    ).isEmpty()
    assert not (tmp_path / "model").exists()


def test_validation_mae_by_junction(spark, tables):
    expected = []
    for junction, y in iter_junction_series(tables):
        result = brute_force.validate(y)
        train_end = brute_force.compute_train_end(y)
        if result.status == "ok":
            naive_mae = mean_absolute_error(y[train_end - 1 : -1], y[train_end:])
            expected.append(
                (
                    junction,
                    len(y) - train_end,
                    result.mae,
                    result.one_step_mae,
                    naive_mae,
                )
            )
    assert_rows(
        selection.validation_mae_by_junction(spark, tables.path),
        "junction bigint, validation_rows bigint, mae double, one_step_mae double, "
        "naive_mae double",
        expected,
    )


def test_order_search_scores(spark, tables):
    assert_rows(
        selection.order_search_scores(spark, tables.path),
        "junction bigint, p int, d int, q int, status string, mae double",
        (
            (junction, *order, result.status, result.mae)
            for junction, y in iter_junction_series(tables)
            for order in ORDERS
            for result in [brute_force.validate(y, order)]
        ),
    )


def test_order_search_network(spark, tables):
    y = counts(tables.network)
    best_order, _ = brute_force.select_best_order(y) or (None, None)
    assert_rows(
        selection.order_search_network(spark, tables.path),
        "p int, d int, q int, mae double, best boolean",
        (
            (*order, brute_force.validate(y, order).mae, order == best_order)
            for order in ORDERS
        ),
    )


def test_best_order_one_step(spark, tables):
    best_orders = {
        key: brute_force.select_best_order(y, "one_step_mae")
        for key, y in iter_junction_series(tables)
    }
    assert_rows(
        selection.best_order_one_step(spark, tables.path),
        "junction bigint, p int, d int, q int, mae double",
        (
            (junction, *best[0], best[1])
            for junction, best in best_orders.items()
            if best
        ),
    )


def test_best_order_refit(spark, tables):
    expected = []
    for junction, y in iter_junction_series(tables):
        order, mae = brute_force.select_best_order(y) or (None, None)
        coefficients = order and brute_force.fit(y, order).second
        if coefficients:
            p, _, q = order
            ar = coefficients[1 : p + 1] + [None] * (3 - p)
            ma = coefficients[p + 1 :] + [None] * (2 - q)
            expected.append((junction, *order, mae, coefficients[0], *ar, *ma))
    assert_rows(
        selection.best_order_refit(spark, tables.path),
        "junction bigint, p int, d int, q int, mae double, intercept double, ar1 double, "
        "ar2 double, ar3 double, ma1 double, ma2 double",
        expected,
    )


def test_rolling_origin_backtest(spark, tables):
    expected = []
    for junction, y in iter_junction_series(tables):
        for fold in (1, 2, 3):
            train = y[: -24 * fold]
            model = brute_force.fit(train, intercept=False)
            actual = y[len(train) :][:24]
            if model.status == "ok":
                mae = mean_absolute_error(model.forecast(train, 24), actual)
                naive_mae = mean_absolute_error(train[-1:] * 24, actual)
                expected.append((junction, fold, len(train), mae, naive_mae))
    assert_rows(
        selection.rolling_origin_backtest(spark, tables.path),
        "junction bigint, fold int, train_rows bigint, mae double, naive_mae double",
        expected,
    )
