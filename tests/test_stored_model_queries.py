"""Test stored model queries against ARIMA recursions evaluated step by step in Python."""

import math
from itertools import accumulate

import pytest

from seriesflow.queries import stored_models
from tests.support import brute_force
from tests.support.compare import assert_rows
from tests.support.odd_rows import HOUR
from tests.support.tables import counts


def iter_stored_models(tables):
    for row in tables.rows("FROM stored_models ORDER BY saved_at, model_id"):
        ar, ma = [row["ar1"], row["ar2"], row["ar3"]], [row["ma1"], row["ma2"]]
        yield row | {"ar": [c or 0.0 for c in ar], "ma": [c or 0.0 for c in ma]}


def all_finite(*values):
    return all(value is not None and math.isfinite(value) for value in values)


def filtered_series(tables):
    latest_models = {
        model["junction"]: model
        for model in iter_stored_models(tables)
        if model["d"] in (0, 1)
        and all_finite(model["intercept"] or 0, *model["ar"], *model["ma"])
        and abs(model["ma"][0]) - 1 < model["ma"][1] < 1
    }
    for junction in latest_models.keys() & tables.junctions.keys():
        model, records = latest_models[junction], tables.junctions[junction]
        z = brute_force.difference_values(counts(records), model["d"])
        intercept = model["intercept"] or 0
        yield model, records, *brute_force.arma_shocks(
            z, intercept, model["ar"], model["ma"], 24
        )


def test_score_stored_models(spark, tables):
    assert_rows(
        stored_models.score_stored_models(spark, tables.path),
        "junction bigint, pos bigint, model_id bigint, actual int, prediction double",
        (
            (
                r["junction"],
                r["pos"],
                model["model_id"],
                r["vehicles"],
                r["vehicles"] - shock,
            )
            for model, records, shocks, _ in filtered_series(tables)
            for r, shock in zip(records[model["d"] :], shocks, strict=True)
        ),
    )


def test_forecast_stored_models(spark, tables):
    expected = []
    for model, (*_, last), _, forecasts in filtered_series(tables):
        levels = (
            [last["vehicles"] + total for total in accumulate(forecasts)]
            if model["d"]
            else forecasts
        )
        expected += [
            (
                last["junction"],
                step,
                model["model_id"],
                last["date_time"] + step * HOUR,
                level,
            )
            for step, level in enumerate(levels, 1)
        ]
    assert_rows(
        stored_models.forecast_stored_models(spark, tables.path),
        "junction bigint, step int, model_id bigint, date_time timestamp_ntz, forecast double",
        expected,
    )


def test_forecast_interval_widths(spark, tables):
    expected = []
    for model in iter_stored_models(tables):
        ar, ma, sigma = model["ar"], model["ma"], model["sigma"]
        if model["d"] not in (0, 1) or not all_finite(sigma, *ar, *ma) or sigma < 0:
            continue
        psi_weights = [1.0]
        for ma_coef in ma + [0] * 21:
            psi_weights.append(
                ma_coef + sum(c * w for c, w in zip(ar, reversed(psi_weights)))
            )
        squared_weights = (
            w * w for w in (accumulate(psi_weights) if model["d"] else psi_weights)
        )
        expected += [
            (
                model["model_id"],
                step,
                model["junction"],
                1.96 * sigma * math.sqrt(total),
            )
            for step, total in enumerate(accumulate(squared_weights), 1)
        ]
    assert_rows(
        stored_models.forecast_interval_widths(spark, tables.path),
        "model_id bigint, step int, junction bigint, margin double",
        expected,
    )


def test_model_stability_check(spark, tables):
    result = stored_models.model_stability_check(spark, tables.path)
    assert (
        result.columns
        == "model_id junction ar_radius ma_radius stationary invertible".split()
    )
    models = sorted(iter_stored_models(tables), key=lambda model: model["model_id"])
    for row, model in zip(sorted(result.collect()), models, strict=True):
        polynomials = model["ar"], [-c for c in model["ma"]]
        radii = [
            brute_force.root_radius(poly) if all_finite(*poly) else None
            for poly in polynomials
        ]
        assert row[:2] == (model["model_id"], model["junction"])
        assert list(row[2:4]) == pytest.approx(radii, abs=1e-4)
        assert list(row[4:]) == [
            radius is not None and radius < 0.9999 for radius in radii
        ]
