"""Compare forecasts with step-by-step reference forecasts from exact fits."""

from datetime import timedelta
from fractions import Fraction
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from seriesflow.models.arima import Order
from seriesflow.models.forecast import forecast_series
from seriesflow.operators.grid import build_zero_filled_series
from seriesflow.queries import forecasting
from seriesflow.queries.inputs_sql import USABLE_COUNTS
from tests.support import brute_force
from tests.support.compare import assert_rows
from tests.support.likelihood import verify_fit_and_forecast
from tests.support.odd_rows import HOUR
from tests.support.tables import counts, make_df

HOURLY_COLUMNS = "step int, date_time timestamp_ntz, forecast double"


def build_forecast_rows(y, last_time, interval, order=brute_force.DEFAULT_ORDER):
    model = brute_force.fit(y, order, intercept=order[1] == 0)
    forecasts = model.forecast(y, 24) if model.status == "ok" else []
    return [
        (step, last_time + step * interval, value)
        for step, value in enumerate(forecasts, 1)
    ]


def test_forecast_next_day(spark, tables):
    assert_rows(
        forecasting.forecast_next_day(spark, tables.path),
        f"junction bigint, {HOURLY_COLUMNS}",
        (
            (junction, *row)
            for junction, records in tables.junctions.items()
            for row in build_forecast_rows(
                counts(records), records[-1]["date_time"], HOUR
            )
        ),
    )


def test_likelihood_forecast_uses_maximum_likelihood_fit(spark, tables):
    result = forecasting.arima_likelihood_forecast(spark, tables.path)
    assert (
        result.columns == "junction step date_time forecast ar1 ar2 ma1 loglik".split()
    )
    actual = {
        key: list(rows)
        for key, rows in groupby(sorted(result.collect()), lambda r: r[0])
    }
    assert list(actual) == [
        junction
        for junction, records in tables.junctions.items()
        if len(records) >= 30 and len(set(np.diff(counts(records)))) > 1
    ]
    for junction, rows in actual.items():
        records, fit = tables.junctions[junction], rows[0]
        expected = verify_fit_and_forecast(
            counts(records), [fit.ar1, fit.ar2], [fit.ma1], fit.loglik, 24
        )
        assert [row.forecast for row in rows] == pytest.approx(
            expected, rel=1e-5, abs=1e-5
        )
        assert [(row.step, row.date_time) for row in rows] == [
            (step, records[-1]["date_time"] + step * HOUR) for step in range(1, 25)
        ]


def test_seasonal_forecast(spark, tables):
    hourly_totals = tables.grouped(
        f"WITH {USABLE_COUNTS} SELECT junction, date_trunc('hour', date_time) AS hour, "
        "count(*) AS n, sum(vehicles) AS total FROM usable_counts GROUP BY ALL ORDER BY ALL",
        "junction",
    )
    expected = []
    for junction, rows in hourly_totals.items():
        y = {row["hour"]: Fraction(int(row["total"]), row["n"]) for row in rows}
        diffs = {
            hour: y[hour] - y[hour - 24 * HOUR] for hour in y if hour - 24 * HOUR in y
        }
        fit_hours = [
            hour for hour in diffs if hour - HOUR in diffs and hour - 2 * HOUR in diffs
        ]
        lags = [[diffs[hour - lag * HOUR] for hour in fit_hours] for lag in (1, 2)]
        solution = brute_force.regress(
            lags, [diffs[hour] for hour in fit_hours], intercept=False
        )
        for step in range(1, 25) if solution else []:
            hour = max(y) + step * HOUR
            diffs[hour] = sum(
                float(solution[lag]) * diffs.get(hour - lag * HOUR, 0) for lag in (1, 2)
            )
            baseline = y.get(hour - 24 * HOUR)
            expected.append(
                (
                    junction,
                    step,
                    hour,
                    None if baseline is None else baseline + diffs[hour],
                )
            )
    result = forecasting.seasonal_forecast(spark, tables.path)
    assert_rows(result, f"junction bigint, {HOURLY_COLUMNS}", expected)


def resample_with_zero_fill(rows, start, end, interval):
    totals = {row["period"]: Fraction(row["total"]) for row in rows}
    return [
        totals.get(start + step * interval, 0)
        for step in range((end - start) // interval + 1)
    ]


def test_events_hourly_forecast(spark, tables):
    counts_by_type = tables.grouped(
        "SELECT event_type, date_trunc('hour', ts) AS period, count(*) AS total FROM events "
        "WHERE ts IS NOT NULL AND event_type IS NOT NULL GROUP BY ALL ORDER BY ALL",
        "event_type",
    )
    hours = [row["period"] for rows in counts_by_type.values() for row in rows]
    assert_rows(
        forecasting.events_hourly_forecast(spark, tables.path),
        f"event_type string, {HOURLY_COLUMNS}",
        (
            (event_type, *row)
            for event_type, rows in counts_by_type.items()
            for row in build_forecast_rows(
                resample_with_zero_fill(rows, min(hours), max(hours), HOUR),
                max(hours),
                HOUR,
            )
        ),
    )


def test_supplier_demand_forecast(spark, tables):
    suppliers = tables.grouped(
        "SELECT l_suppkey, CAST(l_shipdate AS DATE) AS period, sum(l_quantity) AS total "
        "FROM lineitem WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL "
        "AND isfinite(l_quantity) GROUP BY ALL ORDER BY ALL",
        "l_suppkey",
    )
    expected, day = [], timedelta(days=1)
    for supplier, rows in suppliers.items():
        y = resample_with_zero_fill(rows, rows[0]["period"], rows[-1]["period"], day)
        expected += [
            (supplier, *row)
            for row in build_forecast_rows(y, rows[-1]["period"], day, (3, 0, 0))
        ]
    result = forecasting.supplier_demand_forecast(spark, tables.path)
    assert_rows(
        result, "l_suppkey bigint, step int, ship_day date, forecast double", expected
    )


def test_long_gaps_are_counted_without_materializing_rows(spark):
    totals = {
        -20_000: 4,
        **{period: period * period % 11 for period in range(30)},
        34: 5,
        39: 2,
    }
    df = make_df(
        spark, [(1, *row) for row in totals.items()], "key int, at int, amount int"
    )
    series = build_zero_filled_series(
        df, ["key"], col("at"), F.sum("amount"), 3, -20_009, 50
    )
    assert series.rows().count() < 60

    y = [totals.get(period, 0) for period in range(-20_009, 51)]
    forecasts = forecast_series(series, Order(3, 0, 0))
    result = forecasts.selectExpr("step", "last_time + step AS at", "forecast")
    assert_rows(
        result,
        "step int, at bigint, forecast double",
        build_forecast_rows(y, 50, 1, (3, 0, 0)),
    )
