"""Compare end-to-end job results with in-memory reference implementations."""

import json
import time
from itertools import groupby
from operator import itemgetter
from unittest.mock import Mock

import pytest

from seriesflow.models.stored import get_latest_valid_models, predict_history
from seriesflow.plans import feeds, ingest
from seriesflow.queries import jobs
from seriesflow.queries.inputs import load_junction_series
from seriesflow.queries.inputs_sql import (
    FEED_RECORDS,
    IS_COMPLETE,
    TEST_RECORDS,
    TRAIN_RECORDS,
)
from seriesflow.queries.merging_sql import MERGED_HISTORY
from seriesflow.queries.streams_sql import STREAM_RUNNING_SUMMARY
from seriesflow.sources.versioned import VersionedTable
from tests.support import brute_force
from tests.support.compare import assert_rows, assert_table
from tests.support.likelihood import verify_fit_and_forecast
from tests.support.odd_rows import (
    HOUR,
    csv_line,
    make_hourly_records,
    make_edge_case_tables,
)
from tests.support.tables import counts, read_output_lines, write_rows, write_tables
from tests.test_stored_model_queries import filtered_series

HOURLY_COLUMNS = "step int, date_time timestamp_ntz, forecast double"
SUBMISSION_COLUMNS = "file_id bigint, line_no bigint, id string, vehicles double, p int, d int, q int, mae double"
COMPLETE_TRAINING_SQL = f"WITH {TRAIN_RECORDS} FROM train_records WHERE {IS_COMPLETE}"
TIME_ORDER_BY = "date_time, id NULLS FIRST, junction, vehicles"


def search_and_forecast(y, horizon):
    """Return the forecasts, best order and validation MAE, or None if the search or refit fails."""
    order, mae = brute_force.select_best_order(y) or (None, None)
    model = order and brute_force.fit(y, order, intercept=order[1] == 0)
    return (
        (model.forecast(y, horizon), order, mae)
        if model and model.status == "ok"
        else None
    )


def forecast_next_day(records):
    model = brute_force.fit(counts(records), intercept=False)
    forecasts = model.forecast(counts(records), 24) if model.status == "ok" else []
    last_time = records[-1]["date_time"]
    return [
        (step, last_time + step * HOUR, value)
        for step, value in enumerate(forecasts, 1)
    ]


def expected_network_submission(tables):
    y = counts(tables.rows(f"{COMPLETE_TRAINING_SQL} ORDER BY {TIME_ORDER_BY}"))
    requests = tables.rows(
        f"WITH {TEST_RECORDS} FROM test_records ORDER BY file_id, line_no"
    )
    forecasts, order, mae = search_and_forecast(y, len(requests)) or ([], None, None)
    return [
        (row["file_id"], row["line_no"], row["id"], forecast, *order, mae)
        for row, forecast in zip(requests, forecasts)
    ]


def test_batch_forecast_submission(spark, tables):
    result = jobs.batch_forecast_submission(spark, tables.path)
    assert_rows(result, SUBMISSION_COLUMNS, expected_network_submission(tables))


def test_likelihood_submission_uses_mle_fit_of_selected_order(spark, tables, tmp_path):
    result = jobs.likelihood_batch_submission(spark, tables.path, tmp_path)
    rows, forecasts = expected_network_submission(tables), []
    for fit in VersionedTable(spark, tmp_path / "models").read().collect():
        y = counts(tables.rows(f"{COMPLETE_TRAINING_SQL} ORDER BY {TIME_ORDER_BY}"))
        mean = fit.constant / (1 - sum(fit.ar))
        forecasts = verify_fit_and_forecast(
            y, fit.ar, fit.ma, fit.loglik, len(rows), fit.d, mean
        )
    expected = [
        (*row[:3], value, *row[4:]) for row, value in zip(rows, forecasts, strict=True)
    ]
    assert_rows(result, SUBMISSION_COLUMNS, expected)


def test_batch_forecast_by_junction(spark, tables):
    history = tables.grouped(
        f"{COMPLETE_TRAINING_SQL} ORDER BY junction, {TIME_ORDER_BY}", "junction"
    )
    requests = tables.grouped(
        f"WITH {TEST_RECORDS} FROM test_records WHERE COLUMNS(*) IS NOT NULL "
        "ORDER BY junction, date_time, file_id, line_no",
        "junction",
    )
    expected = []
    for junction, rows in requests.items():
        search_result = search_and_forecast(
            counts(history.get(junction, [])), len(rows)
        )
        forecasts, order, _ = search_result or ([None] * len(rows), [None] * 3, None)
        expected += [
            (row["file_id"], row["line_no"], row["id"], junction, forecast, *order)
            for row, forecast in zip(rows, forecasts)
        ]
    assert_rows(
        jobs.batch_forecast_by_junction(spark, tables.path),
        "file_id bigint, line_no bigint, id string, junction bigint, vehicles double, p int, "
        "d int, q int",
        expected,
    )


def get_closed_session_series(tables, key):
    return tables.grouped(
        f"WITH {FEED_RECORDS} FROM complete_feed JOIN feed_sessions USING (session_id) "
        f"WHERE end_state = 'closed' ORDER BY {key}, {TIME_ORDER_BY}",
        key,
    )


def expected_ingested_forecasts(tables, key):
    for series_id, records in get_closed_session_series(tables, key).items():
        mae = brute_force.validate(counts(records)).mae
        if mae is not None:
            yield from ((series_id, *row, mae) for row in forecast_next_day(records))


def test_ingest_train_forecast(spark, tables):
    assert_rows(
        jobs.ingest_train_forecast(spark, tables.path),
        f"session_id bigint, {HOURLY_COLUMNS}, mae double",
        expected_ingested_forecasts(tables, "session_id"),
    )


def test_ingest_forecast_by_junction(spark, tables):
    assert_rows(
        jobs.ingest_forecast_by_junction(spark, tables.path),
        f"junction bigint, {HOURLY_COLUMNS}, mae double",
        expected_ingested_forecasts(tables, "junction"),
    )


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (jobs.ingest_train_forecast, "session_id"),
        (jobs.ingest_forecast_by_junction, "junction"),
    ],
)
def test_receiver_processes_late_closing_sessions(
    spark, awkward, tmp_path, monkeypatch, query, key
):
    tables = make_edge_case_tables()
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    sessions = tables["feed_sessions"]
    write_tables(
        data_dir, **tables | {"feed_sessions": [row for row in sessions if row[0] != 2]}
    )
    query(spark, str(data_dir), output_dir)

    write_rows(data_dir / "feed_sessions.parquet", "feed_sessions", sessions)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ingest, "write_forecast_csv", Mock(side_effect=OSError))
        query(spark, str(data_dir), output_dir)
    schema = f"{key} bigint, {HOURLY_COLUMNS}, mae double"
    assert_rows(
        query(spark, str(data_dir), output_dir),
        schema,
        expected_ingested_forecasts(awkward, key),
    )
    if key == "session_id":
        partitions = [
            path.name for path in sorted(output_dir.glob("predictions/*/session_id=*"))
        ]
        assert partitions == ["session_id=1", "session_id=2"]


def list_output_paths(output_dir):
    return {path for path in output_dir.rglob("*") if "checkpoint" not in path.parts}


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (jobs.ingest_train_forecast, "session_id"),
        (jobs.ingest_forecast_by_junction, "junction"),
        (jobs.ingest_likelihood_forecast, "session_id"),
    ],
)
def test_late_arriving_lines_update_closed_sessions(
    spark, awkward, tmp_path, query, key
):
    tables = make_edge_case_tables()
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    write_rows(
        data_dir / "feed_sessions.parquet", "feed_sessions", tables["feed_sessions"]
    )
    for index, lines in enumerate(
        [tables["feed_lines"][:300], tables["feed_lines"][300:]]
    ):
        write_rows(
            data_dir / f"feed_lines.parquet/{index}.parquet", "feed_lines", lines
        )
        query(spark, str(data_dir), output_dir)
    paths_before_rerun = list_output_paths(output_dir)
    forecasts = query(spark, str(data_dir), output_dir)
    assert list_output_paths(output_dir) == paths_before_rerun
    assert_table(forecasts, query(spark, awkward.path).toArrow())

    closed_join = (
        "SEMI JOIN (FROM feed_sessions WHERE end_state = 'closed') USING (session_id)"
    )
    summaries = awkward.arrow(f"FROM ({STREAM_RUNNING_SUMMARY}) {closed_join}")
    assert_table(VersionedTable(spark, output_dir / "summaries").read(), summaries)
    chart = [
        (row[key], row.date_time, "forecast", row.forecast)
        for row in forecasts.collect()
    ]
    for records in get_closed_session_series(awkward, key).values():
        chart += [
            (row[key], row["date_time"], "actual", row["vehicles"]) for row in records
        ]
    schema = f"{key} bigint, date_time timestamp_ntz, kind string, value double"
    assert_rows(VersionedTable(spark, output_dir / "chart").read(), schema, chart)


def test_ingest_likelihood_forecast_uses_maximum_likelihood_fit(
    spark, tables, tmp_path
):
    result = jobs.ingest_likelihood_forecast(spark, tables.path, tmp_path)
    expected = []
    stored_df = VersionedTable(spark, tmp_path / "forecasts").read()
    fits = dict(stored_df.select("session_id", "refit").collect())
    for session, records in get_closed_session_series(tables, "session_id").items():
        y, fit, last_time = counts(records), fits[session], records[-1]["date_time"]
        if len(y) >= 30 and (mae := brute_force.validate(y).mae) is not None:
            steps = enumerate(
                verify_fit_and_forecast(y, fit.ar, fit.ma, fit.loglik, 24), 1
            )
            expected += [
                (session, step, last_time + step * HOUR, value, mae)
                for step, value in steps
            ]
    assert_rows(result, f"session_id bigint, {HOURLY_COLUMNS}, mae double", expected)


def test_ingest_model_report(spark, tables):
    series = get_closed_session_series(tables, "session_id")
    session_stats = tables.rows(
        f"WITH {FEED_RECORDS} SELECT session_id, end_state, count(id), count(DISTINCT junction), "
        "min(date_time), max(date_time), min(vehicles), avg(vehicles), max(vehicles) "
        "FROM feed_sessions LEFT JOIN complete_feed USING (session_id) GROUP BY ALL"
    )
    expected = []
    for session, state, *summary in map(dict.values, session_stats):
        y = counts(series.get(session, []))
        fit = brute_force.fit(y[brute_force.WARM_UP : brute_force.compute_train_end(y)])
        skip_reasons = {"not_closed": state != "closed", "empty": not y}
        skip_reasons["insufficient_rows"] = len(y) < 20
        status = next(filter(skip_reasons.get, skip_reasons), fit.status)
        model = *(fit.second or [None] * 4), brute_force.validate(y).mae
        expected.append((session, status, *summary, *model))
    assert_rows(
        jobs.ingest_model_report(spark, tables.path),
        "session_id bigint, status string, records bigint, junctions bigint, "
        "first_time timestamp_ntz, last_time timestamp_ntz, min_vehicles int, "
        "mean_vehicles double, max_vehicles int, intercept double, ar1 double, ar2 double, "
        "ma1 double, mae double",
        expected,
    )


def test_replay_throughput(spark, tables):
    start_time = time.monotonic()
    result = jobs.replay_throughput(spark, tables.path)
    elapsed = [row.elapsed_seconds for row in sorted(result.collect())]
    assert sorted(times := [1e-6, *elapsed, time.monotonic() - start_time]) == times

    total = len(tables.rows(COMPLETE_TRAINING_SQL))
    expected = []
    for batch_id, (offset, seconds) in enumerate(
        zip(range(0, total, 1000), elapsed, strict=True)
    ):
        sent = min(offset + 1000, total)
        metrics = seconds, sent / seconds, (total - sent) * seconds / sent
        expected.append(
            (batch_id, sent - offset, sent, total, 100 * sent / total, *metrics)
        )
    assert_rows(
        result,
        "batch_id bigint, records bigint, sent bigint, total bigint, percent double, "
        "elapsed_seconds double, records_per_second double, remaining_seconds double",
        expected,
    )


def assert_feed_forecasts(result, tables):
    files = tables.grouped(
        f"{COMPLETE_TRAINING_SQL} ORDER BY file_id, {TIME_ORDER_BY}", "file_id"
    )
    assert_rows(
        result,
        "file_id bigint, step int, records bigint, date_time timestamp_ntz, forecast double",
        (
            (file_id, step, len(rows), *rest)
            for file_id, rows in files.items()
            for step, *rest in forecast_next_day(rows)
        ),
    )


def test_replay_feeds_to_forecasts(spark, tables):
    assert_feed_forecasts(jobs.replay_feeds_to_forecasts(spark, tables.path), tables)


def test_feeds_load_incrementally_and_recover_from_failure(
    spark, awkward, tmp_path, monkeypatch
):
    lines = make_edge_case_tables()["train_lines"]
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"

    def run_job(rows):
        write_rows(data_dir / "train_lines.parquet", "train_lines", rows)
        return jobs.replay_feeds_to_forecasts(spark, str(data_dir), output_dir)

    def fail_on_manifest_write(table, rows, add=VersionedTable.add):
        return (
            Mock(side_effect=OSError)()
            if table.path.endswith("manifest")
            else add(table, rows)
        )

    run_job([row for row in lines if row[0] != 3 or row[1] < 100])
    redelivered_lines = [row for row in lines if row[0] == 3]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(feeds.VersionedTable, "add", fail_on_manifest_write)
        run_job(redelivered_lines)
    run_job(redelivered_lines)
    paths_before_rerun = list_output_paths(output_dir)
    assert_feed_forecasts(run_job(lines), awkward)
    assert list_output_paths(output_dir) == paths_before_rerun
    partitions = sorted(output_dir.glob("predictions/*/file_id=*"))
    assert [path.name for path in partitions] == [
        "file_id=-1",
        "file_id=3",
        "file_id=3",
    ]
    assert read_output_lines(partitions[0])[0] == "DateTime,Forecast"


def test_retrain_and_promote_models(spark, tables, tmp_path):
    stored = {
        model["junction"]: (model, residuals)
        for model, _, residuals, _ in filtered_series(tables)
    }
    expected, next_values = [], {}
    for junction, records in tables.junctions.items():
        y = counts(records)
        train_end = brute_force.compute_train_end(y)
        new_mae = brute_force.validate(y).one_step_mae
        model_id = stored_mae = None
        if junction in stored and len(y) > train_end:
            model_id, residuals = (
                stored[junction][0]["model_id"],
                stored[junction][1][train_end - len(y) :],
            )
            stored_mae = sum(map(abs, residuals)) / len(residuals)
            next_values[junction] = y[-1] - residuals[-1]
        if promoted := new_mae is not None and (
            stored_mae is None or stored_mae - new_mae > 1e-4
        ):
            next_values[junction] = brute_force.fit(y).forecast(y[:-1], 1)[0]
        expected += [(junction, model_id, stored_mae, new_mae, promoted)] * (
            len(y) > train_end
        )
    assert_rows(
        jobs.retrain_and_promote_models(spark, tables.path, tmp_path),
        "junction bigint, model_id bigint, stored_mae double, new_mae double, promoted boolean",
        expected,
    )

    models = VersionedTable(spark, tmp_path / "models").read()
    junction_by_model_id = dict(models.select("model_id", "junction").collect())
    assert len(set(junction_by_model_id.values())) == models.count()
    scored_df = predict_history(
        load_junction_series(spark, tables.path), get_latest_valid_models(models)
    )
    latest_df = scored_df.filter("pos = length AND length > 10").select(
        "junction", "prediction"
    )
    assert_rows(latest_df, "junction bigint, prediction double", next_values.items())


def test_refresh_forecasts_after_updates(spark, tables):
    merged = tables.grouped(
        f"WITH {MERGED_HISTORY} FROM merged WHERE COLUMNS(* EXCLUDE (id)) IS NOT NULL "
        f"ORDER BY junction, {TIME_ORDER_BY}",
        "junction",
    )
    assert_rows(
        jobs.refresh_forecasts_after_updates(spark, tables.path),
        f"junction bigint, {HOURLY_COLUMNS}",
        (
            (junction, *row)
            for junction, records in merged.items()
            for row in forecast_next_day(records)
        ),
    )


def test_small_feeds_share_files_without_splitting_batches(spark, tmp_path):
    csv_lines = [
        "ID,DateTime,Junction,Vehicles",
        *map(csv_line, make_hourly_records(4, list(range(7)))),
    ]
    lines = [
        (file_id, line_no, text)
        for file_id in range(-1, 19)
        for line_no, text in enumerate(csv_lines, start=1)
    ]
    write_rows(train_path := tmp_path / "train_lines.parquet", "train_lines", lines)
    feeds.send_feeds(spark, str(train_path), str(tmp_path / "feed"), batch_size=3)

    files = list((tmp_path / "feed/batches").rglob("part-*"))
    batches = []
    assert len(files) == 2
    for file in files:
        sent_records = map(json.loads, file.read_text().splitlines())
        for batch_key, records in groupby(sent_records, itemgetter("Feed", "Batch")):
            batches.append((*batch_key, [record["Vehicles"] for record in records]))
    feed_batches = list(enumerate([[0, 1, 2], [3, 4, 5], [6]]))
    assert sorted(batches) == [
        (file_id, *batch) for file_id in range(-1, 19) for batch in feed_batches
    ]
