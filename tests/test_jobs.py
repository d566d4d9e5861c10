"""Test job outputs, reruns, recovery after interruption and handling of missing input."""

import json
import random
import shutil
import time
from pathlib import Path
from unittest.mock import DEFAULT, patch

import pytest

from seriesflow import cli
from seriesflow.models.forecast import forecast_hours
from seriesflow.operators.features import build_lag_features
from seriesflow.operators.traffic import count_series
from seriesflow.plans import refresh
from seriesflow.plans.forecast_table import upsert_forecast_runs
from seriesflow.plans.ingest import run_ingest_forecast
from seriesflow.plans.refresh import HistoryStore, run_refresh
from seriesflow.plans.replay import DeliveryMismatchError, receive_replay, run_replay
from seriesflow.queries.merging_sql import MERGE_COUNT_UPDATES, MERGE_LATEST_FORECASTS
from seriesflow.schemas import TABLE_SCHEMAS
from seriesflow.sources import versioned
from seriesflow.sources.tables import read_table
from seriesflow.sources.versioned import VersionedTable
from seriesflow.streaming.runner import for_each_batch, read_json_lines
from tests.support import brute_force
from tests.support.compare import assert_table
from tests.support.odd_rows import (
    HOUR,
    START,
    csv_line,
    make_hourly_records,
    generate_traffic_counts,
)
from tests.support.tables import make_df, read_output_lines

HEADER = "ID,DateTime,Junction,Vehicles"
COUNTS = generate_traffic_counts(random.Random(9), 100)
RECORDS = make_hourly_records(4, COUNTS)


def write_csv(path: Path, header: str, rows: list[tuple]) -> Path:
    path.write_text("\n".join([header, *map(csv_line, rows)]) + "\n")
    return path


@pytest.fixture
def train(tmp_path) -> Path:
    # The last line is intentionally malformed.
    rows = [*reversed(RECORDS), ("no record",)]
    return write_csv(tmp_path / "train.csv", HEADER, rows)


@pytest.fixture
def requests(tmp_path) -> Path:
    rows = [(f"00{hour}", START + (100 + hour) * HOUR, 4) for hour in range(3)]
    return write_csv(tmp_path / "test.csv", "ID,Datetime,Junction", rows)


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit code and stdout."""
    return lambda command: (cli.main(command.split()), capsys.readouterr().out.strip())


def read_versioned_table(spark, path):
    return VersionedTable(spark, path).read()


def test_batch_job_rerun_from_csv_overwrites_outputs(
    spark, run, train, requests, tmp_path
):
    command = f"batch --train {train} --test {requests} --output {tmp_path}/out"
    run(f"{command} -p 1 -d 1 -q 0 --by-junction")
    status, submission = run(command)

    order, mae = brute_force.select_best_order(COUNTS)
    expected = brute_force.fit(COUNTS, order, intercept=order[1] == 0).forecast(
        COUNTS, 3
    )
    header, *rows = (line.split(",") for line in read_output_lines(submission))
    assert (status, header) == (0, ["ID", "Vehicles"])
    assert [record_id for record_id, _ in rows] == ["000", "001", "002"]
    assert [float(value) for _, value in rows] == pytest.approx(expected)

    (model,) = read_versioned_table(spark, tmp_path / "out/models").collect()
    assert (model.p, model.d, model.q, model.mae) == pytest.approx((*order, mae))
    assert read_versioned_table(spark, tmp_path / "out/scores").count() == 18
    counts_by_kind = (
        read_versioned_table(spark, tmp_path / "out/chart").groupBy("kind").count()
    )
    assert dict(counts_by_kind.collect()) == {"actual": 100, "forecast": 3}
    malformed_df = read_versioned_table(spark, tmp_path / "out/train").filter(
        "status = 'malformed'"
    )
    assert malformed_df.select("line_no", "line").collect() == [(102, "no record")]


def test_batch_job_reports_when_no_order_fits(run, requests, tmp_path, caplog):
    constant_csv = write_csv(
        tmp_path / "stuck.csv", HEADER, make_hourly_records(4, [7] * 50)
    )
    status, _ = run(
        f"batch --train {constant_csv} --test {requests} --output {tmp_path} --by-junction"
    )
    assert status == cli.NO_MODEL
    assert "No order could be fitted" in caplog.text
    status, submission = run(
        f"batch --train {constant_csv} --test {requests} --output {tmp_path}"
    )
    assert (status, read_output_lines(submission)) == (cli.NO_MODEL, ["ID,Vehicles"])


def test_missing_input_exits_with_error_message(run, tmp_path, caplog):
    assert run(f"replay --train {tmp_path}/none.csv --output {tmp_path}") == (
        cli.MISSING_INPUT,
        "",
    )
    assert f"Input not found: {tmp_path}/none.csv" in caplog.text


def test_cli_replay_and_ingest(spark, run, train, tmp_path, caplog):
    replay_command = f"replay --train {train} --output {tmp_path}/sent --batch-size 40"
    _, feed_dir = run(replay_command)
    batches = [
        read_output_lines(path) for path in sorted(Path(feed_dir).glob("batch_id=*"))
    ]
    assert [len(batch) for batch in batches] == [40, 40, 20]
    assert [
        json.loads(line)["Vehicles"] for batch in batches for line in batch
    ] == COUNTS
    assert "Sent 100 records in 3 batches" in caplog.text
    assert run(replay_command) == (0, feed_dir)
    metrics = read_versioned_table(spark, tmp_path / "sent/metrics")[
        "batch_id", "records", "sent", "percent"
    ]
    assert sorted(metrics.collect()) == [
        (0, 40, 40, 40),
        (1, 40, 80, 80),
        (2, 20, 100, 100),
    ]

    path_args = f"--feed {feed_dir} --state {tmp_path}/state --output {tmp_path}"
    ingest_command = f"ingest {path_args} --json-files --horizon 2"
    success_marker = Path(feed_dir) / "_SUCCESS"
    success_marker.unlink()
    assert run(ingest_command)[0] == cli.NO_MODEL
    success_marker.touch()
    status, predictions_dir = run(ingest_command)
    assert f"{tmp_path}/summaries, errors in {tmp_path}/forecasts" in caplog.text

    header, *rows = (
        line.split(",") for line in read_output_lines(f"{predictions_dir}/session_id=0")
    )
    expected = brute_force.fit(COUNTS, intercept=False).forecast(COUNTS, 2)
    assert (status, header) == (0, ["DateTime", "Forecast"])
    assert [time for time, _ in rows] == [
        str(START + hours * HOUR) for hours in (100, 101)
    ]
    assert [float(value) for _, value in rows] == pytest.approx(expected)


def test_duplicate_batch_delivery_is_detected(spark, train, tmp_path):
    replay = run_replay(spark, str(train), f"{tmp_path}/sent", batch_size=60)
    batch_dir = Path(replay.folder) / "batch_id=1"
    (batch_dir / "again.txt").write_text("\n".join(read_output_lines(batch_dir)))
    with pytest.raises(
        DeliveryMismatchError, match="Sent 100 records but received 140"
    ):
        receive_replay(replay, f"{tmp_path}/state")


def test_rate_limited_reader_receives_batches_in_order(spark, train, tmp_path):
    replay = run_replay(spark, str(train), f"{tmp_path}/sent", batch_size=9)
    lines = read_json_lines(spark, replay.folder, files_per_batch=1)
    batch_ids = []
    for_each_batch(
        lines, f"{tmp_path}/state", lambda df, _: batch_ids.append(df.first().batch_id)
    )
    assert batch_ids == list(range(12))


def test_rate_limited_sender_sleeps_only_between_batches(spark, train, tmp_path):
    with patch.object(time, "sleep") as sleep:
        run_replay(spark, str(train), str(tmp_path), batch_size=40, paced=True)
    pauses = [call.args[0] for call in sleep.call_args_list if call.args[0] > 2]
    assert len(pauses) == 2 and all(4 < pause < 5 for pause in pauses)


@pytest.mark.parametrize("by_junction", [False, True])
def test_ingest_forecasts_second_replay_to_same_output(spark, tmp_path, by_junction):
    halves = RECORDS[:50], RECORDS[50:]
    for half in halves:
        train = write_csv(tmp_path / "train.csv", HEADER, half)
        feed_dir = run_replay(spark, str(train), f"{tmp_path}/sent").folder
        result = run_ingest_forecast(
            spark,
            feed_dir,
            f"{tmp_path}/state",
            tmp_path,
            json_files=True,
            by_junction=by_junction,
        )
    series = [COUNTS] if by_junction else [COUNTS[:50], COUNTS[50:]]
    expected = [
        x for y in series for x in brute_force.fit(y, intercept=False).forecast(y, 24)
    ]
    assert [
        row.forecast for row in sorted(result.forecasts.collect())
    ] == pytest.approx(expected)
    assert sorted(result.sessions.select("session_id", "records").collect()) == [
        (0, 50),
        (1, 50),
    ]


def test_interrupted_or_repeated_refresh_matches_full_recompute(
    spark, awkward, tmp_path
):
    history = read_table(spark, awkward.path, "traffic_counts")
    updates = read_table(spark, awkward.path, "count_updates")
    records = awkward.frame(spark, MERGE_COUNT_UPDATES).drop("origin")
    series = count_series(records, keep=["id"])

    interrupted_store = HistoryStore(history, tmp_path)
    interrupted_store.refresh_forecasts()
    interrupted_store.refresh_lag_table()
    interrupted_store.merge(updates)
    assert_table(
        run_refresh(history, updates, tmp_path), forecast_hours(series).toArrow()
    )

    store = HistoryStore(history, tmp_path)
    assert_table(store.read(), records.toArrow())
    assert not store.refresh_lag_table().isEmpty()
    assert store.refresh_lag_table().isEmpty()
    expected = build_lag_features(series).drop("pos")
    expected = (
        expected.groupBy(expected.columns).count().withColumnRenamed("count", "copies")
    )
    assert_table(store.lag_table().read().select(expected.columns), expected.toArrow())


def test_small_update_is_incremental_and_preserves_quarantined_rows(spark, tmp_path):
    def make_updates_df(*records):
        return make_df(
            spark, [(*row, START) for row in records], TABLE_SCHEMAS["count_updates"]
        )

    records = make_hourly_records(4, generate_traffic_counts(random.Random(3), 500))
    store = HistoryStore(
        make_df(spark, records, TABLE_SCHEMAS["traffic_counts"]), tmp_path
    )
    store.merge(make_updates_df(*[(None, START, 4, 1)] * 2))
    store.refresh_lag_table()
    store.merge(
        make_updates_df(
            (*records[240][:3], 999), (None, START, 4, 1), (None, START, 4, 2)
        )
    )
    with patch.object(refresh, "count_series", wraps=count_series) as count_series_spy:
        row_counts = []
        count_series_spy.side_effect = (
            lambda df, **_: row_counts.append(df.count()) or DEFAULT
        )
        assert store.refresh_lag_table().count() == 2 * 11
    assert row_counts == [3 * 24] * 2
    assert spark.read.parquet(f"{tmp_path}/records/*").count() == 1
    quarantined_rows = read_versioned_table(
        spark, tmp_path / "updates_without_id"
    ).collect()
    assert sorted(row.vehicles for row in quarantined_rows) == [1, 1, 2]


def test_forecasts_are_rebuilt_after_superseded_versions_are_deleted(
    spark, awkward, tmp_path
):
    store = HistoryStore(read_table(spark, awkward.path, "traffic_counts"), tmp_path)
    updates = read_table(spark, awkward.path, "count_updates")
    store.merge(updates.filter("junction = 2"))
    store.refresh_forecasts()
    with patch.object(versioned, "MAX_DELTAS", 2):
        store.merge(updates)
        store.merge(updates)
    for version_dir in (
        superseded_dirs := VersionedTable(spark, tmp_path / "records").superseded()
    ):
        shutil.rmtree(version_dir)
    assert len(superseded_dirs) == 2
    assert_table(
        store.refresh_forecasts(), forecast_hours(count_series(store.read())).toArrow()
    )


def test_forecast_upsert_is_order_independent_and_idempotent(spark, awkward, tmp_path):
    issued_df = read_table(spark, awkward.path, "issued_forecasts")
    is_new = "day(issued_at) > 9"
    for batch_df in (
        issued_df.filter(is_new),
        issued_df.filter(f"NOT {is_new}"),
        issued_df.filter("junction = 1"),
    ):
        latest_df = upsert_forecast_runs(batch_df, tmp_path)
    assert_table(latest_df, awkward.arrow(MERGE_LATEST_FORECASTS))


def test_queries_can_be_listed_and_run_by_name(spark, run, awkward, tmp_path):
    assert "forecast_next_day" in run("list")[1]
    status, stdout = run(
        f"query series_summary --data {awkward.path} --output {tmp_path}"
    )
    assert status == 0 and "mean_vehicles" in stdout
    assert read_versioned_table(spark, tmp_path).count() == 1
