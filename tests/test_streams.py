"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

import os
import random
from pathlib import Path

import pytest

from seriesflow.queries import streams, streams_sql
from seriesflow.queries.inputs_sql import FEED_RECORDS
from seriesflow.schemas import TABLE_SCHEMAS
from seriesflow.sources import versioned
from seriesflow.sources.lines import MALFORMED
from seriesflow.sources.tables import MissingInputError
from seriesflow.streaming import aggregates, runner
from seriesflow.streaming.lagged import LagFeatureTable
from seriesflow.streaming.landing import land_lines
from seriesflow.streaming.revision import RevisionBounds
from seriesflow.streaming.runner import (
    MAX_BATCH_BYTES,
    for_each_batch,
    read_json_lines,
    read_progress,
)
from seriesflow.workspace import materialize
from tests.support import brute_force
from tests.support.compare import assert_rows, assert_table
from tests.support.odd_rows import HOUR, START, to_json_line, make_edge_case_tables
from tests.support.tables import counts, make_df, write_rows

STREAMS_WITH_REFERENCE_SQL = [
    name.lower() for name in vars(streams_sql) if name.startswith("STREAM_")
]


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the last batch's write."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_in_batches(spark, query, base_dir: Path):
    """Run the query after each of three feed files: early lines first, then the rest shuffled.

    The last file has a backdated modification time and arrives after a simulated crash.
    """
    tables = make_edge_case_tables()
    data_dir = base_dir / "data"
    output_dir = base_dir / "output"
    for name in ("feed_sessions", "issued_forecasts"):
        write_rows(data_dir / f"{name}.parquet", name, tables[name])
    sorted_rows = sorted(
        tables["feed_lines"], key=lambda row: row[3].partition("DateTime")[2]
    )
    early_rows = {
        row
        for i, row in enumerate(sorted_rows)
        if i < len(sorted_rows) // 3 or row[1] < 260
    }
    remaining_rows = [row for row in sorted_rows if row not in early_rows]
    random.Random(2).shuffle(remaining_rows)

    for index, batch in enumerate(
        [sorted(early_rows), remaining_rows[::2], remaining_rows[1::2]]
    ):
        path = data_dir / "feed_lines.parquet" / f"part-{index}.parquet"
        write_rows(path, "feed_lines", batch)
        if index == 2:
            os.utime(path, (START.timestamp(), START.timestamp()))
            delete_last_commit(output_dir)
        result = query(spark, str(data_dir), str(output_dir))
    return result


@pytest.mark.parametrize("name", STREAMS_WITH_REFERENCE_SQL)
def test_stream_matches_reference_sql_with_late_data_and_restart(
    spark, awkward, tmp_path, name
):
    result = run_in_batches(spark, getattr(streams, name), tmp_path)
    assert_table(result, awkward.arrow(getattr(streams_sql, name.upper())))


def assert_current_models(result, tables):
    expected = []
    sql = f"WITH {FEED_RECORDS} FROM complete_feed ORDER BY junction, date_time, id, vehicles"
    for junction, records in tables.grouped(sql, "junction").items():
        y = counts(records)
        model = brute_force.fit(y, (2, 1, 0), intercept=False)
        estimates = (
            [*model.second[1:], *model.forecast(y, 1)] if model.second else [None] * 3
        )
        expected.append((junction, len(y), *estimates))
    schema = (
        "junction bigint, records bigint, ar1 double, ar2 double, next_value double"
    )
    assert_rows(result, schema, expected)


def test_model_update(spark, tables):
    assert_current_models(streams.stream_model_update(spark, tables.path), tables)


def test_model_update_with_late_data_and_restart(spark, awkward, tmp_path):
    assert_current_models(
        run_in_batches(spark, streams.stream_model_update, tmp_path), awkward
    )


def test_lag_features_handle_small_batches_replays_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_DELTAS", 2)
    schema = "session_id bigint, line_no bigint, " + TABLE_SCHEMAS["traffic_counts"]
    lag_features, hours = LagFeatureTable(spark, str(tmp_path), lags=2), []
    for batch_id, batch in enumerate([[5], [6, 9], [], [10], [7], [1]]):
        batch_df = make_df(
            spark, [(1, h, "a", START + h * HOUR, 4, h) for h in batch], schema
        )
        for _ in range(1 + batch_id % 2):
            before_df, after_df = lag_features.add(batch_df, f"batch{batch_id}")
        affected = [hour for hour in hours if batch and hour >= batch[0]]
        assert (before_df.count(), after_df.count()) == (
            len(affected),
            len(affected + batch),
        )

        hours = sorted(hours + batch)
        stored_rows = (
            lag_features.table.read().select("vehicles", "lag_1", "lag_2").collect()
        )
        assert sorted(stored_rows) == list(
            zip(hours, [None, *hours], [None, None, *hours])
        )


@pytest.fixture
def json_files(tmp_path) -> str:
    # Three synthetic records among blank and malformed lines; the last has no trailing newline.
    first, second, third = (
        to_json_line((record_id, START, 1, 5)) for record_id in "123"
    )
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "0.json").write_text(f"{first}\n   \n\nnot json\n")
    (tmp_path / "feed" / "1.json").write_text(f"{second}\n5\n{third}")
    return str(tmp_path / "feed")


def test_landing_quarantines_malformed_lines_and_is_idempotent(
    spark, json_files, tmp_path
):
    for trigger_seconds in (0.1, None):
        lines_df = read_json_lines(spark, json_files, files_per_batch=1)
        rows = land_lines(lines_df, f"{tmp_path}/state", trigger_seconds).collect()
        assert sorted(row.id for row in rows if row.status != MALFORMED) == [
            "1",
            "2",
            "3",
        ]
        assert sorted(row.line for row in rows if row.status == MALFORMED) == [
            "5",
            "not json",
        ]
    assert len(list(tmp_path.glob("state/checkpoint/commits/[0-9]"))) == 2


def test_backlog_is_split_by_byte_limit_and_progress_is_recorded_per_batch(
    spark, configure, monkeypatch, tmp_path
):
    configure(
        {MAX_BATCH_BYTES.key: 3, "spark.sql.streaming.numRecentProgressUpdates": 8}
    )
    monkeypatch.setattr(runner, "_PROGRESS_SECONDS", 0.02)
    (tmp_path / "feed").mkdir()
    for i in range(20):
        (tmp_path / "feed" / f"{i}.json").write_text("{}\n")
    lines_df = read_json_lines(spark, f"{tmp_path}/feed")
    for_each_batch(lines_df, tmp_path, lambda batch_df, _: batch_df.count())
    progress = read_progress(spark, tmp_path).select("batch_id", "lines").collect()
    assert sorted(progress) == [(batch_id, 1) for batch_id in range(20)]


def test_hourly_totals_run_without_python_udfs(spark, awkward, monkeypatch, capsys):
    monkeypatch.setattr(
        aggregates, "for_each_batch", lambda stream, *_: stream.explain()
    )
    streams.stream_hourly_totals(spark, awkward.path)
    plan = capsys.readouterr().out
    assert "partial_min" in plan and "Arrow" not in plan and "Python" not in plan


def test_late_data_for_one_key_does_not_widen_scan_for_other_keys(
    spark, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": 5000})
    df = materialize(
        spark.range(0, 4000, 1, 1).selectExpr("id % 40 AS key", "id div 40 AS at")
    )
    batch_df = spark.range(40).selectExpr("id AS key", "IF(id = 7, 3L, 98L) AS at")
    affected_df = RevisionBounds(batch_df, "key", "at").reopened(df)
    assert affected_df.count() == 39 * 2 + 97
    affected_df.explain()
    pushed_filter = (
        "Or(GreaterThanOrEqual(at,98),And(EqualTo(key,7),GreaterThanOrEqual(at,3)))"
    )
    assert pushed_filter in capsys.readouterr().out


def test_failed_batch_raises_and_is_replayed_with_same_label(
    spark, json_files, tmp_path
):
    attempts = []

    def fail_first_attempt(batch_df, label):
        attempts.append((label, batch_df.count()))
        if len(attempts) == 1:
            raise RuntimeError("lost")

    with pytest.raises(Exception, match="lost"):
        for_each_batch(
            read_json_lines(spark, json_files), f"{tmp_path}/state", fail_first_attempt
        )
    for_each_batch(
        read_json_lines(spark, json_files), f"{tmp_path}/state", fail_first_attempt
    )
    assert attempts == [("batch0", 7)] * 2


def test_missing_feed_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="feed_lines"):
        streams.stream_land_records(spark, str(tmp_path))
