"""Tests for idempotent and atomic table writes, file sinks and shared scratch space cleanup."""

import csv
import json
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import raise_error, xxhash64

from seriesflow.schemas import TABLE_SCHEMAS
from seriesflow.sources import versioned
from seriesflow.sources.sinks import (
    export_json_lines,
    write_forecast_csv,
    write_submission,
)
from seriesflow.sources.versioned import StreamTable, VersionedTable, overwrite_table
from seriesflow.workspace import materialize, scratch_scope
from tests.support.odd_rows import START
from tests.support.tables import make_df, read_output_lines

KEY_VALUE_SCHEMA = "key int, value string"


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(make_df(spark, [(1, "old")], KEY_VALUE_SCHEMA))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read().withColumn("value", raise_error("stopped").cast("string"))
        )
    assert table.read().collect() == [(1, "old")]
    assert overwrite_table(
        make_df(spark, [(1, "new")], KEY_VALUE_SCHEMA), tmp_path
    ).collect() == [(1, "new")]
    assert table.read().collect() == [(1, "new")]
    assert [Path(path).name for path in table.superseded()] == [
        "v00000002-full",
        "v00000001-full",
    ]


def test_upserts_keep_latest_value_per_key_and_are_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_DELTAS", 3)
    table = VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA, key=["key"])
    assert table.read().isEmpty()
    for i, value in enumerate(["e", "d", "c", "b", None]):
        table.add(
            make_df(spark, [(0, value), (i + 1, value)], KEY_VALUE_SCHEMA), f"write{i}"
        )
    assert dict(table.read().collect()) == {
        0: None,
        1: "e",
        2: "d",
        3: "c",
        4: "b",
        5: None,
    }
    assert dict(table.read(as_of=2).collect()) == {0: "d", 1: "e", 2: "d"}
    assert len(table.live_versions()) <= 3


def test_compacting_small_batches_does_not_rewrite_large_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        versioned, "list_names", list_names_spy := Mock(wraps=versioned.list_names)
    )
    table = StreamTable(spark, tmp_path, key=["id"])
    base = table.add(spark.range(0, 50_000, 1, 1).withColumn("value", xxhash64("id")))
    for batch in range(100):
        table.add(
            spark.range(batch, batch + 1, 1, 1).selectExpr("id", "0L AS value"),
            str(batch),
        )
    assert list_names_spy.call_count == 1

    reader = VersionedTable(spark, tmp_path)
    assert (
        base in reader.live_versions()
        and len(reader.live_versions()) <= versioned.MAX_DELTAS
    )
    assert reader.read().selectExpr("count(1)", "count_if(value = 0)").first() == (
        50_000,
        100,
    )


def test_upsert_replaces_all_rows_for_non_unique_key(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, key=["key"], unique=False)
    table.add(
        make_df(spark, [(1, "a"), (1, "b"), (2, "c"), (2, "c")], KEY_VALUE_SCHEMA)
    )
    table.add(make_df(spark, [(1, "d")], KEY_VALUE_SCHEMA))
    assert sorted(VersionedTable(spark, tmp_path).read().collect()) == [
        (1, "d"),
        *[(2, "c")] * 2,
    ]


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    for label in ["first", "first", "second"]:
        table.add(make_df(spark, [(1, "same")], KEY_VALUE_SCHEMA), label)
    assert table.read().count() == 2


def test_scratch_tables_use_shared_directory_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        (file_uri,) = materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
        path = Path(file_uri.removeprefix("file://"))
        assert spark.conf.get("spark.checkpoint.dir", "seriesflow-") in file_uri
        assert path.exists()
    assert not path.exists()


def test_each_forecast_run_writes_to_unique_timestamped_directory(spark, tmp_path):
    schema = "junction bigint, date_time timestamp_ntz, forecast double"
    forecasts_df = make_df(spark, [(4, datetime(2024, 3, 10, 2), 1.5)], schema)
    first_dir, second_dir = (
        write_forecast_csv(forecasts_df, tmp_path, ["junction"], run_time=START)
        for _ in range(2)
    )
    assert first_dir == f"{tmp_path}/predictions/20240309_000000"
    assert second_dir == f"{tmp_path}/predictions/20240309_000001"
    assert read_output_lines(first_dir) == [
        "Junction,DateTime,Forecast",
        "4,2024-03-10 02:00:00,1.5",
    ]


def test_write_submission_produces_sorted_standard_csv(spark, tmp_path):
    schema = "n int, id string, vehicles double"
    df = make_df(spark, [(2, 'a,"b"', None), (1, "007", 2.5)], schema)
    lines = read_output_lines(write_submission(df, tmp_path, ["n"]))
    assert list(csv.reader(lines)) == [
        ["ID", "Vehicles"],
        ["007", "2.5"],
        ['a,"b"', ""],
    ]


def test_json_export_reports_dropped_row_count(spark, tmp_path):
    records = [("a", START, 1, 5), (None, START, 1, 5), ("b", START, 1, None)]
    export = export_json_lines(
        make_df(spark, records, TABLE_SCHEMAS["traffic_counts"]), tmp_path
    )
    assert export.left_out == 2
    assert [json.loads(line)["ID"] for line in read_output_lines(export.folder)] == [
        "a"
    ]
