"""Test that the lag table refresh avoids unnecessary scans and handles edge-case records."""

import random
from dataclasses import replace
from unittest.mock import patch

import pytest

from seriesflow.operators import membership, series
from seriesflow.operators.skew import MAX_BROADCAST_BYTES, MIN_TASK_ROWS, find_hot_keys
from seriesflow.plans import refresh
from seriesflow.queries.inputs import load_junction_series
from seriesflow.queries.merging import refresh_lag_features
from seriesflow.queries.merging_sql import REFRESH_LAG_FEATURES
from seriesflow.sources.tables import read_table
from tests.support.compare import assert_table
from tests.support.odd_rows import (
    HOUR,
    START,
    make_hourly_records,
    generate_traffic_counts,
)
from tests.support.scans import count_scanned_rows
from tests.support.tables import write_tables

# Synthetic data: a long series between two short ones, with duplicates and null fields.
FIRST, LONG, LAST = (
    make_hourly_records(
        junction, generate_traffic_counts(random.Random(junction), size)
    )
    for junction, size in [(1, 24), (2, 72), (3, 24)]
)
RECORDS = [
    *FIRST,
    *LONG,
    *LAST,
    FIRST[12],
    (LONG[30][0], START, 3, 8),
    (None, START + 15 * HOUR, 1, 5),
    ("no junction", START, None, 5),
    ("no time", None, 1, 5),
    ("no count", START + 13 * HOUR, 3, None),
]
UPDATES = [
    (*row, START)
    for row in [
        FIRST[12],
        (*LONG[30][:3], 999),
        (*LAST[20][:2], None, 7),
        ("no count", START + 13 * HOUR, 3, 4),
        ("new", START, 4, 1),
        (None, START, 2, 1),
    ]
]


@pytest.fixture
def delivered(configure, tmp_path):
    configure({MIN_TASK_ROWS.key: 60})
    return write_tables(tmp_path, traffic_counts=RECORDS, count_updates=UPDATES)


@pytest.fixture
def stale(spark, delivered, tmp_path):
    store = refresh.HistoryStore(
        read_table(spark, delivered.path, "traffic_counts"), tmp_path / "state"
    )
    store.refresh_lag_table()
    store.merge(read_table(spark, delivered.path, "count_updates"))
    return store


def test_refresh_builds_id_lookup_once_and_finds_hot_keys_from_daily_counts(stale):
    input_dfs, hot_key_pairs = [], []

    def count_series_spy(records, count_series=refresh.count_series, **kwargs):
        input_dfs.append(records)
        combined_df = input_dfs[0].unionByName(records)
        hot_key_pairs.append(
            (kwargs["sized_by"], find_hot_keys(combined_df, ["junction"]))
        )
        return count_series(records, **kwargs)

    with (
        patch.object(refresh, "count_series", count_series_spy),
        patch.object(series, "find_hot_keys", wraps=find_hot_keys) as hot_keys_spy,
        patch.object(membership, "Lookup", wraps=membership.Lookup) as lookup_spy,
    ):
        stale.refresh_lag_table()
    assert (hot_keys_spy.call_count, lookup_spy.call_count) == (0, 1)
    by_days, by_records = hot_key_pairs[-1]
    assert replace(by_days, marked_in=None) == by_records and by_days.keys == [(2,)]


def test_refresh_sorts_long_series_without_scanning_short_series(stale):
    scanned_row_counts = []

    def sort_spy(records, *args, sort_and_number=series.sort_and_number):
        scanned_row_counts.append(count_scanned_rows(records))
        return sort_and_number(records, *args)

    with patch.object(series, "sort_and_number", sort_spy):
        stale.refresh_lag_table()
    assert scanned_row_counts == [len(LONG)] * 2


def test_short_series_filter_prunes_long_series_files(spark, delivered):
    series_df = load_junction_series(spark, delivered.path).rows(3)
    short_df = series_df.filter(f"{series.BLOCK} = {series.WHOLE}")
    assert len(series_df.inputFiles()) > len(short_df.inputFiles()) == 1


@pytest.mark.parametrize(
    "records, updates, broadcast_bytes",
    [
        (RECORDS, UPDATES, 10**6),
        (RECORDS, UPDATES, 0),
        (RECORDS, [], 0),
        ([], UPDATES, 10**6),
    ],
    ids=["odd rows", "no broadcasts", "no updates", "no history"],
)
def test_edge_case_updates_change_expected_rows(
    spark, configure, tmp_path, records, updates, broadcast_bytes
):
    configure({MIN_TASK_ROWS.key: 60, MAX_BROADCAST_BYTES.key: broadcast_bytes})
    tables = write_tables(tmp_path, traffic_counts=records, count_updates=updates)
    changed_df = refresh_lag_features(spark, tables.path, tmp_path / "state")
    assert_table(changed_df, tables.arrow(REFRESH_LAG_FEATURES))
    assert refresh_lag_features(spark, tables.path, tmp_path / "state").isEmpty()
