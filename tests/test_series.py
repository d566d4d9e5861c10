"""Test that positions, lags and running totals are independent of how series are partitioned."""

import random
from itertools import accumulate
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from seriesflow.operators.differencing import (
    difference,
    difference_with_initial_values,
    integrate,
)
from seriesflow.operators.features import (
    HoldoutSplit,
    chronological_split,
    build_lag_features,
)
from seriesflow.operators.pairing import join_by_position
from seriesflow.operators.ranges import explode_range
from seriesflow.operators.series import order_series
from seriesflow.operators.skew import MAX_LISTED_KEYS, MAX_TASK_ROWS, MIN_TASK_ROWS
from tests.support.scans import count_scanned_rows
from tests.support.tables import make_df

SIZES = {("a", 1): 90, ("a", 2): 12, ("", 1): 3, ("b", 7): 1}

LAYOUTS = {
    "every series whole": {},
    "one series in blocks": {MIN_TASK_ROWS.key: 20},
    "blocks shorter than the lags": {MIN_TASK_ROWS.key: 2, MAX_TASK_ROWS.key: 2},
    "too many long series to list": {MAX_TASK_ROWS.key: 5, MAX_LISTED_KEYS.key: 1},
}


def build_ordered_series(spark, values=(10, 12, 15, 11, 18, 20)):
    df = make_df(
        spark, [(1, *row) for row in enumerate(values)], "key int, t int, y int"
    )
    return order_series(df, ["key"], ["t"], "y")


@pytest.mark.parametrize("layout", LAYOUTS)
def test_results_are_independent_of_partition_layout(spark, configure, layout):
    configure(LAYOUTS[layout])
    rng = random.Random(1)
    points = {
        key: [(rng.randrange(9), rng.randrange(-5, 5)) for _ in range(size)]
        for key, size in SIZES.items()
    }
    rows = [(*key, *point) for key in points for point in points[key]] + [
        (None, 1, 0, 0)
    ]
    df = make_df(spark, rows, "name string, part int, t int, y int").repartition(3)
    labels = [(*key, size * 10) for key, size in SIZES.items()]

    series = order_series(df, ["name", "part"], ["t", "y"], "y")
    result = series.attach(
        series.rows(5), make_df(spark, labels, "name string, part int, x int")
    )
    result = series.running(result, {"total": "y"})

    expected = []
    for key, unsorted_points in points.items():
        y = [value for _, value in sorted(unsorted_points)]
        columns = zip(y, [None] + y, [None] * 5 + y, accumulate(y))
        expected += [
            (*key, pos, len(y), len(y) * 10, *row) for pos, row in enumerate(columns, 1)
        ]
    result = result.select(
        "name", "part", "pos", "length", "x", "y", "lag_1", "lag_5", "total"
    )
    assert sorted(result.collect()) == sorted(expected)
    assert series.has_long == bool(LAYOUTS[layout])


@pytest.mark.parametrize("size", [0, 1, 9, 200])
def test_single_series_lags_span_range_partitions(spark, configure, size):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    y = [None if t % 7 == 3 else t * 1.5 for t in range(size)]
    df = make_df(spark, list(enumerate(y))[::-1], "t int, y double").coalesce(2)
    lagged_df = order_series(df, [], ["t"], "y", lags=5).rows(5)
    actual = sorted(lagged_df.select("pos", "length", "lag_1", "lag_5").collect())
    assert actual == list(
        zip(range(1, size + 1), [size] * size, [None] + y, [None] * 5 + y)
    )


@pytest.mark.parametrize("lags_at_hand", [0, 5])
@pytest.mark.parametrize("size", [0, 1, 60])
def test_rows_after_slices_single_series_at_any_position(spark, size, lags_at_hand):
    points = [(t // 4 or None, None if t % 7 == 3 else t // 2) for t in range(size)]
    df = make_df(spark, points, "t int, y int").coalesce(2)
    series = order_series(df, [], ["t", "y"], "y", lags=lags_at_hand)
    columns = ["pos", "y", "lag_1", "lag_5"]
    all_rows = sorted(series.rows(5).select(columns).collect())
    for tail_size in (-9, 0, 1, 13, 14, 58, 99):
        actual = (
            series.rows_after(col("length") - tail_size, 5).select(columns).collect()
        )
        assert sorted(actual) == all_rows[max(size - tail_size, 0) :]


def test_single_series_scans_skip_unneeded_rows(spark, configure):
    configure({"parquet.page.row.count.limit": 100, "spark.sql.shuffle.partitions": 4})
    df = spark.range(20_000).selectExpr("id AS t", "id % 9 AS y")
    df_class = type(df)
    with patch.object(
        df_class, "collect", autospec=True, side_effect=df_class.collect
    ) as spy:
        series = order_series(df, [], ["t"], "y", lags=5)
    assert 1000 <= count_scanned_rows(series.rows_after(col("length") - 1000, 5)) < 1500
    (range_ends_df,) = spy.call_args.args
    assert 0 < count_scanned_rows(range_ends_df) < 1500


def test_blocks_respect_max_task_rows_when_all_rows_are_duplicates(spark, configure):
    configure({MIN_TASK_ROWS.key: 1, MAX_TASK_ROWS.key: 50})
    duplicates_df = spark.range(0, 1000, numPartitions=4).selectExpr(
        "1 AS key", "0 AS t", "5 AS y"
    )
    series = order_series(duplicates_df, ["key"], ["t"], "y")
    blocks = series.pack(series.rows(), ["pos"]).collect()
    assert len(series.long.rows.inputFiles()) == 4
    assert max(block.size for block in blocks) <= 50
    assert sorted(pos for block in blocks for pos in block.pos) == list(range(1, 1001))


def test_order_series_rejects_reserved_column_name(spark):
    with pytest.raises(ValueError, match="length"):
        order_series(spark.range(3).withColumn("length", lit(1)), [], ["id"], "length")


def test_difference_matches_known_values(spark):
    rows = difference(build_ordered_series(spark), 2).orderBy("pos").collect()
    assert [row.diff_1 for row in rows] == [None, 2, 3, -4, 7, 2]
    assert [row.diff_2 for row in rows] == [None, None, 1, -7, 11, -5]


@pytest.mark.parametrize("times", [1, 2, 3])
def test_integrate_inverts_differencing(spark, times):
    values = [10, 12, 15, 11, 18, 20]
    restored_df = integrate(
        difference_with_initial_values(build_ordered_series(spark, values), times),
        ["key"],
        times,
    )
    assert [row.level for row in restored_df.orderBy("pos").collect()] == values[times:]


@pytest.mark.parametrize(
    ("ratio", "rows", "train"), [(0.8, 6, 4), (0.29, 100, 29), (1, 3, 3)]
)
def test_split_rounds_down_without_floating_point_error(spark, ratio, rows, train):
    split = (
        chronological_split(build_ordered_series(spark, [7] * rows), ratio)
        .orderBy("pos")
        .collect()
    )
    assert [row.subset for row in split] == ["train"] * train + ["validation"] * (
        rows - train
    )


def test_holdout_split_rejects_invalid_ratio():
    with pytest.raises(ValueError, match="Not a valid split"):
        HoldoutSplit(train_ratio=1.5)


def test_lag_features_drop_rows_with_null_value_or_lag(spark):
    features_df = build_lag_features(
        build_ordered_series(spark, [1, 2, 3, None, 5, 6, 7]), lags=2
    )
    assert sorted(features_df.select("pos", "y", "lag_2").collect()) == [
        (3, 3, 1),
        (7, 7, 5),
    ]


def test_join_by_position_truncates_to_shorter_series(spark):
    right_df = make_df(spark, [(1, "b"), (1, "a"), (2, "c")], "key int, name string")
    joined_df = join_by_position(
        build_ordered_series(spark), order_series(right_df, ["key"], ["name"])
    )
    assert sorted(joined_df.select("pos", "y", "name").collect()) == [
        (1, 10, "a"),
        (2, 12, "b"),
    ]


def test_explode_range_fully_expands_large_range_across_partitions(spark):
    ranges_df = make_df(spark, [(5, 200_000), (3, 2)], "low int, high int")
    result = explode_range(ranges_df, "n", col("low"), col("high"))
    assert result.agg(count("n"), F.sum("n")).first() == (
        199_996,
        sum(range(5, 200_001)),
    )
    assert (
        result.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 50_000
    )


@pytest.mark.parametrize(
    "key", ["id div 10", "greatest(id div 10, 99)"], ids=["short", "long too"]
)
def test_partition_size_is_bounded_for_large_input(spark, configure, key):
    configure({MAX_TASK_ROWS.key: 250, "spark.sql.shuffle.partitions": 2})
    df = spark.range(3000).selectExpr(f"{key} AS key", "id AS t", "id * id % 97 AS y")
    series = order_series(df, ["key"], ["t"], "y")
    restored_df = integrate(
        difference_with_initial_values(series, 2).localCheckpoint(), ["key"], 2
    )
    partitions = restored_df.select("key", "pos", "level").rdd.glom().collect()
    expected = series.rows().filter("pos > 2").select("key", "pos", "y").collect()
    assert sorted(row for partition in partitions for row in partition) == sorted(
        expected
    )
    assert max(map(len, partitions)) <= 2 * 250
