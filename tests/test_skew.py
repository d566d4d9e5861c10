"""Test that hot keys are detected and that skew-aware joins neither drop nor duplicate rows."""

import pytest
from pyspark.sql.functions import expr

from seriesflow.operators.merge import filter_by_update_ids
from seriesflow.operators.skew import (
    MAX_BROADCAST_BYTES,
    MIN_TASK_ROWS,
    Lookup,
    find_hot_keys,
)


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame split evenly between one hot key, null keys and unique keys."""
    configure({MIN_TASK_ROWS.key: 500})
    key = expr("CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN CAST(id AS string) END")
    return spark.range(6000).withColumn("key", key)


@pytest.mark.parametrize("estimate", [False, True])
def test_find_hot_keys_returns_only_skewed_keys(skewed, estimate):
    hot_keys = find_hot_keys(skewed, ["key"], estimate)
    assert (set(hot_keys.keys), hot_keys.complete) == ({("hot",), (None,)}, True)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_matches_standard_join(spark, configure, skewed, how):
    configure({MAX_BROADCAST_BYTES.key: 100})
    df = spark.range(50).selectExpr(
        "IF(id = 0, 'hot', CAST(id AS string)) AS key", "id AS x"
    )
    lookup = Lookup(df, ["key"])
    assert not lookup.is_small
    actual = lookup.join(skewed, how)
    expected = skewed.join(df, "key", how)
    assert actual.orderBy("id").collect() == expected.orderBy("id").collect()


def test_lookup_size_accounts_for_variable_length_values(spark, configure):
    configure({MAX_BROADCAST_BYTES.key: 1000})
    df = spark.range(3)
    assert Lookup(df.selectExpr("CAST(id AS string) AS key"), ["key"]).is_small
    assert not Lookup(
        df.selectExpr("repeat(CAST(id AS string), 999) AS key"), ["key"]
    ).is_small
    nested_df = df.selectExpr(
        "id AS key", "struct(array(binary(repeat('x', 999)))) AS nested"
    )
    assert not Lookup(nested_df, ["key"]).is_small


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_large_update_set_prefilters_records_before_join(
    spark, configure, monkeypatch, how
):
    configure({MAX_BROADCAST_BYTES.key: 2000})
    df = spark.range(6000).selectExpr("nullif(string(id div 2), '7') AS id", "id AS x")
    updates_df = spark.range(0, 4000, 20).selectExpr("string(id) AS id")
    join_input_counts = []

    def spy_on_join(lookup, rows, how, original_join=Lookup.join):
        join_input_counts.append(rows.count())
        return original_join(lookup, rows, how)

    monkeypatch.setattr(Lookup, "join", spy_on_join)
    actual = filter_by_update_ids(updates_df, df, how)
    expected = df.join(updates_df, "id", how)
    assert actual.orderBy("x").collect() == expected.orderBy("x").collect()
    assert 300 <= sum(join_input_counts) < 600
