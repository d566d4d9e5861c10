"""Distributed row numbering for groups that are too large for a window function."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    expr,
    from_json,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)
from pyspark.sql.types import DataType, LongType, StructField, StructType

from seriesflow.operators.skew import MIN_TASK_ROWS, Lookup, get_shuffle_partitions
from seriesflow.workspace import is_local, materialize

# Columns added by numbering: the 1-based row number and the row count of the group.
POS = "pos"
LENGTH = "length"

# Minimum range partition size, as a multiple of MIN_TASK_ROWS. Each partition is written as a
# file, so this avoids small files.
_TASKS_PER_RANGE = 4


@dataclass(frozen=True)
class Numbered:
    """A numbering result: ``rows`` with ``pos`` and ``length``, and one ``lengths`` row per group.

    If ``lags`` were precomputed, ``lagged`` holds the same rows plus the lag columns. For a
    globally numbered table, ``starts`` holds each range partition's first rank and row offset.
    """

    rows: DataFrame
    lengths: DataFrame
    lagged: DataFrame | None = None
    lags: int = 0
    starts: Sequence[tuple[int, int]] = ()

    def beyond(self, position: int) -> "Numbered":
        """Filter a globally numbered table to the rows after ``position``.

        The filter uses the stored rank so that it can be pushed down to the scan.
        """
        ranks = (
            first_rank + position - offset
            for first_rank, offset in self.starts
            if offset <= position
        )
        lagged = self.lagged.filter(col("_rank") >= max(ranks, default=0))
        return replace(self, rows=lagged.select(*self.rows.columns), lagged=lagged)


def lag_column_names(lags: int) -> list[str]:
    """Return the column names ``lag_1`` to ``lag_<lags>``."""
    return [f"lag_{offset}" for offset in range(1, lags + 1)]


def sort_and_number(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    row_count: int,
    few_groups: bool,
) -> Numbered:
    """Range-partition and sort the rows, then number them per group, keeping ``columns``."""
    # Size partitions by row count: Spark would coalesce them by bytes, and duplicate rows compress
    # to almost nothing.
    spark = frame.sparkSession
    max_partitions = row_count // (_TASKS_PER_RANGE * MIN_TASK_ROWS.value(spark))
    sorted_rows = _range_partition_and_sort(
        frame, [*keys, *order_by], min(max_partitions, get_shuffle_partitions(spark))
    )
    return add_partitioned_row_numbers(
        sorted_rows.select(*columns), keys, spark_partition_id(), few_groups
    )


def add_global_row_numbers(
    frame: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    value_col: str | None = None,
    lags: int = 0,
) -> tuple[Numbered, int]:
    """Number all rows as a single group whose ``key`` is 0; return the result and the row count.

    Uses one shuffle. The task that sorts a range partition also computes ``lags`` lags of the
    numeric ``value_col``. Partition offsets and the lags that cross partition boundaries are
    derived from one summary row per partition and embedded in the query plan.
    """
    spark = frame.sparkSession
    lag_cols = lag_column_names(lags)
    num_partitions = get_shuffle_partitions(spark)
    if is_local(spark):
        num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    ranked = _range_partition_and_sort(frame, order_by, num_partitions).select(*columns)
    value_type = frame.schema[value_col or key].dataType
    if lags:
        ranked = ranked.withColumn(
            "_lags", _make_partition_lag_fn(value_type, lag_cols)(value_col)
        )
        ranked = ranked.select(*columns, "_lags.*")
    id_exprs = {"_piece": spark_partition_id(), "_rank": monotonically_increasing_id()}
    ranked = materialize(ranked.withColumns(id_exprs))
    if lags:
        # Only a partition's last row has _size set, so the scan skips all pages but the last.
        summary_cols = [
            "_piece",
            expr("_rank - _size + 1"),
            "_size",
            value_col,
            *lag_cols[:-1],
        ]
        partition_summaries = ranked.filter(isnotnull("_size")).select(*summary_cols)
    else:
        partition_summaries = ranked.groupBy("_piece").agg(F.min("_rank"), count("*"))

    boundaries = [None] * max(num_partitions, 2)
    row_count = 0
    recent_values = []
    for partition_id, first_rank, size, *tail_values in sorted(
        partition_summaries.collect()
    ):
        boundaries[partition_id] = {
            "first": first_rank,
            "before": row_count,
            "recent": recent_values,
        }
        row_count = row_count + size
        recent_values = [*tail_values[:size], *recent_values][:lags]
    schema = f"array<struct<first bigint, before bigint, recent array<{value_type.simpleString()}>>>"
    boundary = from_json(lit(json.dumps(boundaries, default=str)), schema)[
        col("_piece")
    ]
    local_index = col("_rank") - boundary["first"]
    lagged = ranked.withColumns(
        {POS: boundary["before"] + local_index + 1, LENGTH: expr(f"{row_count}L")}
    )
    if lags:
        # Explode a one-element array so Spark does not inline this into every use of a lag.
        boundary_lags = concat(
            array_repeat(lit(None), local_index.cast("int")), boundary["recent"]
        )
        boundary_lags = explode_outer(when(local_index < lags, array(boundary_lags)))
        filled_lags = {
            name: coalesce(name, get("_carried", i)) for i, name in enumerate(lag_cols)
        }
        lagged = lagged.withColumn("_carried", boundary_lags).withColumns(filled_lags)
    lagged = lagged.select(*columns, POS, LENGTH, "_rank", *lag_cols)
    lengths = spark.range(0, min(row_count, 1), 1, 1).selectExpr(
        f"0 AS {key}", f"{row_count}L AS {LENGTH}"
    )
    starts = [(entry["first"], entry["before"]) for entry in boundaries if entry]
    return (
        Numbered(lagged.drop("_rank", *lag_cols), lengths, lagged, lags, starts),
        row_count,
    )


def add_partitioned_row_numbers(
    frame: DataFrame,
    keys: Sequence[str],
    partition_id: Column,
    few_groups: bool = False,
) -> Numbered:
    """Number the rows of groups that span ascending partitions, each sorted within one task.

    A row's number is its position in its partition plus the group's row count in earlier
    partitions, so no task has to process a whole group. Partitioning can be nondeterministic, so
    the rows are materialized before they are counted. Set ``few_groups`` only if the number of
    groups is known to be small: their per-partition offsets are then broadcast without a size
    check.
    """
    ranked = materialize(
        frame.withColumns(
            {"_piece": partition_id, "_rank": monotonically_increasing_id()}
        )
    )
    partition_keys = [*keys, "_piece"]
    group_window = Window.partitionBy(*keys)
    offsets = (
        ranked.groupBy(*partition_keys)
        .agg(F.min("_rank").alias("_first"), count("*").alias("_rows"))
        .withColumn(
            "_before",
            F.sum("_rows").over(group_window.orderBy("_piece")) - col("_rows"),
        )
        .withColumn(LENGTH, F.sum("_rows").over(group_window))
    )
    if few_groups:
        offsets = broadcast(frame.sparkSession.createDataFrame(offsets.toArrow()))
        rows = ranked.join(offsets, partition_keys)
    else:
        offsets = materialize(offsets)
        rows = Lookup(offsets, partition_keys).join(ranked)

    position = expr("_before + _rank - _first + 1").alias(POS)
    return Numbered(
        rows=rows.select(*frame.columns, position, LENGTH),
        lengths=offsets.filter("_before = 0").select(*keys, LENGTH),
    )


def _range_partition_and_sort(
    frame: DataFrame, order_by: Sequence[str], num_partitions: int
) -> DataFrame:
    # Use the input partition id as the last range key so that even identical rows can be split.
    return (
        frame.withColumn("_source", spark_partition_id())
        .repartitionByRange(max(num_partitions, 2), *order_by, "_source")
        .sortWithinPartitions(*order_by)
    )


def _make_partition_lag_fn(value_type: DataType, lag_cols: list[str]):
    """Build an Arrow UDF that computes lags within a partition, avoiding a window's extra shuffle.

    The UDF also sets ``_size`` to the partition's row count on its last row.
    """

    def compute_lags(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prev_values, row_count = None, 0
        for batch, next_batch in pairwise(chain(batches, [None])):
            prev_values = (
                pa.nulls(len(lag_cols), batch.type)
                if prev_values is None
                else prev_values
            )
            padded = pa.concat_arrays([prev_values, batch])
            lag_arrays = [
                padded.slice(start, len(batch))
                for start in reversed(range(len(lag_cols)))
            ]
            prev_values = padded[len(batch) :]
            row_count = row_count + len(batch)
            final_size = pa.array(
                [row_count if next_batch is None else None], pa.int64()
            )
            sizes = pa.concat_arrays(
                [pa.nulls(len(batch) - 1, final_size.type), final_size]
            )
            yield pa.StructArray.from_arrays([*lag_arrays, sizes], [*lag_cols, "_size"])

    schema = StructType([StructField(name, value_type) for name in lag_cols]).add(
        "_size", LongType()
    )
    return arrow_udf(compute_lags, schema).asNondeterministic()
