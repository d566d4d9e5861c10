"""Hot key detection and skew-aware joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    grouping_id,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from seriesflow.functions.columns import all_not_null


class NumericConf(NamedTuple):
    """An integer setting that can be overridden in the Spark session config."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# A key is never split below the minimum row count and is always split above the maximum.
MIN_TASK_ROWS = NumericConf("spark.seriesflow.minTaskRows", 10_000)
MAX_TASK_ROWS = NumericConf("spark.seriesflow.maxTaskRows", 1_000_000)

# Broadcast threshold, compared against a lookup table's measured size.
MAX_BROADCAST_BYTES = NumericConf("spark.seriesflow.maxBroadcastBytes", 32 << 20)

# Maximum number of hot keys inlined as literals in a query plan.
MAX_LISTED_KEYS = NumericConf("spark.seriesflow.maxListedKeys", 1000)

# Within the row limits above, a key is hot if it holds more than 1/N of the largest keys' rows.
_HOT_KEY_SPLITS = 4

# Expected number of sampled rows for the smallest possible hot key when sizes are estimated.
_SAMPLE_HITS = 200

_BYTES_PER_FIELD = 16


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task. If ``complete`` is false, only the largest are listed.

    The listed keys account for ``row_count`` of the ``table_rows`` total rows. If a table stores
    :attr:`predicate` as a partition column, ``marked_in`` is the name of that column.
    """

    schema: StructType
    keys: list[tuple]
    row_count: int
    table_rows: int
    complete: bool
    marked_in: str | None = None

    @property
    def predicate(self) -> Column:
        """A filter matching the rows with a listed key. Keys containing a null never match."""
        if self.marked_in:
            return col(self.marked_in)
        non_null_keys = [key for key in self.keys if None not in key]
        if len(self.schema) == 1:
            return col(self.schema.names[0]).isin([key[0] for key in non_null_keys])
        literals = [struct(*map(lit, key)).cast(self.schema) for key in non_null_keys]
        return struct(*self.schema.names).isin(literals)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def compute_rows_per_task(
    spark: SparkSession, row_count: float, num_splits: int
) -> int:
    """Return ``row_count / num_splits``, rounded up and clamped to the per-task row limits."""
    return min(
        max(math.ceil(row_count / num_splits), MIN_TASK_ROWS.value(spark)),
        MAX_TASK_ROWS.value(spark),
    )


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count needed to stay within the row limit, or 0 if Spark's default suffices.

    Spark sizes tasks by compressed bytes, and rows of small numbers compress very well. It also
    never creates more tasks than the session has shuffle partitions.
    """
    required_tasks = math.ceil(row_count / MAX_TASK_ROWS.value(spark))
    num_partitions = get_shuffle_partitions(spark)
    if required_tasks <= min(num_partitions, spark.sparkContext.defaultParallelism):
        return 0
    return max(required_tasks, num_partitions)


def find_hot_keys(
    frame: DataFrame,
    keys: Sequence[str],
    estimate: bool = False,
    weight: str | None = None,
) -> HotKeys:
    """Count the rows per key and return the largest keys that exceed the skew threshold.

    Only the key columns are read, and counts are partially aggregated before the shuffle. That
    does not help when nearly every key is unique, so ``estimate`` counts a sample instead. The
    result only affects how rows are partitioned, never which rows are processed. For a
    pre-aggregated table, the ``weight`` column holds the number of rows that each row represents.
    """
    spark = frame.sparkSession
    max_keys = MAX_LISTED_KEYS.value(spark)
    key_rows = frame.select(*keys)
    fraction = min(1.0, _SAMPLE_HITS / MIN_TASK_ROWS.value(spark)) if estimate else 1.0
    rows_to_count = frame.select(*keys, weight) if weight else key_rows
    rows_to_count = (
        rows_to_count.sample(fraction, seed=0) if fraction < 1 else rows_to_count
    )
    # The empty grouping set adds the total row count, which is sorted before the per-key counts.
    counts = rows_to_count.groupingSets([keys, []], *keys).agg(
        grouping_id().alias("_all"),
        (F.sum(weight) if weight else F.count("*")).alias("_rows"),
    )
    top_counts = counts.orderBy(desc("_all"), desc("_rows")).take(max_keys + 2)
    table_rows = round(top_counts[0]["_rows"] / fraction) if top_counts else 0

    key_sizes = {tuple(key): count / fraction for *key, _, count in top_counts[1:]}
    threshold = compute_rows_per_task(spark, sum(key_sizes.values()), _HOT_KEY_SPLITS)
    hot_keys = [key for key, size in key_sizes.items() if size > threshold]
    row_count = round(sum(key_sizes[key] for key in hot_keys[:max_keys]))
    schema = key_rows.schema.toNullable()
    return HotKeys(
        schema,
        hot_keys[:max_keys],
        row_count,
        table_rows,
        complete=len(hot_keys) <= max_keys,
    )


class Lookup:
    """A lookup table with one row per key, for joining to potentially skewed data.

    The table's size is measured once, and a small table is broadcast in full. Otherwise only its
    rows for the hottest keys are broadcast, so those keys are joined without a shuffle and only
    the remaining rows are shuffled.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = table
        self.keys = list(keys)
        integer_keys = [
            key for key in keys if isinstance(table.schema[key].dataType, IntegralType)
        ]
        bound_aggs = (array(F.min(key), F.max(key)) for key in integer_keys)
        size_bytes, *key_bounds = table.agg(
            F.sum(_estimate_row_bytes(table)), *bound_aggs
        ).first()
        self.is_empty = size_bytes is None
        self.is_small = (size_bytes or 0) <= MAX_BROADCAST_BYTES.value(
            table.sparkSession
        )
        self._key_spans = dict(zip(integer_keys, key_bounds))

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the table using ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if how in ("inner", "left_semi"):
            # Filter to the lookup table's key range so the scan can skip files outside it.
            for key, bounds in self._key_spans.items():
                rows = rows.filter(col(key).between(*bounds))
        if self.is_small:
            return rows.join(broadcast(self.table), self.keys, how)
        hot_keys = find_hot_keys(rows, self.keys, estimate=True)
        if not hot_keys.keys:
            return rows.join(self.table, self.keys, how)
        # Null keys never match, but a shuffle would still send them all to the same partition.
        is_null_or_hot = ~all_not_null(self.keys) | hot_keys.predicate
        hot_key_lookup = broadcast(self.table.filter(hot_keys.predicate))
        broadcast_joined = rows.filter(is_null_or_hot).join(
            hot_key_lookup, self.keys, how
        )
        return (
            rows.filter(~is_null_or_hot)
            .join(self.table, self.keys, how)
            .unionByName(broadcast_joined)
        )


def _estimate_row_bytes(table: DataFrame) -> Column:
    return sum(
        _estimate_value_bytes(col(field.name), field.dataType) for field in table.schema
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    payload_bytes = lit(0)
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            expr("0L"),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    return _BYTES_PER_FIELD + coalesce(payload_bytes, expr("0L"))
