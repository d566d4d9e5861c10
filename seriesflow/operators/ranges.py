"""Explode rows into integer ranges of arbitrary length."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from seriesflow.operators.skew import get_shuffle_partitions

_MAX_ARRAY_SIZE = 1 << 14


def explode_range(
    frame: DataFrame, output_col: str, start: Column, end: Column, step: int = 1
) -> DataFrame:
    """Explode each row into ``output_col`` values from ``start`` to ``end`` inclusive, by ``step``.

    Short ranges are exploded without a shuffle. Long ranges are first split into blocks and
    explicitly repartitioned, because Spark would size the tasks by the small input. An empty range
    produces no rows.
    """
    stride = step * _MAX_ARRAY_SIZE
    with_bounds = frame.withColumns(
        {"_first": start.cast("bigint"), "_last": end.cast("bigint")}
    )
    blocks = (
        with_bounds.filter(f"_last - _first >= {stride}")
        .withColumn("_first", expr(f"explode(sequence(_first, _last, {stride}L))"))
        .repartition(get_shuffle_partitions(frame.sparkSession))
    )
    range_values = expr(
        f"explode(sequence(_first, least(_first + {stride - 1}, _last), {step}L))"
    )
    short_ranges = with_bounds.filter(f"_last - _first BETWEEN 0 AND {stride - 1}")
    return (
        short_ranges.unionByName(blocks)
        .withColumn(output_col, range_values)
        .drop("_first", "_last")
    )
