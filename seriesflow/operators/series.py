"""Row numbers, lags and running totals over ordered series of any length.

A window partitioned by key processes each series in one task, which becomes a straggler when one
series holds a large part of the table. Here only *short* series, those that fit in one task's
share of the rows, use such a window directly. A *long* series is numbered with a distributed sort
and split by position into blocks. Windows then run per block: lags use a few overlap rows copied
from before the block, and running sums use one total per earlier block. For large tables, the
number of partitions scales with the row count, so the amount each task sorts stays bounded.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
)

from seriesflow.functions.columns import all_not_null, quote_identifiers
from seriesflow.operators.numbering import (
    LENGTH,
    POS,
    Numbered,
    lag_column_names,
    add_global_row_numbers,
    sort_and_number,
)
from seriesflow.operators.skew import (
    HotKeys,
    find_hot_keys,
    get_shuffle_partitions,
    compute_rows_per_task,
    compute_task_count,
)

# The block id column. A short series is one block with id WHOLE; a long series' ids start at 0.
BLOCK = "block"
WHOLE = -1

# Placeholder key column used when the whole table is a single series.
ONLY_SERIES = "only_series"

# Optional column counting omitted rows whose value and lags are all 0. Model fits include them.
SKIPPED_ZEROS = "skipped_zeros"

# Maximum number of rows collected into one array.
PACK_ROWS = 4096

# Blocks are hash-partitioned, which is balanced only if every shuffle partition gets several.
_BLOCKS_PER_PARTITION = 4

_WHOLE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# SQL templates that combine a block's running aggregate with the aggregate of earlier blocks.
_WITH_CARRIED = {"sum": "coalesce({0} + {1}, {0}, {1})", "max": "greatest({0}, {1})"}


@dataclass(frozen=True)
class Series:
    """A set of ordered series and their partitioning.

    Created by :func:`order_series`. :meth:`rows` returns a regular DataFrame; the other methods
    take that DataFrame, or one derived from it that still has the keys, ``pos`` and ``block``.
    """

    keys: tuple[str, ...]
    order_by: tuple[str, ...]
    value: str | None
    columns: tuple[str, ...]
    short: DataFrame | None = None
    long: Numbered | None = None
    long_rows: int = 0
    block_rows: int = 0
    tasks: int = 0

    @property
    def time(self) -> str:
        """The name of the first sort column."""
        return self.order_by[0]

    @property
    def is_single(self) -> bool:
        """Whether the whole table is one series."""
        return self.keys == (ONLY_SERIES,)

    @property
    def is_empty(self) -> bool:
        """Whether this is a single series with no rows; a keyed series always has at least one."""
        return self.is_single and not self.long_rows

    @property
    def has_long(self) -> bool:
        """Whether any series is split into blocks."""
        return self.long is not None

    @property
    def block_keys(self) -> list[str]:
        """The partition columns, whose groups each fit in one task."""
        return [*self.keys, BLOCK] if self.has_long else list(self.keys)

    def lagged(self, offset: int) -> str:
        """Return the SQL name of the :meth:`rows` column holding the value lagged by ``offset``."""
        return f"lag_{offset}" if offset else f"`{self.value}`"

    def rows(self, lags: int = 0) -> DataFrame:
        """Return rows with ``pos``, ``length``, ``block`` and the value's ``lag_1..lag_<lags>``."""
        if self.short is None and lags <= self.long.lags:
            rows = self.long.lagged if lags else self.long.rows
            block_id = F.expr(self._block_of(POS)).alias(BLOCK)
            return rows.select(
                *self.columns, POS, LENGTH, block_id, *lag_column_names(lags)
            )

        rows = self._in_tasks(self._in_blocks(lags))
        # Sort columns after pos do not affect the order of a long series. Listing them prevents
        # column pruning, so that all passes over the rows within a query can reuse one shuffle.
        over = self._over(
            [name for name in (POS, LENGTH, *self.order_by) if name in rows.columns]
        )
        numbering_exprs = {
            POS: f"CAST(row_number() OVER ({over}) AS bigint)",
            LENGTH: f"count(1) OVER ({over} {_WHOLE_FRAME})",
        }
        if self.short is None:
            numbering_exprs = {name: name for name in numbering_exprs}
        elif self.has_long:
            numbering_exprs = {
                name: f"coalesce({name}, {expr})"
                for name, expr in numbering_exprs.items()
            }
        windowed = rows.selectExpr(
            *quote_identifiers(self.columns),
            *(f"{expr} AS {name}" for name, expr in numbering_exprs.items()),
            BLOCK,
            *_build_lag_exprs(self.value, lags, over),
        )
        return self._without_borrowed(windowed)

    def rows_after(self, position: Column, lags: int) -> DataFrame:
        """Return the :meth:`rows` after ``position``, an expression in terms of ``length``."""
        series = self
        if self.has_long and self.long.starts:
            # A single series has a known length, so the position evaluates to a constant.
            spark = self.long.rows.sparkSession
            length_table = spark.sql(f"VALUES ({self.long_rows}L) AS series({LENGTH})")
            series = replace(
                self,
                long=self.long.beyond(length_table.select(position).first()[0] - lags),
            )
        elif self.short is None:
            required_rows = self.long.rows.filter(col(POS) > position - lags)
            series = replace(self, long=replace(self.long, rows=required_rows))
        return series.rows(lags).filter(col(POS) > position)

    def with_lags(self, rows: DataFrame, column: str, lags: int) -> DataFrame:
        """Add ``lag_1..lag_<lags>`` of any column to rows with consecutive positions."""
        if self.has_long:
            target_blocks = (
                f"IF({BLOCK} = {WHOLE}, array({BLOCK}), {self._blocks_reached(lags)})"
            )
            rows = rows.withColumn(BLOCK, F.expr(f"explode({target_blocks})"))
        lagged = self._in_tasks(rows).selectExpr(
            "*", *_build_lag_exprs(column, lags, self._over([POS]))
        )
        return self._without_borrowed(lagged)

    def running(
        self, rows: DataFrame, columns: Mapping[str, str], how: str = "sum"
    ) -> DataFrame:
        """Add the running ``sum`` or ``max`` of columns, given as ``{result: source}``."""
        running_window = (
            f"{self._over([POS])} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        )
        windowed = self._in_tasks(rows).withColumns(
            {
                name: F.expr(f"{how}({source}) OVER ({running_window})")
                for name, source in columns.items()
            }
        )
        if not self.has_long:
            return windowed

        prefix_window = (
            f"PARTITION BY {', '.join(quote_identifiers(self.keys))} ORDER BY {BLOCK} "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        prefix_totals = (
            rows.filter(f"{BLOCK} != {WHOLE}")
            .groupBy(*self.block_keys)
            .agg(
                *(
                    F.expr(f"{how}({source}) AS {name}")
                    for name, source in columns.items()
                )
            )
            .selectExpr(
                *quote_identifiers(self.block_keys),
                *(
                    f"{how}({name}) OVER ({prefix_window}) AS _{name}"
                    for name in columns
                ),
            )
        )
        totals = {
            name: F.expr(_WITH_CARRIED[how].format(name, f"_{name}"))
            for name in columns
        }
        joined = windowed.join(prefix_totals.hint("merge"), self.block_keys, "left")
        return joined.withColumns(totals).select(*windowed.columns)

    def by_block(self, rows: DataFrame) -> DataFrame:
        """Repartition the rows of long series by block, before wider columns are derived.

        Both passes of :meth:`running` then reuse this shuffle. The partition count is explicit
        because Spark would coalesce partitions based on the byte size of the narrow rows.
        """
        num_blocks = max(self.long_rows // self.block_rows, 2)
        num_partitions = self.tasks or min(
            num_blocks, get_shuffle_partitions(rows.sparkSession)
        )
        # The block totals pass applies this filter; both passes need it to share one shuffle.
        return rows.filter(col(BLOCK) != WHOLE).repartition(
            num_partitions, *self.block_keys
        )

    def attach(
        self, rows: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a table with at most one row per series, such as fitted models, to the rows.

        The table is broadcast only for a single series, since it otherwise grows with the data.
        Its rows are instead replicated for each block of a long series, so the join reuses the
        existing partitioning of the series' rows.
        """
        if self.is_single:
            return rows.join(broadcast(table), ONLY_SERIES, how)
        if self.has_long:
            lengths = self.long.lengths.withColumnRenamed(LENGTH, "_long")
            target_blocks = f"IF(_long IS NULL, array({WHOLE}L), sequence(0L, {self._block_of('_long')}))"
            table = (
                table.join(lengths, list(self.keys), "left")
                .withColumn(BLOCK, F.expr(f"explode({target_blocks})"))
                .drop("_long")
            )
        return rows.join(table.hint("merge"), self.block_keys, how)

    def pack(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        extra_aggs: Sequence[Column] = (),
        chunk_rows: int = PACK_ROWS,
    ) -> DataFrame:
        """Collect columns into arrays in series order, for recurrences a window cannot express.

        Returns one row per chunk of up to ``chunk_rows`` rows in a block, which bounds the array
        size. Each row includes ``first_pos``, ``size`` and the aggregates in ``extra_aggs``.
        """
        group_cols = [
            *self.keys,
            BLOCK,
            F.expr(f"({POS} - 1) div {chunk_rows} AS _chunk"),
        ]
        row_struct = struct(*dict.fromkeys([POS, *columns]))
        sorted_structs = sort_array(collect_list(row_struct)).alias("_packed")
        return (
            rows.groupBy(*group_cols)
            .agg(
                sorted_structs,
                F.min(POS).alias("first_pos"),
                count("*").alias("size"),
                *extra_aggs,
            )
            .withColumns({name: col("_packed")[name] for name in columns})
            .drop("_packed", "_chunk")
        )

    def in_block_order(self, packed: DataFrame) -> DataFrame:
        """Partition the output of :meth:`pack` by block and sort each block's chunks in order."""
        partitioned = (
            self._in_tasks(packed)
            if self.tasks
            else packed.repartition(*self.block_keys)
        )
        return partitioned.sortWithinPartitions(*self.block_keys, "first_pos")

    def ending(self, num_values: int) -> list[Column]:
        """Build aggregates for a series' ``last_time`` and ``recent`` values.

        ``recent`` holds the last ``num_values`` values, newest first. Both aggregates are null for
        a group that does not contain the series' last row.
        """
        recent_values = f"CAST(array({', '.join(map(self.lagged, range(num_values)))}) AS array<double>)"
        return [
            F.expr(f"first(IF({POS} = {LENGTH}, {expr}, NULL), true) AS {name}")
            for name, expr in [
                ("last_time", f"`{self.time}`"),
                ("recent", recent_values),
            ]
        ]

    def _in_blocks(self, lags: int) -> DataFrame:
        """Assign each row to its block and replicate it to later blocks that need it for lags."""
        short_series = (
            None
            if self.short is None
            else self.short.withColumn(BLOCK, F.expr(f"{WHOLE}L"))
        )
        if not self.has_long:
            return short_series
        long_series = self.long.rows.withColumn(
            BLOCK, F.expr(f"explode({self._blocks_reached(lags)})")
        )
        if short_series is None:
            return long_series
        # The filter is always true, but lets a pass over short series skip scanning the long ones.
        return short_series.unionByName(
            long_series.filter(col(BLOCK) != WHOLE), allowMissingColumns=True
        )

    def _in_tasks(self, rows: DataFrame) -> DataFrame:
        """Repartition by block if ``tasks`` is set. Spark skips the shuffle if it is redundant."""
        return rows.repartition(self.tasks, *self.block_keys) if self.tasks else rows

    def _over(self, order_by: Sequence[str]) -> str:
        partition_sql = ", ".join(quote_identifiers(self.block_keys))
        order_sql = ", ".join(quote_identifiers(order_by))
        return f"PARTITION BY {partition_sql} ORDER BY {order_sql}"

    def _block_of(self, position: str) -> str:
        return f"(({position}) - 1) div {self.block_rows}"

    def _blocks_reached(self, lags: int) -> str:
        return f"sequence({self._block_of(POS)}, {self._block_of(f'{POS} + {lags}')})"

    def _without_borrowed(self, rows: DataFrame) -> DataFrame:
        if not self.has_long:
            return rows
        return rows.filter(f"{BLOCK} IN ({WHOLE}, {self._block_of(POS)})")


def order_series(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str | None = None,
    keep: Sequence[str] = (),
    lags: int = 0,
    sized_by: DataFrame | HotKeys | None = None,
) -> Series:
    """Build one ordered series per key, or a single series if there are no keys.

    Nulls sort first, and rows with a null key are dropped. The output retains the keys, the first
    sort column, ``value_col`` and ``keep``; the other sort columns only break ties.

    Long series are detected and sorted eagerly. A single series precomputes ``lags`` lags of its
    value, so requesting up to that many needs no second shuffle. If ``sized_by`` is a DataFrame,
    keys are counted there instead; it should be cheaper to compute and have about as many rows per
    key. Pass that table's :class:`HotKeys` to skip the count.
    """
    spark, is_single = frame.sparkSession, not keys
    if is_single:
        frame = frame.withColumn(ONLY_SERIES, lit(0))
        keys = [ONLY_SERIES]
    columns = tuple(
        dict.fromkeys([*keys, order_by[0], *filter(None, [value_col]), *keep])
    )
    if conflicting_cols := {POS, LENGTH, BLOCK} & {*columns, *order_by}:
        raise ValueError(
            f"A series adds columns of its own named {sorted(conflicting_cols)}; rename them."
        )
    keyed_rows = frame.filter(all_not_null(keys))
    frame = keyed_rows.select(*dict.fromkeys([*columns, *order_by]))
    series = Series(tuple(keys), tuple(order_by), value_col, columns)

    if is_single:
        numbered, row_count = add_global_row_numbers(
            frame, ONLY_SERIES, order_by, columns, value_col, lags
        )
        return _attach_long_series(
            replace(series, tasks=compute_task_count(spark, row_count)),
            numbered,
            row_count,
        )
    size_source = frame if sized_by is None else sized_by
    hot_keys = (
        size_source
        if isinstance(size_source, HotKeys)
        else find_hot_keys(size_source, keys)
    )
    series = replace(series, tasks=compute_task_count(spark, hot_keys.table_rows))
    if not hot_keys.complete:
        return _sort_long_series(series, frame, frame.count(), few=False)
    if not hot_keys.keys:
        return replace(series, short=frame)
    series = replace(
        series, short=keyed_rows.filter(~hot_keys.predicate)[frame.columns]
    )
    return _sort_long_series(
        series,
        keyed_rows.filter(hot_keys.predicate)[frame.columns],
        hot_keys.row_count,
        few=True,
    )


def _sort_long_series(
    series: Series, frame: DataFrame, row_count: int, few: bool
) -> Series:
    numbered = sort_and_number(
        frame, series.keys, series.order_by, series.columns, row_count, few
    )
    return _attach_long_series(series, numbered, row_count)


def _attach_long_series(series: Series, numbered: Numbered, row_count: int) -> Series:
    spark = numbered.rows.sparkSession
    num_blocks = _BLOCKS_PER_PARTITION * (series.tasks or get_shuffle_partitions(spark))
    block_rows = compute_rows_per_task(spark, row_count, num_blocks)
    return replace(series, long=numbered, long_rows=row_count, block_rows=block_rows)


def _build_lag_exprs(column: str, lags: int, over: str) -> list[str]:
    return [
        f"lag(`{column}`, {offset}) OVER ({over}) AS {name}"
        for offset, name in enumerate(lag_column_names(lags), start=1)
    ]
