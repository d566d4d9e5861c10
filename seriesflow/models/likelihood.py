"""Fit ARIMA with true moving-average terms by maximum likelihood or conditional least squares.

Both methods take two to five passes over the data. Short series are fitted in batches within a
task. For long series, each pass is a Spark job: chunks are summarised in parallel over a grid of
coefficients, and the summaries are merged by tree aggregation.
"""

import logging
import math
from collections.abc import Iterator, Mapping
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seriesflow.models.arima import DEFAULT_ORDER, Order, required_lags
from seriesflow.models.arrays import to_vectors
from seriesflow.models.gaussian import CHUNK_ROWS, Summary, summarize
from seriesflow.models.ma_search import (
    MIN_GRID_SPACING,
    FIT_FIELDS,
    MAX_PASSES,
    STATE_FIELDS,
    MaGridSearch,
)
from seriesflow.operators.differencing import difference_term
from seriesflow.operators.numbering import LENGTH, POS
from seriesflow.operators.series import BLOCK, WHOLE, Series
from seriesflow.operators.skew import Lookup, compute_rows_per_task
from seriesflow.workspace import cached, materialize

log = logging.getLogger(__name__)

# Minimum number of observations for a meaningful maximum likelihood fit.
MIN_LIKELIHOOD_VALUES = 30

# Number of adjacent summaries merged per task.
MERGE_FAN_IN = 256

# Limits on the number of short series and total values per batch, to bound task memory.
_SERIES_PER_STEP = 128
_VALUES_PER_STEP = 1 << 21

_SUMMARY_FIELDS = {
    "first_pos": "bigint",
    "fit_rows": "bigint",
    "products": "array<double>",
    "handover": "array<double>",
}


def fit_by_likelihood(
    series: Series, order: Order = DEFAULT_ORDER, only: DataFrame | None = None
) -> DataFrame:
    """Maximise the exact Gaussian likelihood of each series, or of those with keys in ``only``.

    The differenced values follow a stationary ARMA model, with a mean only if d is 0. The result
    contains ``ar``, ``ma``, ``mse``, ``loglik``, ``converged`` and the columns needed to forecast.
    Series with fewer than 30 values or with constant differences are omitted.
    """
    rows = series.rows(required_lags([order])).where(
        col(LENGTH) >= MIN_LIKELIHOOD_VALUES
    )
    selected_rows = rows if only is None else series.attach(rows, only)
    return _fit(series, selected_rows, MaGridSearch(order, exact=True))


def fit_by_squared_shocks(series: Series, order: Order = DEFAULT_ORDER) -> DataFrame:
    """Fit each series by conditional least squares, with zero presample values and innovations."""
    return _fit(
        series, series.rows(required_lags([order])), MaGridSearch(order, exact=False)
    )


def warn_if_unconverged(results: DataFrame) -> None:
    """Log a warning if a stored result table contains fits that did not converge."""
    if "converged" in results.columns and not results.where("NOT converged").isEmpty():
        log.warning(
            "Some fits did not converge; they are the best that their searches reached."
        )


def _fit(series: Series, rows: DataFrame, search: MaGridSearch) -> DataFrame:
    keys, d = list(series.keys), search.order.d
    differenced = rows.where(col(POS) > d).withColumn(
        "z", expr(difference_term(series, d))
    )
    end_state_cols = [*keys, "last_time", "recent"]
    is_fittable = "least < greatest" if search.exact else "true"
    aggregates = [
        *series.ending(required_lags([search.order])),
        F.min("z").alias("least"),
        F.max("z").alias("greatest"),
    ]

    fits = []
    if series.short is not None:
        short_chunks = series.pack(
            differenced.where(col(BLOCK) == WHOLE), ["z"], aggregates
        )
        schema = StructType.fromDDL(
            _to_ddl(dict(short_chunks.select(*end_state_cols).dtypes) | FIT_FIELDS)
        )
        fit_partition = partial(
            _fit_short_series, keys, search, to_arrow_schema(schema)
        )
        fits.append(
            series.in_block_order(short_chunks).mapInArrow(fit_partition, schema)
        )
    if series.has_long:
        chunks = series.pack(
            differenced.where(col(BLOCK) != WHOLE), ["z"], aggregates, CHUNK_ROWS
        )
        with cached(
            _partition_consecutive_chunks(chunks, keys, series.long_rows)
        ) as chunks:
            series_stats = chunks.groupBy(*keys).agg(
                F.min("least").alias("least"),
                *(
                    F.max(name).alias(name)
                    for name in ("greatest", "last_time", "recent")
                ),
            )
            end_states = materialize(
                series_stats.where(is_fittable).select(*end_state_cols)
            )
            values = chunks.select(
                *keys, "first_pos", col("size").alias("fit_rows"), "z"
            )
            long_fits = _fit_across_tasks(
                values, end_states.select(*keys), search, series.long_rows
            )
        fits.append(end_states.join(long_fits, keys))
    return reduce(DataFrame.unionByName, fits)


def _partition_consecutive_chunks(
    chunks: DataFrame, keys: list[str], rows: int
) -> DataFrame:
    """Range-partition chunks evenly so that each task can summarise consecutive chunks together."""
    spark = chunks.sparkSession
    num_partitions = math.ceil(
        rows / compute_rows_per_task(spark, rows, spark.sparkContext.defaultParallelism)
    )
    partitioned = chunks.repartitionByRange(max(num_partitions, 2), *keys, "first_pos")
    return partitioned.sortWithinPartitions(*keys, "first_pos")


def _fit_short_series(
    keys: list[str],
    search: MaGridSearch,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        row | {"z": z}
        for batch in batches
        for row, z in zip(batch.drop_columns("z").to_pylist(), to_vectors(batch["z"]))
    )
    for series_batch in _batch_series(chunks, keys, search):
        state = pd.DataFrame(series_batch, columns=["z", "fit_rows", *STATE_FIELDS])
        fits = _fit_in_memory(state, search).to_dict("records")
        yield pa.RecordBatch.from_pylist(
            [record | fit for record, fit in zip(series_batch, fits)], schema
        )


def _batch_series(
    chunks: Iterator[dict], keys: list[str], search: MaGridSearch
) -> Iterator[list[dict]]:
    """Yield size-limited batches with one record per fittable series.

    Each record combines the series' last chunk, all its values and the initial search state.
    """
    batch, num_values = [], 0
    for _, (*earlier_chunks, last_chunk) in groupby(chunks, itemgetter(*keys)):
        z = np.concatenate([chunk["z"] for chunk in (*earlier_chunks, last_chunk)])
        if not search.exact or z.min() < z.max():
            batch.append(last_chunk | search.start | {"z": z, "fit_rows": len(z)})
            num_values += len(z)
        if len(batch) == _SERIES_PER_STEP or num_values > _VALUES_PER_STEP:
            yield batch
            batch, num_values = [], 0
    if batch:
        yield batch


def _fit_in_memory(state: pd.DataFrame, search: MaGridSearch) -> pd.DataFrame:
    """Fit each row's differenced values ``z`` from its initial state and return the fit columns."""
    fits = []
    for pass_num in range(1, MAX_PASSES + 1):
        grids = zip(state["z"], search.candidates(state))
        state = search.advance(
            state, [summarize(z, ma, search.structure) for z, ma in grids]
        )
        is_active = (state["spacing"] >= MIN_GRID_SPACING) & (pass_num < MAX_PASSES)
        fits.append(state[~is_active])
        state = state[is_active]
        if state.empty:
            break
    return pd.concat(fits).sort_index()[list(FIT_FIELDS)]


def _fit_across_tasks(
    chunks: DataFrame, wanted: DataFrame, search: MaGridSearch, most_rows: int
) -> DataFrame:
    """Fit the series whose keys are in ``wanted``, materialising the state after each pass."""
    keys, fits = wanted.columns, []
    initial_state = {
        name: lit(value).cast(STATE_FIELDS[name])
        for name, value in search.start.items()
    }
    active_series = Lookup(wanted.withColumns(initial_state), keys)
    for pass_num in range(1, MAX_PASSES + 1):
        state = materialize(
            _run_search_pass(active_series.join(chunks), keys, search, most_rows)
        )
        is_active = (col("spacing") >= MIN_GRID_SPACING) & lit(pass_num < MAX_PASSES)
        fits.append(state.where(~is_active).select(*keys, *FIT_FIELDS))
        active_series = Lookup(
            state.where(is_active).select(*keys, *STATE_FIELDS), keys
        )
        if active_series.is_empty:
            break
    return reduce(DataFrame.unionByName, fits)


def _run_search_pass(
    chunks: DataFrame, keys: list[str], search: MaGridSearch, most_rows: int
) -> DataFrame:
    """Summarise chunks on their series' grid, merge the summaries, and advance each grid."""

    def to_summary_row(parts: pd.DataFrame, summary: Summary) -> pd.DataFrame:
        return parts.iloc[:1][[*keys, *STATE_FIELDS]].assign(
            first_pos=parts["first_pos"].min(),
            fit_rows=parts["fit_rows"].sum(),
            products=[summary.products.ravel()],
            handover=[summary.handover.ravel()],
        )

    def merge_summaries(parts: pd.DataFrame) -> Summary:
        flat_summaries = parts.sort_values("first_pos")[
            ["products", "handover"]
        ].itertuples(index=False)
        return reduce(
            Summary.then,
            (Summary.from_flat(*part, search.structure) for part in flat_summaries),
        )

    def summarize_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Pre-aggregate consecutive chunks into one summary before the shuffle.
        for batch in batches:
            batch = batch.sort_values([*keys, "first_pos"])
            batch["run"] = (
                batch["first_pos"] - batch["fit_rows"].cumsum() + batch["fit_rows"]
            )
            for _, run in batch.groupby([*keys, "run"]):
                z, (ma,) = np.concatenate(run["z"].to_list()), search.candidates(
                    run.iloc[:1]
                )
                yield to_summary_row(run, summarize(z, ma, search.structure))

    def merge_group(parts: pd.DataFrame) -> pd.DataFrame:
        return to_summary_row(parts, merge_summaries(parts))

    def advance_search(parts: pd.DataFrame) -> pd.DataFrame:
        summary = merge_summaries(parts)
        next_state = search.advance(to_summary_row(parts, summary), [summary])
        return next_state[[*keys, *STATE_FIELDS, *FIT_FIELDS]]

    state_fields = dict(chunks.select(*keys).dtypes) | STATE_FIELDS
    summary_schema = _to_ddl(state_fields | _SUMMARY_FIELDS)
    summaries = chunks.mapInPandas(summarize_runs, summary_schema)
    bucket_size = CHUNK_ROWS * MERGE_FAN_IN
    while bucket_size < most_rows:
        bucketed = summaries.withColumn("stretch", expr(f"first_pos div {bucket_size}"))
        summaries = bucketed.groupBy(*keys, "stretch").applyInPandas(
            merge_group, summary_schema
        )
        bucket_size *= MERGE_FAN_IN
    return summaries.groupBy(*keys).applyInPandas(
        advance_search, _to_ddl(state_fields | FIT_FIELDS)
    )


def _to_ddl(fields: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())
