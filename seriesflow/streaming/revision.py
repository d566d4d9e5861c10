"""Incremental recomputation of ordered series as new batches arrive.

Positions, lags and running maxima depend on order, and a late record can fall anywhere in a series.
A batch affects only the series it contains, and only from its earliest record in each: the
*cutoff*. Stored records at or after the cutoff are recomputed (``reopened``), and those before it
are unchanged (``settled``).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from seriesflow.operators.skew import Lookup
from seriesflow.sources.versioned import StreamTable
from seriesflow.streaming.runner import for_each_batch
from seriesflow.workspace import materialize

_LATE_SERIES = 16


class RevisionBounds:
    """Per-series cutoffs for a batch, based on the leading integer sort column ``order_col``.

    Files are written per batch and sorted by key, so filters on the key and sort column let a scan
    skip unaffected files. The few series with the earliest cutoffs get their own predicates, so
    that one very late record does not widen the scan for every series.
    """

    def __init__(self, new_records: DataFrame, key: str, order_col: str):
        cutoffs = new_records.groupBy(key).agg(F.min(order_col).alias("_cut"))
        self.lookup = Lookup(cutoffs, [key])
        self._place = col(order_col)
        *late_series, (_, default_cutoff) = cutoffs.orderBy("_cut").take(
            _LATE_SERIES + 1
        ) or [(None, None)]
        self._in_reach = self._place >= default_cutoff
        for series_id, cutoff in late_series:
            self._in_reach |= (col(key) == series_id) & (self._place >= cutoff)

    def reopened(self, stored_df: DataFrame) -> DataFrame:
        """Return the stored records at or after their series' cutoff."""
        candidates = stored_df.filter(self._in_reach)
        return (
            self.lookup.join(candidates).filter(self._place >= col("_cut")).drop("_cut")
        )

    def settled(self, stored_df: DataFrame) -> DataFrame:
        """Return the stored records before the cutoff in each affected series."""
        return (
            self.lookup.join(stored_df).filter(self._place < col("_cut")).drop("_cut")
        )


@dataclass(frozen=True)
class Revision:
    """A batch's new and affected ``records``, plus any unchanged history in ``settled``."""

    key: str
    records: DataFrame
    settled: DataFrame | None = None

    def settled_total(self, expr: str, agg_func: str, alias: str) -> DataFrame:
        """Compute the ``sum`` or ``max`` of ``expr`` before the cutoff in each affected series."""
        values_df = self.records.selectExpr(
            self.key, f"IF(false, {expr}, NULL) AS {alias}"
        )
        if self.settled is not None:
            values_df = values_df.union(self.settled.selectExpr(self.key, expr))
        return values_df.groupBy(self.key).agg(
            F.expr(f"{agg_func}({alias}) AS {alias}")
        )


def run_revision_stream(
    records: DataFrame,
    output_dir: str,
    key: str,
    order_col: str,
    apply_revision: Callable[[Revision, str], object],
) -> DataFrame:
    """Stream into ``<output_dir>/records``, calling ``apply_revision(revision, label)`` per batch.

    Intended for bounded series such as sessions, because each affected series' unchanged history is
    reread. Runs until caught up and returns all records stored so far.
    """
    table = StreamTable(records.sparkSession, f"{output_dir}/records", records.schema)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        version = table.add(batch_df.sortWithinPartitions(key), label)
        new_records = table.rows_of(version)
        revision = Revision(key, new_records)
        if table.live_versions(as_of=version.number - 1):
            bounds = RevisionBounds(new_records, key, order_col)
            history_df = table.read(as_of=version.number - 1)
            affected_records = materialize(bounds.reopened(history_df))
            revision = Revision(
                key,
                new_records.unionByName(affected_records),
                bounds.settled(history_df),
            )
        apply_revision(revision, label)

    for_each_batch(records, output_dir, process_batch)
    return table.read()
