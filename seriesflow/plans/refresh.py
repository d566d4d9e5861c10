"""Recurring job that merges update batches into the history and refreshes its derived tables."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from seriesflow.models.arima import DEFAULT_ORDER, Order
from seriesflow.models.forecast import (
    DEFAULT_HORIZON,
    forecast_hours,
    collect_steps,
    explode_steps,
)
from seriesflow.operators.features import DEFAULT_LAGS, build_lag_features
from seriesflow.operators.membership import KeySet
from seriesflow.operators.merge import (
    add_day_index,
    get_affected_days,
    sum_row_deltas,
    diff_rows,
    diff_series,
    upsert_with_origins,
    deduplicate_updates,
    filter_by_update_ids,
)
from seriesflow.operators.numbering import lag_column_names
from seriesflow.operators.series import BLOCK
from seriesflow.operators.skew import HotKeys, Lookup, find_hot_keys
from seriesflow.operators.traffic import BY_JUNCTION, count_series
from seriesflow.schemas import RECORD_COLUMNS
from seriesflow.session import temporary_defaults
from seriesflow.sources.versioned import VersionedTable
from seriesflow.workspace import materialize, scratch_scope

_LAG_TABLE_DEFAULTS = {
    # The lag table is several times the size of the history, so use stronger compression.
    "spark.sql.parquet.compression.codec": "zstd",
    # Each task writes one file for long series and one for short series. Keep the limit above two,
    # because Spark falls back to sorting the rows once it is reached.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
}

# Partition column that flags whether a record belongs to a long series.
_IS_LONG = "is_long"


@dataclass(frozen=True)
class _PendingChanges:
    """Changes to the history since a derived table was last refreshed."""

    since: int
    winners: DataFrame
    ids: KeySet
    changes: DataFrame
    junctions: Lookup


class HistoryStore:
    """A stored history of counts, and the forecasts and lag features derived from it.

    The history is merged on read from ``initial``, which is read in place, and the table
    ``<folder>/records``, which holds the latest update per id. A merge upserts only its deduplicated
    updates there, in one commit, so its cost scales with the update batch. Each derived table is
    labelled with the history version it reflects and is refreshed incrementally from that version.
    A run interrupted between any two writes can therefore safely be restarted.
    """

    def __init__(self, initial: DataFrame, base_dir: str):
        self.spark = initial.sparkSession
        self.folder = base_dir
        self._initial = initial.select(*RECORD_COLUMNS)
        schema = self._initial.schema
        self._delivered = VersionedTable(
            self.spark, f"{base_dir}/records", schema, key=["id"]
        )

    @property
    def version(self) -> int:
        """The number of merges so far."""
        current = self._delivered.current()
        return int(current.label) if current else 0

    def read(
        self, version: int | None = None, junctions: Lookup | None = None
    ) -> DataFrame:
        """Read the records as of ``version`` (default: current), optionally filtered to ``junctions``."""

        def filter_junctions(records: DataFrame) -> DataFrame:
            return junctions.join(records, "left_semi") if junctions else records

        version = self.version if version is None else version
        if not version:
            return filter_junctions(self._initial)
        updates = self._delivered.read(as_of=self._delivered.find(str(version)).number)
        unchanged = filter_by_update_ids(
            updates, filter_junctions(self._initial), "left_anti"
        )
        return unchanged.unionByName(filter_junctions(updates))

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of updates by id. Later merges take precedence.

        Updates with a null id are quarantined in ``<folder>/updates_without_id`` unless already present.
        """
        quarantine = VersionedTable(
            self.spark, f"{self.folder}/updates_without_id", updates.schema
        )
        null_id_updates = updates.filter(isnull("id"))
        quarantine.add(
            null_id_updates.exceptAll(quarantine.read())
            if quarantine.current()
            else null_id_updates
        )
        self._delivered.add(deduplicate_updates(updates), str(self.version + 1))

    def read_with_origins(self) -> DataFrame:
        """Read the current records, each with its ``origin`` relative to the last merge."""
        previous_version = max(self.version - 1, 0)
        return upsert_with_origins(
            self.read(previous_version), self._winners_after(previous_version)
        )

    def refresh_forecasts(
        self, order: Order = DEFAULT_ORDER, horizon: int = DEFAULT_HORIZON
    ) -> DataFrame:
        """Refresh ``<folder>/forecasts`` and return every junction's forecast."""

        def build_forecasts(
            records: DataFrame, junctions: DataFrame | None = None
        ) -> DataFrame:
            forecasts = forecast_hours(count_series(records), order, horizon)
            return collect_steps(forecasts, BY_JUNCTION, revised=junctions)

        def build_incremental(pending: _PendingChanges) -> DataFrame:
            return build_forecasts(
                self.read(junctions=pending.junctions), pending.junctions.table
            )

        table_name = "forecasts/arima_{}_{}_{}_for_{}h".format(*order, horizon)
        table = VersionedTable(
            self.spark, f"{self.folder}/{table_name}", key=BY_JUNCTION
        )
        self._catch_up(table, build_forecasts, build_incremental)
        return explode_steps(table.read())

    def lag_table(self, lags: int = DEFAULT_LAGS) -> VersionedTable:
        """Return the lag feature table, where each row represents ``copies`` identical rows."""
        path = f"{self.folder}/lag_features/{lags}_lags"
        return VersionedTable(
            self.spark, path, combine=lambda df: sum_row_deltas(df, "copies")
        )

    def refresh_lag_table(self, lags: int = DEFAULT_LAGS) -> DataFrame:
        """Refresh :meth:`lag_table` and return the changed rows with their ``delta``."""

        def compute_features(
            records: DataFrame, sized_by: HotKeys | None = None
        ) -> DataFrame:
            series = count_series(records, keep=["id"], sized_by=sized_by)
            features = build_lag_features(series, lags, blocks=True)
            return features.select(
                "junction",
                "date_time",
                "id",
                "vehicles",
                *lag_column_names(lags),
                BLOCK,
            )

        def build_full(records: DataFrame) -> DataFrame:
            return (
                compute_features(records)
                .drop(BLOCK)
                .withColumn("copies", lit(1).cast("bigint"))
            )

        def build_incremental(pending: _PendingChanges) -> DataFrame:
            # Recompute lags only for the days around each change. Lags at the boundary between two
            # such ranges are incorrect, but identical before and after, so they cancel in the diff.
            affected_records = self.read(pending.since, pending.junctions)
            affected_days = materialize(
                get_affected_days(affected_records, pending.changes, lags)
            )
            day_lookup = Lookup(affected_days.drop("rows"), ["junction", "day"])
            hot_keys = find_hot_keys(affected_days, BY_JUNCTION, weight="rows")
            before = _materialize_split_by_skew(
                day_lookup.join(add_day_index(affected_records), "left_semi").drop(
                    "day"
                ),
                hot_keys,
            )
            updates = day_lookup.join(add_day_index(pending.winners), "left_semi").drop(
                "day"
            )
            unchanged = filter_by_update_ids(
                pending.ids, before.drop(_IS_LONG), "left_anti"
            )
            after = _materialize_split_by_skew(unchanged.unionByName(updates), hot_keys)
            flagged_hot_keys = replace(hot_keys, marked_in=_IS_LONG)
            changes = diff_series(
                compute_features(before, flagged_hot_keys),
                compute_features(after, flagged_hot_keys),
            )
            return changes.withColumnRenamed("delta", "copies")

        with temporary_defaults(self.spark, _LAG_TABLE_DEFAULTS):
            written_rows = self._catch_up(
                self.lag_table(lags), build_full, build_incremental
            )
        return written_rows.withColumnRenamed("copies", "delta")

    def _catch_up(
        self,
        table: VersionedTable,
        build_full: Callable[[DataFrame], DataFrame],
        build_incremental: Callable[[_PendingChanges], DataFrame],
    ) -> DataFrame:
        """Refresh a derived table and return the rows written.

        A stale table is updated with ``build_incremental(pending)``. A new table, or one whose history
        version has been removed by compaction, is built from scratch with ``build_full(records)``.
        """
        history_version = str(self.version)
        table_version = table.current()
        if table_version and table_version.label == history_version:
            return table.read().limit(0)
        readable_labels = {"0", *(v.label for v in self._delivered.live_versions())}
        with scratch_scope(self.spark):
            if not table_version or table_version.label not in readable_labels:
                return table.rows_of(
                    table.replace(build_full(self.read()), history_version)
                )
            return table.rows_of(
                table.add(
                    build_incremental(self._backlog(int(table_version.label))),
                    history_version,
                )
            )

    def _backlog(self, since: int) -> _PendingChanges:
        latest_updates = self._winners_after(since)
        ids = KeySet(latest_updates, "id")
        changes = materialize(
            diff_rows(filter_by_update_ids(ids, self.read(since)), latest_updates)
        )
        junctions = materialize(changes.select("junction").dropna().distinct())
        return _PendingChanges(
            since, latest_updates, ids, changes, Lookup(junctions, ["junction"])
        )

    def _winners_after(self, version: int) -> DataFrame:
        live_versions = self._delivered.live_versions()
        return self._delivered.merged(
            [v for v in live_versions if int(v.label) > version]
        )


def run_refresh(
    history: DataFrame,
    updates: DataFrame,
    state: str,
    order: Order = DEFAULT_ORDER,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Merge ``updates`` into the history stored under ``state`` and return the current forecasts."""
    store = HistoryStore(history, state)
    store.merge(updates)
    return store.refresh_forecasts(order, horizon)


def _materialize_split_by_skew(records: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Materialize long and short series in separate partitions to enable partition pruning."""
    return materialize(records.withColumn(_IS_LONG, hot_keys.predicate), [_IS_LONG])
