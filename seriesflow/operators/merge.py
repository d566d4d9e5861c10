"""Upsert batches of new, late-arriving and corrected counts into the history table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    isnotnull,
    least,
    lit,
    struct,
    unix_date,
    when,
    xxhash64,
)

from seriesflow.operators.membership import KeySet
from seriesflow.operators.series import BLOCK, WHOLE
from seriesflow.operators.skew import Lookup
from seriesflow.operators.traffic import filter_valid_counts
from seriesflow.schemas import RECORD_COLUMNS


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each id.

    Ties are broken by the greatest values in the other fields, so the result does not depend on
    row order. Updates with a null id cannot be matched and are dropped.
    """
    return (
        updates.filter(isnotnull("id"))
        .groupBy("id")
        .agg(
            F.max(struct("received_at", "date_time", "junction", "vehicles")).alias(
                "winner"
            )
        )
        .select("id", "winner.date_time", "winner.junction", "winner.vehicles")
    )


def filter_by_update_ids(
    latest_updates: DataFrame | KeySet, records: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return the records whose id has an update (``left_semi``) or has none (``left_anti``).

    When filtering by the same updates more than once, pass a :class:`KeySet` of their ids.
    """
    update_ids = (
        latest_updates
        if isinstance(latest_updates, KeySet)
        else KeySet(latest_updates, "id")
    )
    return update_ids.join(records, how)


def upsert(records: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Replace all records matching an update's id with that update; insert unmatched updates."""
    return filter_by_update_ids(latest_updates, records, "left_anti").unionByName(
        latest_updates
    )


def upsert_with_origins(records: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Like :func:`upsert`, but add an ``origin`` column: history, updated or inserted."""
    update_ids = KeySet(latest_updates, "id")
    matched_ids = update_ids.join(records, "left_semi").select(
        "id", lit("updated").alias("origin")
    )
    upserted = latest_updates.join(matched_ids.distinct(), "id", "left").fillna(
        {"origin": "inserted"}
    )
    unchanged = update_ids.join(records, "left_anti").withColumn(
        "origin", lit("history")
    )
    return unchanged.unionByName(upserted)


def add_day_index(records: DataFrame) -> DataFrame:
    """Filter to valid counts and add ``day``, the number of days since the Unix epoch."""
    return filter_valid_counts(records).withColumn(
        "day", unix_date(col("date_time").cast("date"))
    )


def get_affected_days(
    records: DataFrame, changes: DataFrame, context_rows: int
) -> DataFrame:
    """Return ``(junction, day, rows)`` for the changed days and the days surrounding them.

    The surrounding days cover at least ``context_rows`` records on either side. Changed days do
    not count toward that number, so the result is valid both before and after the changes.
    ``rows`` is the day's record count before the changes plus its count after them. Only counts
    per junction and day are shuffled.
    """
    history_rows = add_day_index(records).selectExpr(
        "junction", "day", "false AS changed", "2L AS rows"
    )
    context_size = when(F.max("changed"), 0).otherwise(count("*"))
    daily_counts = (
        history_rows.union(
            add_day_index(changes).selectExpr("junction", "day", "true", "delta")
        )
        .groupBy("junction", "day")
        .agg(context_size.alias("size"), F.sum("rows").alias("rows"))
    )
    distances = []
    for name, direction in [("earlier", asc), ("later", desc)]:
        window = Window.partitionBy("junction").orderBy(direction("day"))
        daily_counts = daily_counts.withColumn(
            name, F.sum("size").over(window) - col("size")
        )
        last_change_offset = F.max(when(col("size") == 0, col(name))).over(window)
        distances.append(col(name) - last_change_offset)
    affected_days = daily_counts.withColumn("between", least(*distances)).filter(
        col("between") < context_rows
    )
    return affected_days.select("junction", "day", "rows")


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows whose occurrence count changed, with ``delta`` (after - before)."""
    deltas = after.withColumn("delta", lit(1)).unionByName(
        before.withColumn("delta", lit(-1))
    )
    return sum_row_deltas(deltas, "delta")


def diff_series(before: DataFrame, after: DataFrame) -> DataFrame:
    """Apply :func:`diff_rows` to series rows that have a ``block`` column.

    Both sides must be sized by the same table, so the two versions of a short series are
    co-partitioned and compared locally. Only long series are reshuffled, since a change shifts
    their later rows to other blocks.
    """
    is_short = col(BLOCK) == WHOLE
    short_diff = diff_rows(before.filter(is_short), after.filter(is_short)).drop(BLOCK)
    long_diff = diff_rows(
        before.filter(~is_short).drop(BLOCK), after.filter(~is_short).drop(BLOCK)
    )
    return short_diff.unionByName(long_diff)


def sum_row_deltas(deltas: DataFrame, delta_col: str) -> DataFrame:
    """Sum ``delta_col`` over otherwise identical rows and drop those that net to zero."""
    group_cols = [name for name in deltas.columns if name != delta_col]
    return (
        deltas.groupBy(*group_cols)
        .agg(F.sum(delta_col).alias(delta_col))
        .filter(col(delta_col) != 0)
    )


def find_new_records(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Return the distinct incoming records that are not in the history, using null-safe equality.

    The history is prefiltered by row hash, so the shuffle for the exact set difference scales with
    the incoming batch rather than the full history.
    """
    row_hash = xxhash64(*RECORD_COLUMNS).alias("row_hash")
    incoming_hashes = Lookup(incoming.select(row_hash).distinct(), ["row_hash"])
    candidates = incoming_hashes.join(
        history.select(*RECORD_COLUMNS, row_hash), "left_semi"
    )
    flagged = incoming.select(*RECORD_COLUMNS, lit(False).alias("known")).unionByName(
        candidates.select(*RECORD_COLUMNS, lit(True).alias("known"))
    )
    deduplicated = flagged.groupBy(*RECORD_COLUMNS).agg(F.max("known").alias("known"))
    return deduplicated.filter("NOT known").drop("known")
