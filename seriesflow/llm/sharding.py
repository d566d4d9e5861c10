"""Size-balanced sharding using fixed virtual slots and a versioned slot-to-shard map.

A record's slot depends only on its text, so identical texts share a shard, and adding data or
shards never requires rehashing. Rebalancing updates the map, moving only a few whole slots.
"""

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from seriesflow.llm.columns import sanitize_text
from seriesflow.operators.numbering import POS, sort_and_number
from seriesflow.sources.versioned import VersionedTable, overwrite_table

SLOTS = 4096

# Rebalancing stops once shard sizes differ by no more than this fraction of the mean.
TOLERANCE = 0.002

_UNASSIGNED = -1


def measure_records(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add the size and hash columns used for sharding, after which the text can be dropped.

    ``size`` is the text's length in UTF-8 bytes plus 1, so a null or empty text has size 1.
    ``text_hash`` and ``id_hash`` are never null.
    """
    text = sanitize_text(text_col)
    size = octet_length(text).cast("bigint") + 1
    hashes = {"text_hash": xxhash64(text), "id_hash": xxhash64(id_col)}
    return docs.withColumns({"size": size, **hashes})


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map. Records in ``spread`` slots are rerouted by id hash."""

    version: int
    shard_of: tuple[int, ...]
    spread: tuple[int, ...]

    def assign(self, records: DataFrame) -> DataFrame:
        """Add ``virtual_slot`` and ``shard`` to ``measure_records`` output, without a shuffle."""
        slot = _virtual_slot(len(self.shard_of), self.spread)
        slot_to_shard = from_json(lit(str(list(self.shard_of))), "array<int>")
        return records.withColumns({"virtual_slot": slot, "shard": slot_to_shard[slot]})

    def moved_since(self, previous: "SlotMap") -> list[int]:
        """Return the slots whose shard assignment has changed since ``previous``."""
        return np.flatnonzero(np.not_equal(self.shard_of, previous.shard_of)).tolist()


class SlotMapStore:
    """Versioned storage for a slot map. The first version fixes the number of slots."""

    def __init__(self, spark: SparkSession, path: str, n_slots: int = SLOTS):
        schema = "virtual_slot bigint, shard bigint, bytes bigint, spread boolean"
        self.table = VersionedTable(spark, path, schema)
        self._blank = SlotMap(0, (_UNASSIGNED,) * n_slots, ())

    def load(self, version: int | None = None) -> SlotMap | None:
        """Load the map at ``version`` (the latest by default), or return None if there is none."""
        versions = self.table.live_versions(version)
        if not versions:
            return None
        rows = sorted(self.table.rows_of(*versions).collect())
        skewed_slots = tuple(row.virtual_slot for row in rows if row.spread)
        return SlotMap(
            versions[0].number, tuple(row.shard for row in rows), skewed_slots
        )

    def rebalance(
        self, records: DataFrame, n_shards: int, tolerance: float = TOLERANCE
    ) -> SlotMap:
        """Write a new map version that balances ``measure_records`` output across ``n_shards``.

        Only per-slot totals are collected to the driver. A slot that exceeds the target shard size,
        e.g. due to a heavily duplicated text, is redistributed by id hash from then on. Rows with
        the same id and text are indistinguishable and stay together. Empty input still yields a map.
        """
        if n_shards < 1:
            raise ValueError("At least one shard is needed.")
        previous = self.load() or self._blank
        n_slots = len(previous.shard_of)
        sizes = _bytes_per_slot(records, n_slots, ())
        oversized = np.flatnonzero(sizes > sizes.sum() / n_shards).tolist()
        skewed_slots = tuple(sorted({*previous.spread, *oversized}))
        if skewed_slots:
            sizes = _bytes_per_slot(records, n_slots, skewed_slots)

        slot_to_shard = np.array(previous.shard_of)
        _assign_unassigned_slots(slot_to_shard, sizes, n_shards)
        _rebalance_shards(slot_to_shard, sizes, n_shards, tolerance)
        slot_ids = np.arange(n_slots)
        columns = {"virtual_slot": slot_ids, "shard": slot_to_shard, "bytes": sizes}
        slot_table = pa.table(columns | {"spread": np.isin(slot_ids, skewed_slots)})
        version = self.table.replace(
            records.sparkSession.createDataFrame(slot_table).coalesce(1)
        )
        return SlotMap(version.number, tuple(slot_to_shard.tolist()), skewed_slots)


def number_within_shards(assigned_df: DataFrame, columns: list[str]) -> DataFrame:
    """Return ``columns``, ``shard`` and a contiguous zero-based ``position`` within each shard.

    Records are ordered by slot and numbered with a distributed sort rather than one task per shard.
    """
    sort_cols = ["virtual_slot", "id_hash", "text_hash"]
    packed_df = assigned_df.select(
        "shard", *sort_cols, struct(*columns).alias("record")
    )
    numbered = sort_and_number(
        packed_df, ["shard"], sort_cols, ["shard", "record"], packed_df.count(), True
    )
    return numbered.rows.select("record.*", "shard", (col(POS) - 1).alias("position"))


def write_shards(assigned_df: DataFrame, path: str) -> DataFrame:
    """Write the records partitioned by shard, with each shard's file count scaled to its size."""
    return overwrite_table(
        assigned_df.hint("rebalance", "shard"), path, partition_by=["shard"]
    )


def _virtual_slot(n_slots: int, skewed_slots: tuple[int, ...]) -> Column:
    text_slot, id_slot = (
        pmod(name, n_slots).cast("int") for name in ("text_hash", "id_hash")
    )
    return (
        when(text_slot.isin(*skewed_slots), id_slot).otherwise(text_slot)
        if skewed_slots
        else text_slot
    )


def _bytes_per_slot(
    records: DataFrame, n_slots: int, skewed_slots: tuple[int, ...]
) -> np.ndarray:
    sizes = np.zeros(n_slots, np.int64)
    for slot, size in (
        records.groupBy(_virtual_slot(n_slots, skewed_slots)).sum("size").collect()
    ):
        sizes[slot] = size
    return sizes


def _assign_unassigned_slots(
    slot_to_shard: np.ndarray, sizes: np.ndarray, n_shards: int
) -> None:
    """Assign slots without a valid shard to the least-loaded shard, largest slot first."""
    is_assigned = (slot_to_shard != _UNASSIGNED) & (slot_to_shard < n_shards)
    loads = np.bincount(slot_to_shard[is_assigned], sizes[is_assigned], n_shards)
    load_heap = sorted(zip(loads, range(n_shards)))
    unassigned = np.flatnonzero(~is_assigned)
    for slot in unassigned[np.argsort(-sizes[unassigned], kind="stable")]:
        load, shard = load_heap[0]
        heapq.heapreplace(load_heap, (load + sizes[slot], shard))
        # Assign empty slots round-robin, since future records will fill them evenly.
        slot_to_shard[slot] = shard if sizes[slot] else slot % n_shards


def _rebalance_shards(
    slot_to_shard: np.ndarray, sizes: np.ndarray, n_shards: int, tolerance: float
) -> None:
    """Move slots one at a time from the largest shard to the smallest while that reduces the gap."""
    while True:
        loads = np.bincount(slot_to_shard, sizes, n_shards)
        gap = np.ptp(loads)
        movable = np.flatnonzero(
            (slot_to_shard == loads.argmax()) & (sizes > 0) & (sizes < gap)
        )
        if gap <= tolerance * loads.mean() or not len(movable):
            return
        target_size = min(loads.max() - loads.mean(), loads.mean() - loads.min())
        slot_to_shard[movable[np.abs(sizes[movable] - target_size).argmin()]] = (
            loads.argmin()
        )
