"""Semi and anti joins of a large table against a key set, shuffling only candidate matches."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, isnotnull, lit, pmod, xxhash64

from seriesflow.operators.skew import MAX_BROADCAST_BYTES, Lookup
from seriesflow.workspace import materialize

# Each key sets one bit in every word of its Bloom filter slot. Once the filter reaches the
# broadcast limit, slots hold more keys. This passes more false positives to the exact join but
# never causes false negatives.
_WORDS = [f"_word_{i}" for i in range(4)]
_KEYS_PER_SLOT = 24
_BYTES_PER_SLOT = 64


class KeySet:
    """A membership filter built from a table's unique ``key`` column.

    The rows to filter must have a column of the same name and type. If the set is too large to
    broadcast, they are prefiltered with a Bloom filter stored as a table of bounded size. Rejected
    rows skip the shuffle, and only candidate matches are joined with the keys.
    """

    def __init__(self, table: DataFrame, key: str):
        self.key = key
        self._exact = Lookup(table.select(key), [key])
        if self._exact.is_small:
            return
        max_slots = MAX_BROADCAST_BYTES.value(table.sparkSession) // _BYTES_PER_SLOT
        num_slots = max(min(table.count() // _KEYS_PER_SLOT, max_slots), 1)
        self._hashes = {
            "_slot": pmod(xxhash64(key), lit(num_slots)),
            "_bits": F.hash(key),
        }
        hashed = (
            table.withColumns(self._hashes).select(*self._hashes).repartition("_slot")
        )
        word_aggs = (
            expr(f"bit_or({_bit_mask_sql(i)}) AS {word}")
            for i, word in enumerate(_WORDS)
        )
        self._filter = materialize(hashed.groupBy("_slot").agg(*word_aggs))

    def join(self, rows: DataFrame, how: str = "left_semi") -> DataFrame:
        """Return the rows whose key is in the set (``left_semi``) or not in it (``left_anti``)."""
        if self._exact.is_small:
            return self._exact.join(rows, how)
        probed = rows.withColumns(self._hashes).join(
            broadcast(self._filter), "_slot", "left"
        )
        bit_checks = (
            expr(f"(nvl({word}, 0) & {_bit_mask_sql(i)}) != 0")
            for i, word in enumerate(_WORDS)
        )
        may_match = reduce(and_, bit_checks, isnotnull(self.key))
        joined = self._exact.join(probed.filter(may_match).select(*rows.columns), how)
        if how == "left_semi":
            return joined
        return joined.unionByName(probed.filter(~may_match).select(*rows.columns))


def _bit_mask_sql(word: int) -> str:
    return f"shiftleft(1L, shiftright(_bits, {6 * word}) & 63)"
