"""Candidate generation with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each signature is split into one label per tree. A tree is stored as its sorted labels, forming an
implicit trie whose branches are contiguous row ranges. The *descend* phase finds the longest prefix
each text shares with any other. The *ascend* phase shortens that prefix in all trees at once, and
stops as soon as the probability of missing a similar text is low enough for the target recall.
Texts that share only boilerplate therefore stop at a long prefix and avoid oversized branches,
while texts with near-duplicates continue to the shortest prefix.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    expr,
    get,
    getbit,
    least,
    lit,
    posexplode,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from seriesflow.llm.batches import utf8_bytes
from seriesflow.llm.words import GOLDEN_RATIO_64, mix64

# Size of one MinHash value in bytes.
_WIDTH = 4


def binary_to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """View equal-length binary values as a matrix with one row per value."""
    return utf8_bytes(values)[0].view(dtype).reshape(len(values), -1)


@dataclass(frozen=True)
class Forest:
    """LSH forest parameters and the filter thresholds derived from them.

    A pair with similarity exactly ``threshold`` is found with probability at least ``recall``, and
    more similar pairs are far less likely to be missed. The false negative budget, ``1 - recall``,
    is split evenly across three filters.
    """

    threshold: float = 0.8
    recall: float = 0.99999
    trees: int = 24
    depth: int = 8

    def __post_init__(self):
        if not 0 < self.trees <= 64:
            raise ValueError("A forest has between 1 and 64 trees.")
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shortest_prefix
        ):
            raise ValueError(f"{self} cannot reach its recall; it may need more trees.")

    @cached_property
    def shortest_prefix(self) -> int:
        """Minimum prefix length that a candidate pair must share in at least one tree."""
        miss_probs = (1 - self.threshold ** np.arange(1, self.depth + 1)) ** self.trees
        return int(np.sum(miss_probs <= self._miss))

    @cached_property
    def least_total(self) -> int:
        """Minimum sum of a candidate pair's common prefix lengths across all trees."""
        tail_probs = self.threshold ** np.arange(self.depth + 1)
        return self._least_sum(tail_probs - np.append(tail_probs[1:], 0), self.trees)

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of matching signature values for a candidate pair."""
        return self._least_sum(
            [1 - self.threshold, self.threshold], self.trees * self.depth
        )

    def sign(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute a MinHash signature per segment of shingle hashes. Segments must be non-empty."""
        seeds = np.arange(1, self.trees * self.depth + 1, dtype=np.uint64)
        values = (shingles >> 32).astype(np.uint32)
        permuted = np.empty_like(values)
        min_hashes = [
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), offsets[:-1]
            )
            for multiplier in mix64(seeds * GOLDEN_RATIO_64).astype(np.uint32) | 1
        ]
        return np.stack(min_hashes, axis=1)

    def trees_entered(self, signatures: DataFrame) -> DataFrame:
        """Return a bitmask of the trees where each node has candidates at its stopping depth.

        ``signatures`` must have ``node`` and ``signature`` columns.
        """
        labels = array(
            *(self._prefix(lit(tree), self.depth) for tree in range(self.trees))
        )
        sort_cols = ("tree", "label", "node")
        matches = (
            signatures.select("node", posexplode(labels).alias("tree", "label"))
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .mapInArrow(self._descend, "node bigint, tree int, matched int")
        )
        # A candidate not yet seen at a given length has a shorter common prefix in every tree, also
        # capped by the node's longest match there. Stop ascending at the first length where the sum
        # of these upper bounds falls below ``least_total``.
        stop_depth = lit(self.shortest_prefix)
        for length in range(self.shortest_prefix + 1, self.depth + 2):
            upper_bound = F.sum(least("matched", lit(length - 1)))
            stop_depth = when(upper_bound < self.least_total, length).otherwise(
                stop_depth
            )
        tree_bit = expr("shiftleft(1L, tree)")
        masks_by_depth = [
            bit_or(when(col("matched") >= length, tree_bit))
            for length in range(self.shortest_prefix, self.depth + 1)
        ]
        mask = get(array(*masks_by_depth), stop_depth - self.shortest_prefix).alias(
            "entered"
        )
        return matches.groupBy("node").agg(mask).filter("entered IS NOT NULL")

    def branches(self) -> Column:
        """Return the row's branch hash for each tree, or 0 for trees not set in ``entered``."""
        return transform(
            sequence(lit(0), lit(self.trees - 1)),
            lambda tree: getbit("entered", tree)
            * xxhash64(self._prefix(tree, self.shortest_prefix)).bitwiseOR(1),
        )

    def _descend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find each label's longest common prefix. Input is sorted, so adjacent rows suffice."""
        for batch in filter(len, batches):
            labels = binary_to_matrix(batch["label"], np.uint32)
            prefix_lens = np.logical_and.accumulate(
                labels[1:] == labels[:-1], axis=1
            ).sum(axis=1)
            # Rows outside the batch are unknown, so assume a full match at both boundaries.
            prefix_lens = np.pad(prefix_lens, 1, constant_values=self.depth).astype(
                np.int32
            )
            max_lens = np.maximum(prefix_lens[1:], prefix_lens[:-1])
            result = batch.select(["node", "tree"]).append_column(
                "matched", pa.array(max_lens)
            )
            yield result.filter(max_lens > 0)

    def _prefix(self, tree: Column, length: int) -> Column:
        return substring("signature", tree * self.depth * _WIDTH + 1, length * _WIDTH)

    @property
    def _miss(self) -> float:
        return (1 - self.recall) / 3

    def _least_sum(self, pmf: np.ndarray | list[float], n_terms: int) -> int:
        sum_pmf = reduce(np.convolve, [pmf] * n_terms, np.ones(1))
        return int(np.sum(sum_pmf.cumsum() <= self._miss))
