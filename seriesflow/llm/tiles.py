"""Pairwise text comparison within LSH forest branches, in tiles of bounded size.

Each branch is split into blocks, and a tile is a single block or a pair of blocks. Candidate pairs
exist only as row indices within a task, in bounded chunks; the task emits one row per text. A pair
that shares a branch in several trees is compared only in the first of those trees.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from seriesflow.llm.batches import (
    to_binary_array,
    slice_by_size,
    group_bounds,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    tally,
    rebatch_by_group,
)
from seriesflow.llm.forest import Forest, binary_to_matrix
from seriesflow.operators.skew import Lookup
from seriesflow.workspace import materialize

_BRANCH = ("branch", "tree")
TILE = (*_BRANCH, "low_block", "high_block")

# Each text counts as at least this many bytes, which also caps the number of texts per block.
_LEAST_BYTES = 2048

_PAIRS_AT_ONCE = 1 << 16
_WORDS_AT_ONCE = 1 << 18


def find_oversized_branch_members(
    members: DataFrame, block_bytes: int
) -> DataFrame | None:
    """Return the members of branches larger than ``block_bytes``, or None if there are none.

    The ``crowds`` column lists the size and hash of each oversized branch a member belongs to.
    """
    exploded_df = _explode_branches(members)
    sizes_df = exploded_df.groupBy(*_BRANCH).agg(
        F.sum("weight").alias("total"), count("*").alias("size")
    )
    oversized = Lookup(
        materialize(sizes_df.filter(col("total") > block_bytes)), _BRANCH
    )
    if oversized.is_empty:
        return None
    branch_list = collect_list(struct("size", xxhash64(*_BRANCH).alias("crowd"))).alias(
        "crowds"
    )
    return (
        oversized.join(exploded_df).groupBy("digest", "node", "copies").agg(branch_list)
    )


def assign_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each member to one block per branch and replicate it to every tile with that block.

    Members of a branch's largest ``clique`` go into separate blocks, which are paired only with
    the ``open`` blocks holding the remaining members.
    """
    exploded_df = _explode_branches(members)
    weighted_clique = when(isnotnull("clique"), struct("weight", "clique"))
    layouts_df = (
        exploded_df.groupBy(*_BRANCH, "clique")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*_BRANCH)
        .agg(F.sum("weight").alias("total"), F.max(weighted_clique).alias("largest"))
        .filter(f"total > {block_bytes}")
        .selectExpr(
            *_BRANCH,
            "largest.clique AS settled",
            f"ceil((total - zeroifnull(largest.weight)) / {block_bytes}) AS open",
            f"ceil(zeroifnull(largest.weight) / {block_bytes}) AS closed",
        )
    )
    hash_expr = "xxhash64(node, tree)"
    block_expr = f"IF(clique = settled, open + pmod({hash_expr}, closed), pmod({hash_expr}, open))"
    return (
        Lookup(materialize(layouts_df), _BRANCH)
        .join(exploded_df, "left")
        .fillna({"open": 1, "closed": 0})
        .filter("open > 0")
        .withColumn("block", expr(block_expr))
        .selectExpr(
            "*",
            "explode(sequence(0L, open + IF(block < open, closed, 0) - 1)) AS facing",
        )
        .withColumn("low_block", least("block", "facing"))
        .withColumn("high_block", greatest("block", "facing"))
        .withColumn("clique", coalesce("clique", "node"))
        .drop("settled", "open", "closed", "facing", "n_bytes", "weight")
    )


def with_candidates(tiles: DataFrame, forest: Forest) -> DataFrame:
    """Keep rows whose sketch is similar to another in their tile; only these need their text."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, TILE):
            is_candidate = np.zeros(len(batch), bool)
            for left, right in _generate_candidate_pairs(batch, forest):
                is_candidate[left] = is_candidate[right] = True
            yield batch.filter(is_candidate)

    return _partition_by_tile(tiles).mapInArrow(filter_batches, tiles.schema)


def verify_candidates(tiles: DataFrame, forest: Forest, shingle_size: int) -> DataFrame:
    """Verify candidate pairs using the exact Jaccard similarity of their shingle sets.

    Returns one row per tile and matched ``node``. ``links`` counts all copies of its matches
    outside its clique, and ``other`` is the minimum node id in its connected component in the tile.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, TILE):
            tiles = (
                batch[start:end] for start, end in pairwise(group_bounds(batch, TILE))
            )
            yield pa.concat_batches(
                [_verify_tile(tile, forest, shingle_size) for tile in tiles]
            )

    return _partition_by_tile(tiles).mapInArrow(
        verify_batches, "node bigint, other bigint, links bigint"
    )


def _explode_branches(members: DataFrame) -> DataFrame:
    weight = greatest("n_bytes", lit(_LEAST_BYTES)).alias("weight")
    exploded_df = members.select(
        "*", weight, posexplode("branches").alias("tree", "branch")
    )
    return exploded_df.filter("branch != 0")


def _partition_by_tile(tiles: DataFrame) -> DataFrame:
    return tiles.repartition(*TILE).sortWithinPartitions(*TILE, "block")


def _generate_candidate_pairs(
    batch: pa.RecordBatch, forest: Forest
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate row pairs per tile, skipping pairs that share a clique or earlier branch."""
    rows = np.arange(len(batch))
    tile_bounds = group_bounds(batch, TILE)
    block_bounds = group_bounds(batch, [*TILE, "block"])
    is_diagonal = batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
    right_starts = np.where(
        is_diagonal, rows + 1, block_bounds[1:][offsets_to_parent_indices(block_bounds)]
    )
    n_pairs = tile_bounds[1:][offsets_to_parent_indices(tile_bounds)] - right_starts
    trees = batch["tree"].to_numpy()
    sizes = batch["n_shingles"].to_numpy()
    branches = batch["branches"].flatten().to_numpy().reshape(len(batch), -1).T.copy()
    sketches = binary_to_matrix(batch["sketch"], np.uint8)
    cliques = batch["clique"].to_numpy()

    for chunk in slice_by_size(n_pairs, _PAIRS_AT_ONCE):
        left = np.repeat(rows[chunk], n_pairs[chunk])
        right = concat_ranges(right_starts[chunk], n_pairs[chunk])
        for tree, branch in enumerate(branches[: trees[chunk].max()]):
            already_compared = (
                (tree < trees[left])
                & (branch[left] == branch[right])
                & (branch[left] != 0)
            )
            left = left[~already_compared]
            right = right[~already_compared]
        size_ratio = np.minimum(sizes[left], sizes[right]) / np.maximum(
            sizes[left], sizes[right]
        )
        is_eligible = (size_ratio >= forest.threshold) & (
            cliques[left] != cliques[right]
        )
        left = left[is_eligible]
        right = right[is_eligible]
        is_candidate = (sketches[left] == sketches[right]).sum(
            axis=1
        ) >= forest.least_agreement
        yield left[is_candidate], right[is_candidate]


def _verify_tile(
    tile: pa.RecordBatch, forest: Forest, shingle_size: int
) -> pa.RecordBatch:
    sizes, bitsets = _shingle_sets(tile["text"], shingle_size)
    copies = tile["copies"].to_numpy()
    nodes = tile["node"].to_numpy()
    links = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    for left, right in _generate_candidate_pairs(tile, forest):
        intersection = np.zeros(len(left), np.int64)
        for chunk in slice_by_size(
            np.full(len(left), bitsets.shape[1]), _WORDS_AT_ONCE
        ):
            intersection[chunk] = np.bitwise_count(
                bitsets[left[chunk]] & bitsets[right[chunk]]
            ).sum(axis=1)
        is_match = (
            intersection / (sizes[left] + sizes[right] - intersection)
            >= forest.threshold
        )
        left, right = left[is_match], right[is_match]
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        labels = _merge_groups(labels, left, right)

    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, labels, nodes)
    columns = {"node": nodes, "other": min_nodes[labels], "links": links}
    return pa.record_batch(columns).filter(links > 0)


def _shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and a bitset of those shared with other texts.

    Shingles are compared by their exact words rather than by hash.
    """
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    word_ids = words.flatten().dictionary_encode().indices.to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(words).to_numpy())
    counts = np.maximum(np.diff(offsets) - shingle_size + 1, 1)
    rows = offsets_to_parent_indices(lengths_to_offsets(counts))
    positions = concat_ranges(offsets[:-1], counts)[:, None] + np.arange(shingle_size)
    ngrams = np.where(
        positions < offsets[1:][rows, None], word_ids.take(positions, mode="clip"), -1
    )
    ngram_keys = to_binary_array(ngrams, np.arange(len(ngrams) + 1) * ngrams.strides[0])
    rows, shingle_ids, _ = tally(
        rows, ngram_keys.dictionary_encode().indices.to_numpy()
    )

    is_shared = np.bincount(shingle_ids) > 1
    shared_mask = is_shared[shingle_ids]
    bit_index = (is_shared.cumsum() - 1)[shingle_ids[shared_mask]]
    bitsets = np.zeros((len(texts), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (rows[shared_mask], bit_index // 64),
        np.uint64(1) << (bit_index % 64).astype(np.uint64),
    )
    return np.bincount(rows), bitsets


def _merge_groups(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the connected components of each row pair (union-find) and return the new labels."""
    while np.any(is_unmerged := labels[left] != labels[right]):
        left = left[is_unmerged]
        right = right[is_unmerged]
        roots = labels[left], labels[right]
        np.minimum.at(labels, np.maximum(*roots), np.minimum(*roots))
        while np.any(labels != labels[labels]):
            labels = labels[labels]
    return labels
