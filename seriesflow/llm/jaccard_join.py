"""Jaccard similarity self-join of a corpus on word shingles."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from seriesflow.llm import tiles
from seriesflow.llm.batches import (
    to_binary_array,
    run_bounds,
    to_struct_array,
    text_udf,
)
from seriesflow.llm.cliques import find_cliques, find_stars
from seriesflow.llm.columns import digest, sanitize_text, unused_column_name
from seriesflow.llm.components import connected_components
from seriesflow.llm.forest import Forest
from seriesflow.llm.words import hash_text_shingles
from seriesflow.operators.skew import Lookup
from seriesflow.workspace import materialize

SHINGLE_WORDS = 5

# Bytes of text per block of an oversized branch. Each task compares two blocks at a time.
BLOCK_BYTES = 2 << 20

# Groups texts in oversized branches so that pairwise comparisons within a group can be skipped.
_TileVerifier = Callable[[DataFrame, float, int], DataFrame]


def jaccard_join(
    docs: DataFrame,
    forest: Forest = Forest(),
    width: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``forest.threshold``.

    Text is split on whitespace, with A-Z lower-cased. A shingle is ``width`` consecutive words; a
    shorter text, including a null or empty one, is a single shingle. The LSH forest generates
    candidate pairs of distinct texts, and every link is verified against the actual text. Exact
    duplicates and cliques of near-duplicates take linear rather than quadratic time.

    Returns each input row's id and:

    - ``class_id``: the smallest id in its cluster (connected component), including its own;
    - ``n_links``: the number of other rows it is linked to;
    - ``n_copies``: the number of those rows with identical text.

    Every row is treated as a document, so duplicate rows count as copies of each other. Rows with
    a null id are linked as usual but are ignored when choosing the ``class_id``.
    """
    text = sanitize_text(text_col)
    rows = docs.select(
        col(id_col).alias("id"), text.alias("text"), digest(text).alias("digest")
    )
    clusters = materialize(
        _cluster_texts(rows, forest, width, block_bytes, find_cliques)
    )
    return (
        Lookup(clusters, ["digest"])
        .join(rows.drop("text"), "left")
        .select(
            col("id").alias(id_col),
            coalesce("class_id", "id").alias("class_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
            coalesce("n_copies", lit(0)).alias("n_copies"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: Forest = Forest(),
    width: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one canonical row per :func:`jaccard_join` cluster, preserving all columns.

    The canonical row has the smallest id; if it is duplicated, one copy is kept. Only canonical
    rows go through the final deduplication, and unlinked rows pass through. Links are not counted
    here, so even loosely similar variants of a text take linear time.
    """
    text = sanitize_text(text_col)
    rows = docs.select(
        col(id_col).alias("id"), text.alias("text"), digest(text).alias("digest")
    )
    key_col = unused_column_name(docs, "_digest")
    cluster_col = unused_column_name(docs, "_lead")
    clusters = _cluster_texts(rows, forest, width, block_bytes, find_stars).select(
        col("digest").alias(key_col), struct("leads", "class_id").alias(cluster_col)
    )
    joined = Lookup(materialize(clusters), [key_col]).join(
        docs.withColumn(key_col, digest(text)), "left"
    )
    is_canonical = col(cluster_col)["leads"] & col(cluster_col)["class_id"].eqNullSafe(
        col(id_col)
    )
    deduped = joined.filter(col(cluster_col).isNull()).union(
        joined.filter(is_canonical).dropDuplicates([key_col])
    )
    return deduped.drop(key_col, cluster_col)


def _cluster_texts(
    rows: DataFrame,
    forest: Forest,
    width: int,
    block_bytes: int,
    find_groups: _TileVerifier,
) -> DataFrame:
    """Return one row per distinct duplicated or linked text; ``leads`` flags the canonical ones."""
    texts = _build_text_nodes(rows, forest, width)
    links = _find_links(rows, texts, forest, width, block_bytes, find_groups)
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(links.filter("node != other").select("node", "other"))
    members = materialize(
        texts.join(link_counts, "node", "left")
        .filter("copies > 1 OR links > 0")
        .join(roots, "node", "left")
        .selectExpr(
            "digest",
            "first_id",
            "coalesce(root, node) AS root",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "copies - 1 AS n_copies",
        )
    )
    canonical = F.min(
        struct(isnull("first_id").alias("nameless"), "first_id", "digest")
    )
    clusters = Lookup(
        materialize(members.groupBy("root").agg(canonical.alias("lead"))), ["root"]
    )
    return clusters.join(members).selectExpr(
        "digest",
        "lead.first_id AS class_id",
        "lead.digest = digest AS leads",
        "n_links",
        "n_copies",
    )


def _find_links(
    rows: DataFrame,
    texts: DataFrame,
    forest: Forest,
    width: int,
    block_bytes: int,
    find_groups: _TileVerifier,
) -> DataFrame:
    """Return partial ``links`` counts per ``node``, each with an ``other`` node in its cluster."""

    def with_text(df: DataFrame) -> DataFrame:
        contents = member_digests.join(rows.drop("id"), "left_semi").dropDuplicates(
            ["digest"]
        )
        return df.join(contents, "digest")

    members = materialize(
        texts.join(forest.trees_entered(texts), "node")
        .withColumn("branches", forest.branches())
        .drop("first_id", "signature", "entered")
    )
    member_digests = Lookup(members.select("digest"), ["digest"])
    cliques = members.selectExpr("node", "node AS clique", "copies AS links").limit(0)
    if (
        oversized_members := tiles.find_oversized_branch_members(members, block_bytes)
    ) is not None:
        cliques = find_groups(
            materialize(with_text(oversized_members)), forest.threshold, width
        )

    tiled = tiles.assign_tiles(
        members.join(cliques.drop("links"), "node", "left"), block_bytes
    )
    verified = tiles.verify_candidates(
        with_text(tiles.with_candidates(tiled, forest)), forest, width
    )
    return materialize(verified.union(cliques))


def _build_text_nodes(rows: DataFrame, forest: Forest, width: int) -> DataFrame:
    """Compute MinHash signatures before the shuffle and assign each distinct text a ``node`` id.

    The ids are arbitrary and non-deterministic, so the result is materialized.
    """
    signature_udf = text_udf(
        lambda: partial(_compute_signatures, forest, width),
        "n_shingles int, signature binary, sketch binary",
    )
    signatures = rows.select(
        "id",
        "digest",
        signature_udf(col("text")).alias("signed"),
        octet_length("text").alias("n_bytes"),
    )
    return materialize(
        signatures.select("id", "digest", "n_bytes", "signed.*")
        .groupBy("digest", "n_bytes", "n_shingles", "signature", "sketch")
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )


def _compute_signatures(forest: Forest, width: int, texts: pa.Array) -> pa.Array:
    """Compute distinct shingle counts, signatures, and sketches (one byte per signature value)."""
    hashes, offsets = hash_text_shingles(texts, width)
    signatures = forest.sign(hashes, offsets)
    row_offsets = np.arange(len(texts) + 1)
    return to_struct_array(
        n_shingles=[
            len(run_bounds(np.sort(shingles))) - 1
            for shingles in np.split(hashes, offsets[1:-1])
        ],
        signature=to_binary_array(signatures, row_offsets * signatures.strides[0]),
        sketch=to_binary_array(
            signatures.astype(np.uint8), row_offsets * signatures.shape[1]
        ),
    )
