"""Test the LSH forest's links and near-duplicate classes against an all-pairs comparison."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import struct

from seriesflow.llm import queries, tiles
from seriesflow.llm.components import connected_components
from seriesflow.llm.forest import Forest
from seriesflow.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.llm.by_hand import jaccard_classes
from tests.llm.corpus import make_docs_df, replace_words, generate_prose
from tests.support.compare import assert_rows
from tests.support.tables import make_df

COLUMNS = "doc_id bigint, class_id bigint, n_links bigint, n_copies bigint"


def test_classes_and_links_match_all_pairs_reference(spark, corpus):
    result = queries.near_duplicate_classes(spark, corpus.path)
    assert_rows(result, COLUMNS, jaccard_classes(corpus.texts))


@pytest.fixture
def dealt(monkeypatch) -> list:
    """Record the tile key and shingle count of every row assigned to a tile."""
    assignments = []

    def spy(rows, forest, with_candidates=tiles.with_candidates):
        assignments.extend(rows.select(struct(*tiles.TILE), "n_shingles").collect())
        return with_candidates(rows, forest)

    monkeypatch.setattr(tiles, "with_candidates", spy)
    return assignments


def test_links_dense_cluster_without_pairwise_comparison(spark, dealt):
    texts = [
        replace_words(generate_prose(1, 120), i % 120, word=f"w{i}")
        for i in range(2000)
    ]
    result = jaccard_join(make_docs_df(spark, texts), block_bytes=25 * 2048)
    assert_rows(result, COLUMNS, [(doc_id, 0, 1999, 0) for doc_id in range(2000)])
    assert len(dealt) < len(texts)


def test_deduplicates_star_cluster_without_pairwise_comparison(spark, dealt):
    # Every variant is a near-duplicate of the original, but variants rarely match each other.
    rng = random.Random(0)
    base = generate_prose(1, 100)
    texts = [
        replace_words(base, *rng.sample(range(100), 2), word=f"w{i}")
        for i in range(2000)
    ]
    deduped_df = drop_near_duplicates(
        make_docs_df(spark, [*texts, base]), block_bytes=25 * 2048
    )
    assert [row.doc_id for row in deduped_df.collect()] == [0]
    assert len(dealt) < 10 * len(texts)


def test_docs_outside_star_cluster_merge_only_when_linked(spark):
    rng = random.Random(1)
    base = generate_prose(1, 100)
    texts = [
        replace_words(base, *rng.sample(range(100), 2 + i % 3), word=f"w{i}")
        for i in range(150)
    ]
    texts += [replace_words(text, 50) for text in texts[:30]] + texts[:5] + [base]
    deduped_df = drop_near_duplicates(make_docs_df(spark, texts), block_bytes=10 * 2048)
    representative_ids = {row[1] for row in jaccard_classes(list(enumerate(texts)))}
    assert 50 < len(representative_ids) < 120
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        representative_ids
    )


def test_tiles_oversized_branches_and_excludes_boilerplate(spark, dealt):
    rng = random.Random(0)
    base = generate_prose(1, 100)
    footer = generate_prose(2, 40)
    variants = [
        replace_words(base, *rng.sample(range(100), 1 + i % 2), word=f"w{i}")
        for i in range(150)
    ]
    # Each text shares exactly 40 of 50 shingles with its 44-word prefix, 39 with the 43-word one.
    boundary_cases = [
        generate_prose(seed, 54).split()[:end]
        for seed in range(3, 60)
        for end in (54, 44, 43)
    ]
    with_footer = [f"{generate_prose(seed, 160)} {footer}" for seed in range(100, 300)]
    texts = (
        variants
        + variants[:9]
        + [" ".join(words) for words in boundary_cases]
        + with_footer
    )
    result = jaccard_join(make_docs_df(spark, texts), block_bytes=25 * 2048)
    assert_rows(result, COLUMNS, jaccard_classes(list(enumerate(texts))))
    assert (
        np.unique([tile for tile, _ in dealt], axis=0, return_counts=True)[1].max()
        < 100
    )
    assert sum(n_shingles > 150 for _, n_shingles in dealt) < 10


def test_meets_target_recall_at_similarity_threshold():
    forest = Forest(recall=0.7, trees=12)
    n_pairs = 3000
    shingles = np.random.default_rng(0).integers(
        0, 2**64, (n_pairs, 50), dtype=np.uint64
    )
    left, right = (
        forest.sign(subset.ravel(), np.arange(n_pairs + 1) * 45)
        for subset in (shingles[:, :45], shingles[:, 5:])
    )
    prefix_lengths = (
        (left == right).reshape(n_pairs, forest.trees, -1).cumprod(axis=2).sum(axis=2)
    )
    assert (left == right).mean() == pytest.approx(0.8, abs=0.005)
    assert np.mean(prefix_lengths.max(axis=1) >= forest.shortest_prefix) >= 0.89
    assert np.mean(prefix_lengths.sum(axis=1) >= forest.least_total) >= 0.89
    assert np.mean((left == right).sum(axis=1) >= forest.least_agreement) >= 0.89


def test_higher_recall_shortens_prefix_and_infeasible_recall_raises():
    assert Forest(recall=0.9).shortest_prefix > Forest().shortest_prefix == 4
    with pytest.raises(ValueError, match="more trees"):
        Forest(trees=2)


def test_keeps_one_row_per_class_and_preserves_columns(spark, awkward_corpus):
    docs = queries.read_corpus_table(spark, awkward_corpus.path)
    deduped_df = drop_near_duplicates(docs)
    rows = deduped_df.collect()
    assert deduped_df.columns == docs.columns and set(rows) <= set(docs.collect())

    classes = jaccard_classes(awkward_corpus.texts)
    expected = {
        doc for doc, row in zip(awkward_corpus.texts, classes) if row[0] == row[1]
    }
    assert sorted(((row.doc_id, row.text or "") for row in rows), key=str) == sorted(
        expected, key=str
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(40), 40)
    edges = [(max(edge), min(edge)) for edge in zip(path_nodes, path_nodes[1:])]
    edges += [(999, leaf) for leaf in range(100, 140)]
    roots = connected_components(make_df(spark, edges, "node bigint, other bigint"))
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 140), 999], 100
    )
    assert sorted(roots.collect()) == sorted(expected.items())
