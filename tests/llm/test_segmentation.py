"""Test sampled segmentations against the SentencePiece decoder and exhaustive enumeration."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from seriesflow.llm import queries
from seriesflow.llm.lattice import PieceTrie
from seriesflow.llm.segmentation import decode, sample_segmentations
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df, generate_prose


def enumerate_segmentations(model, text, alpha):
    """Map every segmentation of ``text`` to its probability. Assumes in-vocabulary characters."""

    def segment(suffix):
        splits = (
            (model.piece_to_id(suffix[:i]), suffix[i:])
            for i in range(1, len(suffix) + 1)
        )
        paths = [
            (piece, *tail_ids)
            for piece, tail in splits
            if piece
            for tail_ids in segment(tail)
        ]
        return paths if suffix else [()]

    weights = PieceTrie(model, alpha).weights
    scores = {
        ids: math.exp(weights[list(ids)].sum())
        for ids in segment(model.normalize(text))
    }
    return {ids: score / sum(scores.values()) for ids, score in scores.items()}


def test_samples_are_distinct_and_round_trip(spark, corpus, pieces):
    model = pieces.processor()
    samples = defaultdict(list)
    for row in queries.sampled_segmentations(spark, corpus.path).toArrow().to_pylist():
        assert row["round_trip"] and row["n_tokens"] == len(row["ids"])
        assert (
            -math.inf < row["log_probability"] <= 0
            and -math.inf < row["log_inclusion"] <= 0
        )
        samples[row["doc_id"], model.decode(row["ids"]) or ""].append(tuple(row["ids"]))
    assert samples.keys() == set(corpus.texts)
    for (doc_id, text), occurrences in Counter(corpus.texts).items():
        sample_counts = Counter(samples[doc_id, text])
        assert set(sample_counts.values()) == {occurrences}
        assert len(sample_counts) == 2 or len(text.split()) < 2


def test_distribution_matches_sampling_without_replacement(spark, pieces):
    text, alpha, n_docs = "the cat", 0.15, 6000
    probabilities = enumerate_segmentations(pieces.processor(), text, alpha)
    samples = sample_segmentations(
        make_docs_df(spark, [text] * n_docs), pieces, 3, alpha
    ).collect()
    assert len({(row.doc_id, *row.ids) for row in samples}) == 3 * n_docs

    counts, weights = Counter(), Counter()
    for row in samples:
        assert math.isclose(
            math.exp(row.log_probability), probabilities[tuple(row.ids)]
        )
        counts[row.sample, tuple(row.ids)] += 1
        weights[tuple(row.ids)] += (
            math.exp(row.log_probability - row.log_inclusion) / n_docs
        )

    p = np.array(list(probabilities.values()))
    joint = np.outer(p / (1 - p), p) * (1 - np.eye(len(p)))
    scaled = joint / (1 - p[:, None] - p)
    by_rank = [
        p,
        joint.sum(axis=0),
        p * (scaled.sum() - scaled.sum(axis=0) - scaled.sum(axis=1)),
    ]
    for rank, expected in enumerate(n_docs * np.array(by_rank)):
        observed = np.array([counts[rank, ids] for ids in probabilities])
        assert np.sum((observed - expected) ** 2 / expected) < len(p) + 4 * math.sqrt(
            2 * len(p)
        )
    assert sum(weights.values()) == pytest.approx(1, abs=0.03)
    assert [weights[ids] for ids in probabilities] == pytest.approx(p, abs=0.01)


def test_returns_all_segmentations_when_fewer_than_requested(spark, pieces):
    samples = sample_segmentations(
        make_docs_df(spark, ["at  it"]), pieces, samples=40
    ).collect()
    expected = enumerate_segmentations(pieces.processor(), "at  it", 1.0)
    assert sorted(tuple(row.ids) for row in samples) == sorted(expected)
    assert {row.log_inclusion for row in samples} == {0}


def test_samples_depend_on_key_and_seed_but_not_partitioning(spark, pieces):
    docs = make_docs_df(spark, [generate_prose(1, 60)] * 9 + EDGE_CASE_TEXTS)

    def collect_samples(df, seed=0):
        result = sample_segmentations(df, pieces, seed=seed)
        return sorted(
            result.selectExpr(*result.columns[:3], "round(log_inclusion, 6)").collect()
        )

    baseline = collect_samples(docs)
    assert (
        collect_samples(docs.repartition(3))
        == baseline
        != collect_samples(docs, seed=1)
    )
    assert len({tuple(row.ids) for row in baseline[:18]}) == 18


def test_decode_matches_sentencepiece(spark, pieces):
    model = pieces.processor()
    encoded = [
        model.encode(text, add_bos=True, add_eos=True) for text in EDGE_CASE_TEXTS[1:]
    ]
    cases = [(ids, model.decode(ids)) for ids in encoded]
    cases += [(None, ""), ([], ""), ([None], ""), ([model.piece_to_id("<0xC3>")], "�")]
    df = spark.createDataFrame(cases, "ids array<int>, expected string").coalesce(1)
    assert [row.text for row in decode(df, pieces).collect()] == [
        text for _, text in cases
    ]
