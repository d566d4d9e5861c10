"""Test classifier chain accuracy on held-out texts. The abusive texts are synthetic test data."""

import os
import random
from pathlib import Path

import numpy as np
import pytest

from seriesflow.llm import queries
from seriesflow.llm.logistic import SparseRows, fit_logistic, log_softmax
from seriesflow.llm.toxicity import train_chain
from tests.llm.corpus import Corpus, generate_prose, write_corpus
from tests.support.tables import make_df


def test_every_document_is_scored(spark, corpus):
    rows = queries.toxicity_scores(spark, corpus.path).collect()
    assert sorted(str(row.doc_id) for row in rows) == sorted(
        str(doc[0]) for doc in corpus.texts
    )
    assert all(0 <= probability <= 1 for row in rows for probability in row[2:])
    assert all(row.toxic == (row.p_toxic > 0.5) for row in rows)


def test_held_out_labels_are_predicted(spark, tmp_path):
    source = Corpus(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    labels = source.rows("FROM labels")
    documents = source.rows("FROM documents SEMI JOIN labels USING (doc_id)")
    write_corpus(
        tmp_path, documents=documents, labels=[row for row in labels if row[0] % 4]
    )
    flags = dict(
        queries.toxicity_scores(spark, str(tmp_path))
        .select("doc_id", "toxic")
        .collect()
    )
    held_out = [
        (flags[doc_id], good, toxic) for doc_id, good, toxic in labels if not doc_id % 4
    ]
    assert np.mean([flag for flag, _, toxic in held_out if not toxic]) <= 0.005
    assert np.mean([flag for flag, good, toxic in held_out if toxic and good]) >= 0.95
    # Some corrupted texts are labelled toxic even though none of their toxic words remain.
    assert np.mean([flag for flag, _, toxic in held_out if toxic]) >= 0.85


def test_chaining_improves_accuracy_of_sparsely_labelled_category(spark):
    rng = random.Random(0)
    slurs = [f"{letter * 4}xq" for letter in "cjqyz"]

    def make_example(seed):
        is_rude = seed % 3 == 0
        # The second category has too few labels for any single word to be a significant feature.
        return (
            f"{generate_prose(seed, 30)} {rng.choice(slurs) * is_rude}",
            int(is_rude),
            int(is_rude),
        )

    train_rows = [
        (*make_example(seed)[:2], make_example(seed)[2] if seed < 24 else None)
        for seed in range(400)
    ]
    schema = "text string, rude int, toxic int"
    train_df = make_df(spark, train_rows, schema).coalesce(2)
    test_df = make_df(
        spark, list(map(make_example, range(1000, 1100))), schema
    ).coalesce(1)
    chained = train_chain(train_df, ["rude", "toxic"])
    standalone = train_chain(train_df, ["toxic"])
    assert chained.accuracy == {"rude": 1, "toxic": 1}
    assert all(row.is_toxic == row.toxic for row in chained.score(test_df).collect())
    assert standalone.accuracy["toxic"] < 0.8


def test_near_duplicates_do_not_displace_predictive_features(spark):
    rows = [
        (f"{generate_prose(seed, 30)} {'xqxq' * (seed % 9 == 0)}", seed % 9 == 0)
        for seed in range(400)
    ]
    rows += [
        (f"{generate_prose(999, 100).replace('a', 'z')} xqxq {i}", True)
        for i in range(200)
    ]
    train_df = spark.createDataFrame(rows, "text string, toxic boolean").coalesce(2)
    assert len(train_chain(train_df, ["toxic"]).links["toxic"].features) == 1


def test_learns_toxic_word_from_few_labelled_examples(spark):
    rows = [
        (f"{generate_prose(seed, 30)} {'xqxq' * (seed % 9 == 0)}", seed % 9 == 0)
        for seed in range(400)
    ]
    rows += [
        (f"{generate_prose(seed, 30)} zyzzyqzyzzyq", True) for seed in range(400, 404)
    ]
    train_df = spark.createDataFrame(rows, "text string, toxic boolean").coalesce(2)
    test_rows = [
        (f"{generate_prose(1000, 30)} zyzzyqzyzzyq", True),
        (generate_prose(1000, 30), False),
    ]
    scored_df = train_chain(train_df, ["toxic"]).score(
        spark.createDataFrame(test_rows, train_df.schema)
    )
    assert all(row.is_toxic == row.toxic for row in scored_df.collect())


def test_logistic_regression_converges():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(200, 6)) * (rng.random((200, 6)) < 0.5)
    labels = rng.integers(0, 3, 200)
    features = SparseRows(*dense.nonzero(), dense[dense.nonzero()], dense.shape)
    weights, intercepts = fit_logistic(features, labels, 3, np.arange(200) < 150, 2.0)
    errors = (np.exp(log_softmax(dense @ weights + intercepts)) - np.eye(3)[labels])[
        :150
    ]
    assert dense[:150].T @ errors + 2 * weights == pytest.approx(0, abs=0.05)
