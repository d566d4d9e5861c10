"""Test contamination detection against a brute-force n-gram search."""

import hashlib

from seriesflow.llm import bloom, queries, queries_sql
from seriesflow.llm.decontamination import find_contamination
from tests.llm.by_hand import contamination
from tests.llm.corpus import SCHEMAS, make_docs_df, replace_words, generate_prose
from tests.support.compare import assert_rows, assert_table
from tests.support.tables import make_df


def test_contamination_matches_brute_force_search(spark, corpus, sample_corpus):
    expected = []
    for doc_id, n_words, hits, items in contamination(
        corpus.texts, corpus.rows("FROM benchmark")
    ):
        digest = hashlib.sha256(",".join(items).encode()).hexdigest()
        expected.append((doc_id, n_words, len(hits), len(items), digest, bool(hits)))
    result = queries.benchmark_contamination(spark, corpus.path)
    assert_rows(
        result,
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
        "contaminated boolean",
        expected,
    )
    if corpus is sample_corpus:
        assert_table(result, corpus.arrow(queries_sql.BENCHMARK_CONTAMINATION))


def test_detects_partial_containment_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", 1)
    item = generate_prose(1, 23)
    padding = generate_prose(2, 7)
    # Replacing a word changes up to 4 of the item's 20 shingles; a match requires 16.
    texts = [
        f"{padding} {replace_words(item, position)} {padding}" for position in range(23)
    ]
    texts += [
        replace_words(item, 5, 15),
        item.split(" ", 1)[1],
        f"{item} {item} {padding} {item}",
    ]
    benchmark_df = make_df(spark, [(7, item)], SCHEMAS["benchmark"])
    rows = sorted(
        find_contamination(make_docs_df(spark, texts), benchmark_df, 50, 0.8).collect()
    )
    assert [row.spans for row in rows] == [[(7, 30)]] * 23 + [
        [],
        [],
        [(0, 46), (53, 76)],
    ]
    assert [row.item_ids for row in rows[-3:]] == [[], [], ["7"]]
