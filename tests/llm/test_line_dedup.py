"""Test line deduplication against an in-memory reference, and sorted run maintenance."""

import hashlib
from pathlib import Path

from seriesflow.llm import queries, queries_sql
from seriesflow.llm.line_dedup import drop_frequent_lines, drop_seen_lines
from seriesflow.llm.sorted_runs import SortedRuns
from tests.llm.by_hand import remove_frequent_lines
from tests.llm.corpus import make_docs_df
from tests.support.compare import assert_rows, assert_table


def test_removes_frequent_lines_from_all_documents(spark, corpus, sample_corpus):
    expected = []
    for (_, text), (doc_id, kept_lines) in zip(
        corpus.texts, remove_frequent_lines(corpus.texts)
    ):
        n_lines = text.count("\n") + 1
        digest = hashlib.sha256("\n".join(kept_lines).encode())
        expected.append(
            (doc_id, n_lines, n_lines - len(kept_lines), digest.hexdigest())
        )
    result = queries.frequent_line_removal(spark, corpus.path)
    schema = "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string"
    assert_rows(result, schema, expected)
    if corpus is sample_corpus:
        assert_table(result, corpus.arrow(queries_sql.FREQUENT_LINE_REMOVAL))


def test_incremental_dedup_handles_compaction_and_replayed_batches(
    spark, tmp_path, capsys
):
    batches = [["a\nb\nA", " b\n\nc"], ["c\nd", None], ["d\ne\n"], [], ["e\nf\na"]]
    expected = [["a\nb", "\nc"], ["d", ""], ["e\n"], [], ["f"]]
    for batch_id in [0, 1, 2, 2, 3, 4, 1]:
        runs = SortedRuns(spark, f"{tmp_path}/it's here", fanout=2)
        deduped_df = drop_seen_lines(
            make_docs_df(spark, batches[batch_id]), runs, batch_id
        )
        assert [row.text for row in sorted(deduped_df.collect())] == expected[batch_id]

    assert [(run.level, run.first, run.last) for run in runs.live] == [
        (2, 0, 3),
        (0, 4, 4),
    ]
    assert len(runs.superseded()) == 6 and not spark.catalog.listTables()
    merged_df = runs.merged(runs.live)
    with runs.in_stored_order():
        assert sorted(row.n_docs for row in merged_df.collect()) == [1, 2, 2, 2, 2, 2]
    merged_df.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan


def test_counts_previous_batches_and_ignores_incomplete_runs(spark, tmp_path):
    def process_batch(texts, batch_id):
        runs = SortedRuns(spark, str(tmp_path))
        batch_ids = range(batch_id, batch_id + 1)
        rows = drop_frequent_lines(
            make_docs_df(spark, texts), runs, 2, batch_ids
        ).collect()
        return [row.text for row in rows]

    assert process_batch(["a\nb"], 0) == ["a\nb"]
    (Path(tmp_path) / "level0-batches1-1-buckets3-stopped").mkdir()
    assert process_batch(["b\nc"], 1) == ["c"]
