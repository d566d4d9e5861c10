"""Test the corpus pipeline stages against in-memory reference implementations."""

from collections import Counter

import pytest

import corpus_pipeline
from seriesflow.workspace import exists, materialize
from tests.llm import by_hand
from tests.llm.corpus import write_corpus


def test_each_stage_processes_previous_stage_output(spark, corpus, pieces, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append(docs.toArrow())
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded = corpus_pipeline.run(spark, corpus.path).filter("sample = 0").collect()
    raw, filtered, stripped, deduped, clean = (
        [(row["doc_id"], row["text"] or "") for row in table.to_pylist()]
        for table in stage_inputs
    )

    base_passed = [
        doc for doc in raw if not by_hand.compute_quality_metrics(doc[1])[-1]
    ]
    assert Counter(filtered) <= Counter(base_passed) and len(filtered) >= 0.9 * len(
        base_passed
    )
    doc_lines = by_hand.remove_frequent_lines(filtered)
    assert Counter(stripped) == Counter(
        (doc_id, "\n".join(lines)) for doc_id, lines in doc_lines
    )
    classes = by_hand.jaccard_classes(stripped)
    representatives = {doc for doc, row in zip(stripped, classes) if row[0] == row[1]}
    assert Counter(deduped) == Counter(representatives)
    hits = by_hand.contamination(deduped, corpus.rows("FROM benchmark"))
    assert Counter(clean) == Counter(
        doc for doc, row in zip(deduped, hits) if not row[2]
    )
    model = pieces.processor()
    assert Counter(
        (row.doc_id, model.decode(row.ids) or "") for row in encoded
    ) == Counter(clean)

    assert all(table.schema == stage_inputs[0].schema for table in stage_inputs)
    assert all(
        row["n_chars"] == len(row["text"]) for row in stage_inputs[-1].to_pylist()
    )
    before, after = (
        stage_inputs[i].drop(["text", "n_chars"]).to_pylist() for i in (0, -1)
    )
    assert all(row in before for row in after)


def test_resumes_interrupted_run_and_restarts_when_input_changes(
    spark, tmp_path, monkeypatch
):
    calls, scratch_files = [], []

    def first(spark, docs, sf_dir):
        calls.append("first")
        filtered_df = materialize(docs.filter("doc_id > 0"))
        scratch_files.extend(filtered_df.inputFiles())
        return filtered_df

    def second(spark, docs, sf_dir):
        calls.append("second")
        if len(calls) == 2:
            raise InterruptedError
        return docs

    def run_pipeline():
        result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
        return sorted(row.doc_id for row in result.collect())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first), ("second", second)]
    )
    documents = [(doc_id, "text", "en", "web", 4) for doc_id in range(4)]
    write_corpus(tmp_path, documents=documents[:3])
    with pytest.raises(InterruptedError):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == [1, 2] and calls == [
        "first",
        "second",
        "second",
    ]
    assert scratch_files and not any(exists(spark, file) for file in scratch_files)

    write_corpus(tmp_path, documents=documents)
    corpus_pipeline.main(["--data", str(tmp_path), "--output", str(tmp_path / "out")])
    assert calls[3:] == ["first", "second"]
    assert run_pipeline() == [1, 2, 3] and len(calls) == 5
