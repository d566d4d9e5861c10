"""Test quality metrics against reference implementations. The corrupted texts are synthetic."""

import base64
import math
import random
from collections import Counter

import pytest

import corpus_pipeline
from seriesflow.llm import queries
from seriesflow.llm.quality import (
    QualityBand,
    fit_language_bands,
    judge_quality,
    measure_quality,
)
from seriesflow.llm.vocabulary import Vocabulary
from seriesflow.workspace import materialize
from tests.llm.by_hand import compute_quality_metrics
from tests.llm.corpus import generate_prose
from tests.support.compare import assert_rows
from tests.support.tables import make_df

PROSE_BY_SCRIPT = {
    "latin": "The ferry leaves at nine, and most passengers stay on deck to watch the coast.",
    "cyrillic": "Паром отходит в девять, и многие пассажиры остаются на палубе смотреть на берег.",
    "greek": "Το πλοίο φεύγει στις εννέα και οι επιβάτες μένουν στο κατάστρωμα για τη θέα.",
    "arabic": "تغادر السفينة في الساعة التاسعة ويبقى معظم الركاب على السطح لمشاهدة الساحل.",
    "brahmic": "नाव नौ बजे निकलती है और ज़्यादातर यात्री किनारा देखने के लिए बाहर खड़े रहते हैं।",
    "hangul": "배는 아홉 시에 떠나고 대부분의 승객은 해안을 보기 위해 갑판에 남아 있습니다.",
}


@pytest.fixture(scope="module")
def vocabularies(spark):
    return [Vocabulary(spark, name) for name in queries.FERTILITY_VOCABULARIES]


def test_quality_metrics_match_reference(spark, corpus, pieces):
    result = materialize(queries.fertility_verdicts(spark, corpus.path))
    assert_rows(
        result.select(result.columns[:7]),
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean",
        ((doc_id, *compute_quality_metrics(text)) for doc_id, text in corpus.texts),
    )
    assert result.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()

    model, expected = pieces.processor(), []
    for doc_id, text in corpus.texts:
        ids = model.encode(text)
        n = len(ids)
        collisions = sum(count * (count - 1) for count in Counter(ids).values())
        ratios = len(text) / max(n, 1), sum(map(model.is_byte, ids)) / max(n, 1)
        expected.append(
            (doc_id, n, *ratios, math.log2((n * (n - 1) + 1) / (collisions + 1)))
        )
    fertility_df = result.selectExpr("doc_id", "inline(slice(fertility, 1, 1))").drop(
        "vocabulary"
    )
    metrics_schema = (
        "n_tokens bigint, chars_per_token double, byte_share double, entropy double"
    )
    assert_rows(fertility_df, f"doc_id bigint, {metrics_schema}", expected)


def test_uses_script_bands_unless_overridden_by_language(spark, vocabularies):
    rng = random.Random(0)
    corrupted = {
        "chars_per_token": " ".join(
            base64.b64encode(rng.randbytes(9)).decode() for _ in range(60)
        ),
        "byte_share": " ".join(
            word + chr(rng.randrange(0xE000, 0xF000)) for word in "ab" * 30
        ),
        "entropy": generate_prose(1, 80).replace(" ", " | | "),
    }
    padded = " " * 1_100_000 + generate_prose(3, 50)
    rows = [
        (text, None)
        for text in [*PROSE_BY_SCRIPT.values(), *corrupted.values(), padded]
    ]
    rows.append((generate_prose(2, 50), "strict"))
    docs = make_df(spark, rows, "text string, lang string").coalesce(1)
    result = judge_quality(
        measure_quality(docs, vocabularies), {"strict": QualityBand(8, 9, 1, 0)}
    )
    rows_by_text = {row.text: row for row in result.collect()}
    for script, text in PROSE_BY_SCRIPT.items():
        assert (rows_by_text[text].script, rows_by_text[text].kept) == (script, True)
    for metric, text in [
        *corrupted.items(),
        ("chars_per_token", generate_prose(2, 50)),
        ("entropy", padded),
    ]:
        assert metric in rows_by_text[text].out_of_band and not rows_by_text[text].kept


def test_fitted_bands_keep_high_quality_and_reject_more_low_quality(
    spark, sample_corpus, vocabularies
):
    docs = queries.read_corpus_table(spark, sample_corpus.path)
    labels = queries.read_corpus_table(spark, sample_corpus.path, "labels")
    metrics_df = materialize(measure_quality(docs, vocabularies))

    def get_pass_rates(bands):
        verdicts = (
            judge_quality(metrics_df, bands)
            .filter("NOT base_failed")
            .join(labels, "doc_id")
        )
        rates = (
            verdicts.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
        return dict(rates.collect())

    default = get_pass_rates(None)
    fitted = get_pass_rates(fit_language_bands(metrics_df, min_docs=50))
    assert default[1] == 1 and default[0] < 0.7
    assert fitted[1] > 0.98 and fitted[0] < default[0]


def test_query_and_stage_reject_low_quality_docs_that_pass_base_rules(
    spark, sample_corpus
):
    verdicts = queries.fertility_verdicts(spark, sample_corpus.path).filter(
        "NOT base_failed"
    )
    kept_by_id = dict(verdicts.select("doc_id", "kept").collect())
    labels = [row for row in sample_corpus.rows("FROM labels") if row[0] in kept_by_id]
    low_quality_verdicts = [
        kept_by_id[doc_id] for doc_id, quality, _ in labels if not quality
    ]
    assert sum(low_quality_verdicts) < 0.1 * len(low_quality_verdicts)
    assert all(kept_by_id[doc_id] for doc_id, quality, _ in labels if quality)

    docs = queries.read_corpus_table(spark, sample_corpus.path)
    stage_output = corpus_pipeline.keep_good_quality(
        spark, docs, sample_corpus.path
    ).collect()
    assert sorted(row.doc_id for row in stage_output) == sorted(
        filter(kept_by_id.get, kept_by_id)
    )
