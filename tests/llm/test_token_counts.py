"""Compare token counts with the reference tokenizer libraries, with a cold and a warm cache."""

import base64
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tiktoken_ext.openai_public import r50k_pat_str
from tokenizers import Tokenizer

from seriesflow.llm import queries, vocabulary
from seriesflow.llm.__main__ import main
from seriesflow.llm.token_counts import count_tokens, token_cache
from seriesflow.llm.vocabulary import Texts, Vocabulary
from seriesflow.sources.versioned import VersionedTable
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df, tokenizer_file
from tests.support.compare import assert_rows


def load_reference_encoder(name):
    path = tokenizer_file(name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    options = {"pat_str": r50k_pat_str, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding(name, **options).encode_ordinary


def test_counts_match_reference_tokenizer(spark, corpus):
    encode = load_reference_encoder(queries.COUNT_VOCABULARY)
    expected = (
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in corpus.texts
    )
    assert_rows(
        queries.cached_token_counts(spark, corpus.path),
        "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean, was_cached boolean",
        ((*row, row[2] > 2048, False) for row in expected),
    )


@pytest.mark.parametrize(
    "name",
    [
        queries.COUNT_VOCABULARY,
        queries.CHAT_VOCABULARY,
        *queries.FERTILITY_VOCABULARIES,
    ],
)
def test_per_word_encoding_matches_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(vocabulary, "MAX_REMEMBERED_TOKENS", 20_000)
    rng = random.Random(0)
    reference_encode = load_reference_encoder(name)
    encoder = Vocabulary(spark, name).encoder()
    parts = [
        *" ".join(EDGE_CASE_TEXTS[1:]).split(" "),
        *" " * 40,
        "'s",
        "́",
        " ",
        "Ġ",
        "Á",
    ]
    for _ in range(10):
        texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(500)]
        ids, offsets = encoder.encode(Texts(pa.array(texts)))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == list(map(reference_encode, texts))


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, pieces, tmp_path):
    cache = token_cache(spark, str(tmp_path))
    vocab = Vocabulary(spark, queries.COUNT_VOCABULARY)

    def count_and_verify(texts, tokenizer):
        rows = sorted(
            count_tokens(make_docs_df(spark, texts), tokenizer, cache).collect()
        )
        encode = load_reference_encoder(tokenizer.name)
        assert [row.n_tokens for row in rows] == [len(encode(text)) for text in texts]
        return (
            [row.was_cached for row in rows],
            cache.read().count(),
            cache.current().number,
        )

    assert count_and_verify(["a b", " a\n\tb ", "c"], vocab) == ([False] * 3, 2, 1)
    assert count_and_verify(["a  b", "c", "new one", "new one"], vocab) == (
        [True, True, False, False],
        3,
        2,
    )
    assert count_and_verify(["new one"], vocab) == ([True], 3, 2)
    assert count_and_verify(["a b", "a  b"], pieces) == ([False, False], 5, 3)


def test_second_cli_run_reads_all_counts_from_cache(spark, awkward_corpus, tmp_path):
    for _ in range(2):
        main(
            [
                "cached_token_counts",
                "--data",
                awkward_corpus.path,
                "--output",
                str(tmp_path),
            ]
        )
    rows = VersionedTable(spark, f"{tmp_path}/result").read().collect()
    assert [row.was_cached for row in rows] == [True] * len(awkward_corpus.texts)
