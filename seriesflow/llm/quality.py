"""Text quality filtering based on tokenization metrics from public vocabularies.

Natural prose has a typical token length, rarely needs byte fallback, and uses diverse tokens.
Encoded data, corrupted characters, lists and repetitive text each fail at least one of these checks.
"""

import json
import string
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    desc,
    forall,
    from_json,
    inline,
    lit,
    percentile_approx,
    size,
    when,
)

from seriesflow.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    to_struct_array,
    tally,
    text_udf,
    utf8_bytes,
)
from seriesflow.llm.columns import WHITESPACE, sanitize_text, with_struct_fields
from seriesflow.llm.vocabulary import Encoder, Texts, Vocabulary
from seriesflow.llm.words import NOT_SPACE, Words, hash_shingles

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

# Skip the entropy check below this token count, where the estimate is unreliable.
MIN_ENTROPY_TOKENS = 64


class QualityBand(NamedTuple):
    """Quality thresholds for one language or script."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy: float


# Loose thresholds for vocabularies of 30,000 to 50,000 tokens, which cover some scripts poorly.
SCRIPT_BANDS = {
    "latin": QualityBand(1.5, 7.0, 0.25, 4.7),
    "greek": QualityBand(0.8, 6.0, 0.40, 3.5),
    "cyrillic": QualityBand(1.2, 6.0, 0.25, 4.7),
    "hebrew": QualityBand(0.8, 6.0, 0.40, 3.5),
    "arabic": QualityBand(0.8, 6.0, 0.40, 3.5),
    "brahmic": QualityBand(0.3, 6.0, 1.00, 2.5),
    "han": QualityBand(0.5, 4.0, 0.70, 4.7),
    "hangul": QualityBand(0.5, 4.0, 0.70, 3.5),
    "other": QualityBand(0.3, 7.0, 1.00, 2.5),
}

# UTF-8 lead bytes for the letters of each script. Kana are counted as Han.
_LEAD_BYTES = {
    "other": [0xD5, 0xD6, *range(0xDC, 0xE0), 0xE1],
    "latin": [*string.ascii_letters.encode(), *range(0xC3, 0xCA)],
    "greek": [0xCE, 0xCF],
    "cyrillic": range(0xD0, 0xD5),
    "hebrew": [0xD7],
    "arabic": range(0xD8, 0xDC),
    "brahmic": [0xE0],
    "han": range(0xE3, 0xEA),
    "hangul": range(0xEA, 0xEE),
}

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, script string, fertility array<struct<vocabulary string, "
    "n_tokens bigint, chars_per_token double, byte_share double, entropy double>>"
)


def measure_quality(
    docs: DataFrame, vocabularies: Sequence[Vocabulary], text_col: str = "text"
) -> DataFrame:
    """Add document-level quality metrics to ``docs`` in a single pass with no shuffle.

    Words are split on whitespace. The base metrics are ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by five-word shingles that occur more than once).

    ``script`` is the script with the most letters. For each vocabulary, ``fertility`` contains
    ``n_tokens``, ``chars_per_token``, ``byte_share`` (the fraction of raw byte tokens) and the
    token ``entropy`` in bits. This is collision entropy, based on the probability that two tokens
    match, because unlike Shannon entropy its estimates are comparable across text lengths.

    Null or empty texts get the script ``other`` and 0 for every metric.
    """

    def build_metrics_fn():
        return partial(
            _compute_metrics, {vocab.name: vocab.encoder() for vocab in vocabularies}
        )

    return with_struct_fields(
        docs, text_udf(build_metrics_fn, _METRICS_SCHEMA)(sanitize_text(text_col))
    )


def judge_quality(
    measured: DataFrame,
    language_bands: Mapping[str, QualityBand] | None = None,
    script_bands: Mapping[str, QualityBand] = SCRIPT_BANDS,
    language_col: str = "lang",
) -> DataFrame:
    """Apply quality rules, adding ``base_failed``, ``out_of_band`` (failed metrics) and ``kept``.

    A text fails the base rules if it has fewer than ten words (including null or empty texts) or
    if over 20% of its words are repeated. Thresholds come from its language's band, falling back
    to its script's if the language is null or has no band. A metric fails only if it is out of band
    for every vocabulary, so a coverage gap in one cannot reject a text. Bounds are inclusive.
    """
    band = _build_band_lookup(script_bands)[col("script")]
    if language_bands:
        band = coalesce(_build_band_lookup(language_bands)[col(language_col)], band)
    failure_checks = {
        "chars_per_token": lambda metrics: ~metrics.chars_per_token.between(
            band.min_chars_per_token, band.max_chars_per_token
        ),
        "byte_share": lambda metrics: metrics.byte_share > band.max_byte_share,
        "entropy": lambda metrics: (
            (metrics.n_tokens >= MIN_ENTROPY_TOKENS)
            & (metrics.entropy < band.min_entropy)
        ),
    }
    failures = (
        when(forall("fertility", check), name) for name, check in failure_checks.items()
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    result_cols = {
        "base_failed": (col("n_words") < MIN_WORDS) | too_repetitive,
        "out_of_band": array_compact(array(*failures)),
    }
    passes_checks = ~col("base_failed") & (size("out_of_band") == 0)
    return measured.withColumns(result_cols).withColumn("kept", passes_checks)


def fit_language_bands(
    measured: DataFrame,
    iqr_multiplier: float = 4.0,
    min_docs: int = 100,
    max_languages: int = 1000,
    language_col: str = "lang",
) -> dict[str, QualityBand]:
    """Fit tighter per-language bands, with bounds ``iqr_multiplier`` IQRs beyond the quartiles.

    Approximate quartiles are computed over texts with at least ``MIN_ENTROPY_TOKENS`` tokens. Only
    the ``max_languages`` most frequent languages with at least ``min_docs`` such texts get a band.
    """
    metrics = measured.select(col(language_col).alias("language"), inline("fertility"))
    metrics = metrics.filter(
        col("language").isNotNull() & (col("n_tokens") >= MIN_ENTROPY_TOKENS)
    )

    def compute_bound(metric: str, side: int) -> Column:
        quartiles = percentile_approx(metric, [0.25, 0.75])
        return quartiles[side] + iqr_multiplier * (
            quartiles[side] - quartiles[1 - side]
        )

    specs = [
        ("chars_per_token", 0),
        ("chars_per_token", 1),
        ("byte_share", 1),
        ("entropy", 0),
    ]
    specs_by_field = dict(zip(QualityBand._fields, specs))
    per_vocabulary = metrics.groupBy("language", "vocabulary").agg(
        count("*").alias("docs"),
        *(compute_bound(*spec).alias(name) for name, spec in specs_by_field.items()),
    )
    widest_bounds = (
        (F.max if upper else F.min)(name) for name, (_, upper) in specs_by_field.items()
    )
    bands = per_vocabulary.groupBy("language").agg(
        F.max("docs").alias("docs"), *widest_bounds
    )
    ranked = bands.filter(col("docs") >= min_docs).orderBy(desc("docs"), "language")
    return {
        language: QualityBand(*bounds)
        for language, _, *bounds in ranked.take(max_languages)
    }


def _build_band_lookup(bands: Mapping[str, QualityBand]) -> Column:
    bands_json = json.dumps({name: band._asdict() for name, band in bands.items()})
    fields = ", ".join(f"{name} double" for name in QualityBand._fields)
    return from_json(lit(bands_json), f"map<string, struct<{fields}>>")


def _compute_metrics(encoders: dict[str, Encoder], texts: pa.Array) -> pa.Array:
    batch = Texts(texts)
    n_chars = pc.utf8_length(texts).to_numpy()
    data, byte_offsets = utf8_bytes(texts)
    bytes_by_text = np.split(data, byte_offsets[1:-1])
    byte_counts = np.array(
        [np.bincount(text_bytes, minlength=256) for text_bytes in bytes_by_text]
    )
    letter_counts = [
        byte_counts[:, lead_bytes].sum(axis=1) for lead_bytes in _LEAD_BYTES.values()
    ]
    words = Words.of(texts, NOT_SPACE, lower=False)

    fertility = [
        _compute_fertility(name, encoder, batch, n_chars)
        for name, encoder in encoders.items()
    ]
    text_major_order = (
        np.arange(len(encoders) * len(texts)).reshape(len(encoders), -1).T.ravel()
    )
    offsets = np.arange(len(texts) + 1) * len(encoders)
    return to_struct_array(
        n_words=words.counts,
        word_chars=n_chars - byte_counts[:, list(WHITESPACE.encode())].sum(axis=1),
        n_symbols=byte_counts[:, list(SYMBOLS)].sum(axis=1),
        n_dup_lines=list(map(_count_duplicate_lines, texts.to_pylist())),
        n_repeat_words=_count_repeated_words(words),
        script=pa.array(list(_LEAD_BYTES)).take(np.argmax(letter_counts, axis=0)),
        fertility=to_list_array(
            offsets, pa.concat_arrays(fertility).take(text_major_order)
        ),
    )


def _compute_fertility(
    name: str, encoder: Encoder, texts: Texts, n_chars: np.ndarray
) -> pa.Array:
    token_ids, offsets = encoder.encode(texts)
    n_tokens = np.diff(offsets)
    rows, tokens, counts = tally(offsets_to_parent_indices(offsets), token_ids)
    n_collisions = np.bincount(rows, counts * (counts - 1), len(n_tokens))
    n_byte_tokens = np.bincount(rows, counts * encoder.is_byte[tokens], len(n_tokens))
    return to_struct_array(
        vocabulary=[name] * len(n_tokens),
        n_tokens=n_tokens,
        chars_per_token=n_chars / np.maximum(n_tokens, 1),
        byte_share=n_byte_tokens / np.maximum(n_tokens, 1),
        entropy=np.log2((n_tokens * (n_tokens - 1) + 1) / (n_collisions + 1)),
    )


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITESPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, offsets = hash_shingles(words.hashes(), words.offsets, REPEAT_WINDOW)
    hashes += offsets_to_parent_indices(offsets).view(np.uint64)
    sorted_hashes = np.sort(hashes)
    is_repeated = pc.is_in(
        hashes, pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    )
    shingle_starts = concat_ranges(words.offsets[:-1], np.diff(offsets))[
        np.asarray(is_repeated)
    ]
    is_covered = np.zeros(len(words.starts), bool)
    for i in range(REPEAT_WINDOW):
        is_covered[shingle_starts + i] = True
    return np.diff(lengths_to_offsets(is_covered)[words.offsets])
