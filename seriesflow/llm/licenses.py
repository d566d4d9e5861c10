"""License notice detection using a paragraph classifier scored with native Spark SQL functions.

A multinomial logistic regression over unigrams and bigrams classifies each paragraph as a license
family or unknown. A predicted family is then confirmed by matching against its templates. The model
is embedded in the query plan as small literals, so a scan needs no shuffle and stays in the JVM.
"""

import json
import random
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_sort,
    array_union,
    col,
    crc32,
    exp,
    from_json,
    get,
    greatest,
    length,
    lit,
    lower,
    pmod,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from seriesflow.llm.columns import bounded_sample, let, sanitize_text
from seriesflow.llm.license_notices import HARD_NEGATIVES, NEUTRAL_PHRASES, TEMPLATES
from seriesflow.llm.logistic import SparseRows, fit_logistic, log_softmax

UNKNOWN = "unknown"

# Limits on background training data: documents sampled (one paragraph each) and paragraph length.
MAX_BACKGROUND = 1000
MAX_BACKGROUND_CHARS = 2000

# A paragraph ends at a blank line, or at a line that ends a sentence. Wrapped lines stay together.
_PARAGRAPH_BREAK = r"\n(?:[ \t\r]*\n|(?<=[.!?]\r?\n))"

# This phrase often precedes a license notice, in which case the license takes precedence.
_RIGHTS_RESERVED = "All rights reserved."

_VARIANTS = 16
_HOLDOUT_FRACTION = 0.25
_L2_PENALTY = 0.1

# Bigram IDs are encoded as first_word_id * _BIGRAM_BASE + second_word_id.
_BIGRAM_BASE = 1 << 15

# Spark map lookups are linear scans, so lookup tables are bucketed into this many small maps.
_NUM_BUCKETS = 1021


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated per-class weights keyed by unigram and bigram ID. Class 0 is the unknown class."""

    classes: list[str]
    words: dict[str, int]
    weights: dict[int, list[float]]
    intercepts: list[float]
    template_pairs: list[list[list[int]]]
    held_out_accuracy: float

    def scan(
        self, docs: DataFrame, min_similarity: float = 0.6, text_col: str = "text"
    ) -> DataFrame:
        """Add per-paragraph ``findings`` and the confirmed ``licenses`` to ``docs``.

        A paragraph produces a finding if any family is more likely than the unknown class. Each
        finding contains the zero-based ``paragraph`` index, the predicted ``family`` (ties broken
        by name), its ``probability``, the ``unknown_probability``, the ``similarity`` (the highest
        bigram containment of any of the family's templates in the paragraph), and ``confirmed``
        (whether the similarity reaches ``min_similarity``). Null or empty texts have no findings.
        """
        predictions = transform(
            _split_paragraphs(sanitize_text(text_col)),
            lambda text, index: let(
                self._grams(text),
                lambda ngrams: self._finding(index, ngrams, min_similarity),
            ),
        )
        confirmed = F.filter("findings", lambda finding: finding.confirmed)
        licenses = array_sort(array_distinct(confirmed.family))
        findings = F.filter(predictions, lambda finding: finding.isNotNull())
        return docs.withColumn("findings", findings).withColumn("licenses", licenses)

    def _grams(self, paragraph: Column) -> Column:
        """Return the distinct unigram and bigram IDs of the paragraph's in-vocabulary words."""
        lookup = _build_bucketed_lookup(
            self.words, lambda word: zlib.crc32(word.encode()), "string", "int"
        )
        word_ids = transform(
            _words(paragraph), lambda word: lookup[crc32(word) % _NUM_BUCKETS][word]
        )

        def add_bigrams(unigrams: Column) -> Column:
            bigrams = transform(
                unigrams, lambda x, i: x * _BIGRAM_BASE + get(unigrams, i + 1)
            )
            return array_union(array_compact(unigrams), array_compact(bigrams))

        return let(word_ids, add_bigrams)

    def _finding(
        self, paragraph_index: Column, ngrams: Column, min_similarity: float
    ) -> Column:
        lookup = _build_bucketed_lookup(self.weights, int, "int", "array<double>")
        weights = array_compact(
            transform(ngrams, lambda ngram: lookup[ngram % _NUM_BUCKETS][ngram])
        )
        logits = aggregate(
            weights,
            _json_literal(self.intercepts, "array<double>"),
            lambda acc, x: zip_with(acc, x, lambda left, right: left + right),
        )

        def compute_containment(bigrams: Column) -> Column:
            return size(array_intersect(bigrams, ngrams)) / size(bigrams)

        def build_finding(scores: Column) -> Column:
            max_score = array_max(scores)
            best_class = array_position(scores, max_score) - 1
            sum_exp = aggregate(
                scores, lit(0.0), lambda acc, x: acc + exp(x - max_score)
            )
            templates = _json_literal(self.template_pairs, "array<array<array<int>>>")[
                best_class
            ]
            similarity = array_max(transform(templates, compute_containment))
            finding = struct(
                paragraph_index.alias("paragraph"),
                lit(self.classes)[best_class].alias("family"),
                (1 / sum_exp).alias("probability"),
                (exp(scores[0] - max_score) / sum_exp).alias("unknown_probability"),
                similarity.alias("similarity"),
                (similarity >= min_similarity).alias("confirmed"),
            )
            return when(best_class > 0, finding)

        return let(logits, build_finding)


def train_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_background: int = MAX_BACKGROUND,
    seed: int = 0,
    text_col: str = "text",
) -> LicenseModel:
    """Train a license classifier on ``templates``, using any prose in ``docs`` as negatives.

    Positive examples are templates augmented with word dropout and surrounding text. The unknown
    class uses hard negatives and sampled paragraphs that resemble no template. A quarter of the
    examples are held out to calibrate the temperature and the unknown class's offset. All variants
    of a hard negative are assigned to the same split.
    """
    families = sorted(templates)
    phrases = [
        *chain.from_iterable(templates.values()),
        *HARD_NEGATIVES,
        *NEUTRAL_PHRASES,
        _RIGHTS_RESERVED,
    ]
    tokenized = docs.sparkSession.range(1).select(
        transform(lit(phrases), lambda text: _words(text))
    )
    words_by_text = {
        text: list(filter(None, words))
        for text, words in zip(phrases, tokenized.first()[0])
    }
    vocab = {
        word: i
        for i, word in enumerate(sorted(set(chain(*words_by_text.values()))), start=1)
    }
    if len(vocab) >= _BIGRAM_BASE or min(map(len, words_by_text.values())) < 2:
        raise ValueError(
            f"Templates need two words each, and under {_BIGRAM_BASE} distinct in all."
        )
    encoded = {
        text: [vocab[word] for word in words] for text, words in words_by_text.items()
    }
    bigrams = [
        [sorted(_encode_bigrams(encoded[text])) for text in templates[name]]
        for name in families
    ]
    ngrams = sorted(set(chain(vocab.values(), *map(_encode_bigrams, encoded.values()))))

    sampled = (
        list(map(vocab.get, words))
        for words in _sample_background_paragraphs(docs, max_background, text_col)
    )
    background = [
        ids
        for ids in sampled
        if not _resembles_template(_encode_bigrams(ids), chain(*bigrams))
    ]
    sources = [(0, text) for text in HARD_NEGATIVES]
    sources += [
        (i, text)
        for i, name in enumerate(families, start=1)
        for text in templates[name]
    ]
    examples, labels, held_out = zip(
        *_generate_examples(sources, encoded, background, random.Random(seed))
    )
    features = _build_feature_matrix(examples, ngrams)
    labels = np.array(labels)
    held_out = np.array(held_out)

    weights, intercepts = fit_logistic(
        features, labels, len(families) + 1, ~held_out, _L2_PENALTY
    )
    scores = (features.times(weights) + intercepts)[held_out]
    inverse_temperature, offsets = _fit_calibration(scores, labels[held_out])
    is_correct = (scores * inverse_temperature + offsets).argmax(axis=1) == labels[
        held_out
    ]
    return LicenseModel(
        classes=[UNKNOWN, *families],
        words=vocab,
        weights=dict(zip(ngrams, (weights * inverse_temperature).round(3).tolist())),
        intercepts=(intercepts * inverse_temperature + offsets).round(3).tolist(),
        template_pairs=[[], *bigrams],
        held_out_accuracy=float(is_correct.mean()),
    )


def _split_paragraphs(text: Column) -> Column:
    return split(text, _PARAGRAPH_BREAK)


def _words(text: Column) -> Column:
    return split(lower(text), r"[^\p{L}\p{N}]+")


def _json_literal(value: list, schema: str) -> Column:
    return from_json(lit(json.dumps(value, separators=(",", ":"))), schema)


def _build_bucketed_lookup(
    mapping: Mapping, hash_fn: Callable, key_type: str, value_type: str
) -> Column:
    buckets = [{} for _ in range(_NUM_BUCKETS)]
    for key, value in mapping.items():
        buckets[hash_fn(key) % _NUM_BUCKETS][key] = value
    string_keyed = _json_literal(buckets, f"array<map<string, {value_type}>>")
    return string_keyed.cast(f"array<map<{key_type}, {value_type}>>")


def _sample_background_paragraphs(
    docs: DataFrame, max_docs: int, text_col: str
) -> list[list[str]]:
    """Sample documents and return one tokenized paragraph from each."""
    sample = bounded_sample(
        docs.select(sanitize_text(text_col).alias("text")), "text", max_docs
    )
    candidates = F.filter(
        _split_paragraphs(col("text")), lambda x: length(x) <= MAX_BACKGROUND_CHARS
    )
    paragraph = get(
        candidates, pmod(F.hash("text"), greatest(size(candidates), lit(1)))
    )
    return sorted(
        row[0] for row in sample.select(_words(paragraph)).collect() if row[0]
    )


def _encode_bigrams(numbers: Sequence[int | None]) -> set[int]:
    return {
        first * _BIGRAM_BASE + second
        for first, second in pairwise(numbers)
        if first and second
    }


def _resembles_template(bigrams: set[int], templates: Iterable[list[int]]) -> bool:
    return bool(bigrams) and any(
        2 * len(bigrams.intersection(ids)) >= len(ids) for ids in templates
    )


def _generate_examples(
    sources: list[tuple[int, str]],
    encoded: dict[str, list],
    background: list[list],
    rng: random.Random,
) -> Iterator[tuple[list, int, bool]]:
    """Yield examples as ``(word_ids, label, is_held_out)`` tuples."""
    for paragraph in [[], *background]:
        yield paragraph, 0, rng.random() < _HOLDOUT_FRACTION
    for text in NEUTRAL_PHRASES:
        yield encoded[text], 0, False
    for label, text in sources:
        is_held_out_negative = not label and rng.random() < _HOLDOUT_FRACTION
        for _ in range(_VARIANTS):
            word_ids = list(encoded[text])
            if len(word_ids) > 6 and rng.random() < 0.5:
                word_ids[rng.randrange(len(word_ids))] = None
            elif len(word_ids) > 4 and rng.random() < 0.5:
                word_ids[0] = None
            prefix, suffix = (
                encoded[rng.choice(NEUTRAL_PHRASES)] * (rng.random() < 0.4)
                for _ in "12"
            )
            rights_notice = encoded[_RIGHTS_RESERVED] * bool(
                label and rng.random() < 0.2
            )
            context = (
                rng.choice(background) if background and rng.random() < 0.4 else []
            )
            is_held_out = (
                rng.random() < _HOLDOUT_FRACTION if label else is_held_out_negative
            )
            yield [
                *context,
                *rights_notice,
                *prefix,
                *word_ids,
                *suffix,
            ], label, is_held_out


def _build_feature_matrix(examples: Sequence[list], ngrams: list[int]) -> SparseRows:
    column_by_ngram = {ngram: column for column, ngram in enumerate(ngrams)}
    entries = [
        (row, column_by_ngram[ngram])
        for row, word_ids in enumerate(examples)
        for ngram in sorted(
            column_by_ngram.keys() & {*word_ids, *_encode_bigrams(word_ids)}
        )
    ]
    return SparseRows(
        *np.array(entries).T.copy(), np.ones(len(entries)), (len(examples), len(ngrams))
    )


def _fit_calibration(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Grid-search for the inverse temperature and unknown-class offset that minimize log loss."""
    unknown_one_hot = np.eye(scores.shape[1])[0]
    rows = np.arange(len(labels))
    grid = product(
        np.geomspace(0.25, 4, 17), np.outer(np.linspace(-4, 4, 17), unknown_one_hot)
    )
    return max(
        grid,
        key=lambda params: log_softmax(scores * params[0] + params[1])[
            rows, labels
        ].sum(),
    )
