"""Multi-label toxicity classification with a chain of linear classifiers (Read et al., 2011).

Each category's model takes a text's word features and the probabilities of the preceding
categories. During training these are out-of-fold predictions, so that later models learn how
reliable the earlier ones are on unseen texts.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    least,
    lit,
    ln,
    pmod,
    posexplode,
    row_number,
)

from seriesflow.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    to_struct_array,
    tally,
    text_udf,
)
from seriesflow.llm.columns import (
    bounded_sample,
    digest,
    sanitize_text,
    with_struct_fields,
)
from seriesflow.llm.logistic import SparseRows, fit_logistic
from seriesflow.llm.words import ALPHANUMERIC, Words, mix64, hash_text_shingles
from seriesflow.workspace import materialize

# Limits on the number of labelled training texts and of strong features per model.
MAX_EXAMPLES = 20_000
MAX_FEATURES = 1000

# Common English insults, used only to subcategorize texts that are already labelled toxic.
INSULTS = tuple(
    "bastard clown creep cretin disgusting dumb fool freak idiot imbecile jerk loser moron "
    "pathetic scum stupid trash ugly worthless".split()
)

# Byte lengths of the word prefixes used as features alongside whole words, to match inflections.
_STEM_BYTES = (4, 6, 8, 10, 12)

# Examples are near-duplicates if any of the MinHash values of their shingles match.
_NUM_MINHASHES = 3
_SHINGLE_WORDS = 5

# Minimum ratio of a feature's frequency inside the category to its frequency outside.
# Weaker features mostly identify the language rather than the category.
_MIN_RATIO = 4.0

_L2_PENALTY = 1.0

# Scales a preceding category's probability to have as much influence as a strong word feature.
_CHAIN_FEATURE_SCALE = 5.0


@dataclass(frozen=True)
class CategoryClassifier:
    """One category's model, with weights for the sorted ``features``, then preceding categories."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def predict(
        self, rows: np.ndarray, features: np.ndarray, chain_probs: np.ndarray
    ) -> np.ndarray:
        """Return a probability for each row of ``chain_probs``, given (row, feature) pairs."""
        score = _build_feature_matrix(self.features, rows, features, chain_probs).times(
            self.weights[:, None]
        )[:, 0]
        return np.exp(-np.logaddexp(0, -score - self.intercept))


@dataclass(frozen=True)
class ClassifierChain:
    """The trained classifiers (``links``) and their out-of-fold ``accuracy``, by category."""

    links: dict[str, CategoryClassifier]
    accuracy: dict[str, float | None]

    def score(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Add document-level ``p_<category>`` and ``is_<category>`` columns without a shuffle.

        Null and empty texts are scored like any other text with none of the selected features.
        """
        vocabulary = np.unique(
            np.concatenate([classifier.features for classifier in self.links.values()])
        )

        def predict(texts: pa.Array) -> pa.Array:
            occurrences, chain_probs = _extract_features(texts, vocabulary), np.zeros(
                (len(texts), 0)
            )
            for classifier in self.links.values():
                chain_probs = np.column_stack(
                    [chain_probs, classifier.predict(*occurrences, chain_probs)]
                )
            return to_struct_array(
                **{f"p_{name}": probs for name, probs in zip(self.links, chain_probs.T)}
            )

        schema = ", ".join(f"`p_{name}` double" for name in self.links)
        scored = with_struct_fields(
            docs, text_udf(lambda: predict, schema)(sanitize_text(text_col))
        )
        flags = {f"is_{name}": col(f"p_{name}") > threshold for name in self.links}
        return scored.withColumns(flags)


def sample_labeled_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Join up to ``max_examples`` label rows to their texts without shuffling the corpus."""
    sampled_labels = materialize(
        bounded_sample(labels.drop(text_col), id_col, max_examples)
    )
    return docs.select(id_col, text_col).join(broadcast(sampled_labels), id_col)


def split_toxic_label(
    examples: DataFrame, insults: Sequence[str] = INSULTS, text_col: str = "text"
) -> DataFrame:
    """Split the ``toxic`` label into ``insult`` (contains one of ``insults``) and ``implicit``."""
    is_toxic = col("toxic").cast("boolean")
    has_insult = sanitize_text(text_col).rlike(rf"(?i)\b(?:{'|'.join(insults)})s?\b")
    return examples.withColumns(
        {"insult": is_toxic & has_insult, "implicit": is_toxic & ~has_insult}
    )


def train_chain(
    examples: DataFrame,
    categories: Sequence[str],
    folds: int = 4,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    text_col: str = "text",
) -> ClassifierChain:
    """Train a classifier for each of ``categories``, in order, from 0/1 or boolean label columns.

    Exact duplicates are merged into one example, which is positive if any duplicate is.
    Near-duplicates with identical labels are also deduplicated, since all their words would
    otherwise look predictive. A null label excludes the example for that category, and a category
    without examples is never predicted. Features are counted and ranked in Spark; only the
    selected ones are collected to the driver for fitting.
    """
    sample = _sample_deduplicated_examples(examples, categories, max_examples, text_col)
    sample = sample.withColumn("fold", pmod(F.hash("text"), folds))
    log_ratios = _select_features(
        _with_features(sample), len(categories), folds, max_features
    )
    vocabulary = np.array(
        sorted(
            {feature for case_ratios in log_ratios.values() for feature in case_ratios}
        ),
        np.int64,
    )
    table = _with_features(sample, vocabulary).drop("text").toArrow().sort_by("digest")

    features = table["features"].combine_chunks()
    occurrences = (
        pc.list_parent_indices(features).to_numpy(),
        features.flatten().to_numpy(),
    )
    label_matrix = (
        pc.list_flatten(table["labels"])
        .fill_null(-1)
        .to_numpy()
        .reshape(-1, len(categories))
    )
    fold_ids = table["fold"].to_numpy()
    chain = ClassifierChain({}, {})
    chain_probs = np.zeros((len(table), 0))
    for index, (name, labels) in enumerate(zip(categories, label_matrix.T)):
        is_labelled = labels >= 0
        oof_probs = np.zeros(len(table))
        for fold in range(folds):
            classifier = _fit_classifier(
                log_ratios[index, fold],
                occurrences,
                chain_probs,
                labels,
                is_labelled & (fold_ids != fold),
            )
            oof_probs[fold_ids == fold] = classifier.predict(*occurrences, chain_probs)[
                fold_ids == fold
            ]
        chain.links[name] = _fit_classifier(
            log_ratios[index, folds], occurrences, chain_probs, labels, is_labelled
        )
        is_correct = ((oof_probs > 0.5) == labels)[is_labelled]
        chain.accuracy[name] = float(is_correct.mean()) if len(is_correct) else None
        chain_probs = np.column_stack([chain_probs, oof_probs])
    return chain


def _sample_deduplicated_examples(
    examples: DataFrame, categories: Sequence[str], max_examples: int, text_col: str
) -> DataFrame:
    labels = array(
        *(F.max(col(name).cast("boolean").cast("int")) for name in categories)
    )
    by_text = examples.groupBy(sanitize_text(text_col).alias("text")).agg(
        labels.alias("labels")
    )
    distinct = materialize(by_text.withColumn("digest", digest(col("text"))))
    sampled_digests = bounded_sample(distinct.select("digest"), "digest", max_examples)
    sample = distinct.join(broadcast(sampled_digests), "digest")

    minhashes = text_udf(lambda: _compute_minhashes, "array<bigint>")(
        col("text")
    ).alias("minima")
    bucket_window = Window.partitionBy("minimum", "labels")
    near_duplicates = (
        sample.select("digest", "labels", minhashes)
        .withColumn("minimum", explode("minima"))
        .withColumn("first", F.min("digest").over(bucket_window))
        .filter("digest != first")
    )
    return sample.join(
        broadcast(materialize(near_duplicates.select("digest"))), "digest", "anti"
    )


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    hashes, offsets = hash_text_shingles(texts, _SHINGLE_WORDS)
    minhashes = [
        np.minimum.reduceat(mix64(hashes + seed), offsets[:-1])
        for seed in range(_NUM_MINHASHES)
    ]
    return pa.array(np.stack(minhashes, axis=1).view(np.int64).tolist())


def _select_features(
    sample: DataFrame, num_categories: int, folds: int, max_features: int
) -> dict[tuple[int, int], dict[int, float]]:
    """Return the log ratios of predictive features, keyed by category index and held-out fold.

    Fold number ``folds`` holds nothing out. A feature is strong if its log-likelihood ratio
    exceeds the log of the feature count, which rarely happens by chance. A positive text with no
    strong feature, e.g. in a language with few labels, contributes all its features that pass the
    ratio test, however rare. Their log ratios are shrunk when evidence is weak, so that they are
    regularized more and the fit prefers words shared by several texts to words unique to one.
    """
    cases = [
        (index, fold) for index in range(num_categories) for fold in range(folds + 1)
    ]
    labels = [f"IF(fold != {fold}, labels[{index}], NULL)" for index, fold in cases]
    count_exprs = (
        f"struct(count({label}) AS texts, count_if({label} = 1) AS hits)"
        for label in labels
    )
    counts = expr(f"array({', '.join(count_exprs)}) AS cases")
    base_rates = lit(
        [(hits + 0.5) / (texts + 1) for texts, hits in sample.agg(counts).first().cases]
    )
    occurrences = sample.select("fold", "labels", explode("features").alias("feature"))
    feature_counts = materialize(occurrences.groupBy("feature").agg(counts))
    log_likelihood_ratio = (
        "hits * ln(hits / (texts * rate)) "
        "+ IF(texts > hits, (texts - hits) * ln((texts - hits) / (texts * (1 - rate))), 0)"
    )
    rank_window = Window.partitionBy("case").orderBy(desc("evidence"), "feature")
    significance_threshold = float(np.log(feature_counts.count() + 1))
    candidates = materialize(
        feature_counts.select("feature", posexplode("cases").alias("case", "own"))
        .select("feature", "case", "own.*", base_rates[col("case")].alias("rate"))
        .withColumn(
            "evidence", expr(f"IF(hits > texts * rate, {log_likelihood_ratio}, 0)")
        )
        .withColumn(
            "ratio", expr("(hits / rate + 1) / ((texts - hits) / (1 - rate) + 1)")
        )
        .filter(col("ratio") >= _MIN_RATIO)
        .select("case", "feature", "evidence", "ratio")
    )
    strong_features = (
        candidates.filter(col("evidence") > significance_threshold)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= max_features)
        .drop("rank")
    )
    strong_by_case = strong_features.groupBy("case").agg(
        collect_list("feature").alias("strong")
    )
    fallback_features = (
        sample.filter(array_contains("labels", 1))
        .select(
            "features", posexplode(array(*map(expr, labels))).alias("case", "label")
        )
        .filter("label = 1")
        .join(broadcast(strong_by_case), "case", "left")
        .filter("strong IS NULL OR NOT arrays_overlap(features, strong)")
        .select("case", explode("features").alias("feature"))
    )
    rare_features = candidates.join(fallback_features, ["case", "feature"], "semi")
    shrinkage_factor = least(col("evidence") / significance_threshold, lit(1.0)) ** 2
    selected = strong_features.unionByName(rare_features).select(
        "case", "feature", shrinkage_factor * ln("ratio")
    )
    log_ratios = defaultdict(dict)
    for case, feature, log_ratio in zip(
        *selected.toArrow().sort_by("feature").to_pydict().values()
    ):
        log_ratios[cases[case]][feature] = log_ratio
    return log_ratios


def _fit_classifier(
    log_ratios: dict[int, float],
    occurrences: tuple[np.ndarray, np.ndarray],
    chain_probs: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
) -> CategoryClassifier:
    """Fit a logistic regression on features scaled by their log ratios.

    The scaling reduces the penalty on predictive words (Wang and Manning, 2012).
    """
    features = np.array(list(log_ratios), np.int64)
    scales = np.array(
        [*log_ratios.values(), *[_CHAIN_FEATURE_SCALE] * chain_probs.shape[1]]
    )
    inputs = _build_feature_matrix(features, *occurrences, chain_probs)
    scaled = inputs._replace(values=inputs.values * scales[inputs.columns])
    weights, intercepts = fit_logistic(scaled, labels, 2, train_mask, _L2_PENALTY)
    return CategoryClassifier(
        features, np.diff(weights)[:, 0] * scales, float(np.diff(intercepts)[0])
    )


def _build_feature_matrix(
    vocabulary: np.ndarray,
    rows: np.ndarray,
    features: np.ndarray,
    chain_probs: np.ndarray,
) -> SparseRows:
    """Build a sparse matrix with columns for the sorted ``vocabulary``, then ``chain_probs``."""
    in_vocabulary = np.isin(features, vocabulary)
    chain_rows, chain_columns = np.indices(chain_probs.shape)
    return SparseRows(
        np.append(rows[in_vocabulary], chain_rows),
        np.append(
            vocabulary.searchsorted(features[in_vocabulary]),
            chain_columns + len(vocabulary),
        ),
        np.append(np.ones(in_vocabulary.sum()), chain_probs),
        (len(chain_probs), len(vocabulary) + chain_probs.shape[1]),
    )


def _with_features(
    sample: DataFrame, vocabulary: np.ndarray | None = None
) -> DataFrame:
    def extract(texts: pa.Array) -> pa.Array:
        rows, features = _extract_features(texts, vocabulary)
        return to_list_array(
            lengths_to_offsets(np.bincount(rows, minlength=len(texts))), features
        )

    return sample.withColumn(
        "features", text_udf(lambda: extract, "array<int>")(col("text"))
    )


def _extract_features(
    texts: pa.Array, vocabulary: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices and hashed features.

    Each word or stem maps to an even hash, plus the next odd value if it repeats in the text.
    """
    words = Words.of(texts, ALPHANUMERIC)
    parts = [words, *map(words.stems, _STEM_BYTES)]
    rows = np.concatenate([offsets_to_parent_indices(part.offsets) for part in parts])
    features = (np.concatenate([part.hashes() for part in parts]) >> 34 << 1).view(
        np.int64
    )
    if vocabulary is not None:
        in_vocabulary = np.asarray(pc.is_in(features, pa.array(vocabulary & ~1)))
        rows = rows[in_vocabulary]
        features = features[in_vocabulary]
    rows, features, counts = tally(rows, features)
    capped_counts = np.minimum(counts, 2)
    return np.repeat(rows, capped_counts), concat_ranges(features, capped_counts)
