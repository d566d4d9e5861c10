"""Queries that run the text operators with production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text),
``labels`` (doc_id, toxic) and ``conversations`` (conv_id, turn, role, text). Tokenizer files are
loaded from ``TOKENIZER_DIR``. Stateful queries take an ``output`` directory, which defaults to a
new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from seriesflow.llm import sharding, toxicity
from seriesflow.llm.chat import rotate_perspectives
from seriesflow.llm.columns import sanitize_text
from seriesflow.llm.decontamination import find_contamination
from seriesflow.llm.jaccard_join import jaccard_join
from seriesflow.llm.licenses import train_license_model
from seriesflow.llm.line_dedup import drop_frequent_lines
from seriesflow.llm.quality import SCRIPT_BANDS, judge_quality, measure_quality
from seriesflow.llm.segmentation import sample_segmentations
from seriesflow.llm.sorted_runs import SortedRuns
from seriesflow.llm.token_counts import count_tokens, token_cache
from seriesflow.llm.vocabulary import Vocabulary
from seriesflow.sources.tables import load_input, table_path
from seriesflow.workspace import materialize, resolve_output_folder

CHAT_VOCABULARY = "byte_bpe_50k.json"
COUNT_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
FERTILITY_VOCABULARIES = (PIECE_VOCABULARY, "byte_bpe_multi_50k.tiktoken")

# The default Latin band accepts symbol-heavy text. This entropy threshold minimizes errors on
# quality-labeled texts for these two vocabularies; recalibrate it if they change.
FERTILITY_BANDS = SCRIPT_BANDS | {
    "latin": SCRIPT_BANDS["latin"]._replace(min_entropy=5.5)
}

LINE_BATCHES = range(4)
SHARDS = 8
TOKEN_LIMIT = 2048


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``, inferring the schema from its files."""
    return load_input(spark.read.format("parquet"), table_path(data_dir, name))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join(read_corpus_table(spark, data_dir))


def frequent_line_removal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop lines found in ten or more documents and return line counts and cleaned-text hashes."""
    runs = SortedRuns(spark, resolve_output_folder(spark, output, "line-runs"))
    cleaned = drop_frequent_lines(
        read_corpus_table(spark, data_dir), runs, batch_ids=LINE_BATCHES
    )
    kept_sha256 = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", kept_sha256)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one masked training example per participant in each conversation."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return rotate_perspectives(turns, Vocabulary(spark, CHAT_VOCABULARY))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families detected in each document and the per-paragraph findings."""
    docs = read_corpus_table(spark, data_dir)
    return train_license_model(docs).scan(docs).select("doc_id", "licenses", "findings")


def balanced_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each document a position (``slot``) in one of eight shards balanced by byte size."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    checksummed = docs.withColumn("text_crc32", crc32(sanitize_text("text")))
    records = materialize(sharding.measure_records(checksummed).drop("text"))
    slot_map_store = sharding.SlotMapStore(
        spark, resolve_output_folder(spark, output, "slot-maps")
    )
    assigned = slot_map_store.rebalance(records, SHARDS).assign(records)
    metadata_cols = ["doc_id", "size", "text_crc32"]
    return sharding.number_within_shards(
        assigned, [*metadata_cols, "virtual_slot"]
    ).selectExpr(
        *metadata_cols,
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS int) AS grown_shard",
        "virtual_slot",
    )


def cached_token_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    cache = token_cache(spark, resolve_output_folder(spark, output, "token-cache"))
    docs = read_corpus_table(spark, data_dir)
    counts = count_tokens(docs, Vocabulary(spark, COUNT_VOCABULARY), cache)
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "was_cached")


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and bands."""
    vocabularies = [Vocabulary(spark, name) for name in FERTILITY_VOCABULARIES]
    measured = measure_quality(read_corpus_table(spark, data_dir), vocabularies)
    evaluated = judge_quality(measured, script_bands=FERTILITY_BANDS)
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return evaluated.select(
        "doc_id", *base_cols, "kept", "script", "out_of_band", "fertility"
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two distinct SentencePiece segmentations per document, with their inclusion scores."""
    docs = read_corpus_table(spark, data_dir)
    return sample_segmentations(docs, Vocabulary(spark, PIECE_VOCABULARY))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS bigint) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity with a classifier chain that first predicts explicit and implicit abuse."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    examples = toxicity.split_toxic_label(
        toxicity.sample_labeled_examples(docs, labels)
    )
    chain = toxicity.train_chain(examples, ["insult", "implicit", "toxic"])
    is_toxic = col("is_toxic").alias("toxic")
    return chain.score(docs).select(
        "doc_id", is_toxic, "p_toxic", "p_insult", "p_implicit"
    )
