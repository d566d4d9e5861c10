"""Count tokens once per distinct text and tokenizer, using a persistent cache keyed by digest."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    trim,
    xxhash64,
)

from seriesflow.llm.batches import text_udf
from seriesflow.llm.columns import digest, sanitize_text
from seriesflow.llm.vocabulary import Texts, Vocabulary
from seriesflow.operators.skew import Lookup
from seriesflow.sources.versioned import VersionedTable
from seriesflow.workspace import materialize


def token_cache(spark: SparkSession, path: str) -> VersionedTable:
    """Open the token count cache at ``path``, which multiple tokenizers can share."""
    return VersionedTable(
        spark, path, "tokenizer string, digest binary, n_tokens bigint"
    )


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache: VersionedTable,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_bytes`` (UTF-8), ``n_tokens`` and a ``was_cached`` flag.

    The cache is keyed by the digests of the normalised text and the tokenizer version. Only cache
    misses are tokenized, after deduplication, and their counts are appended to the cache in one
    atomic write. Normalisation never changes a count: it replaces null with an empty string and
    collapses whitespace if the tokenizer ignores it. Ids may be null or duplicated.
    """
    content = _normalize_text(sanitize_text(text_col), vocabulary)
    texts_df = docs.select(
        col(id_col).alias("id"),
        octet_length(sanitize_text(text_col)).cast("bigint").alias("n_bytes"),
        content.alias("content"),
    ).withColumn("digest", digest(col("content")))
    metadata_df = materialize(texts_df.drop("content"))

    cached_df = (
        cache.read().filter(col("tokenizer") == vocabulary.version).drop("tokenizer")
    )
    distinct_df = metadata_df.groupBy("digest").agg(
        count("*").alias("copies"), F.min(xxhash64("id")).alias("chosen")
    )
    is_miss = isnull("n_tokens")
    metrics = Observation()
    is_hit_or_duplicate = ~is_miss | (col("copies") > 1)
    distinct_df = materialize(
        distinct_df.join(cached_df, "digest", "left").observe(
            metrics,
            count_if(is_miss).alias("misses"),
            count_if(is_hit_or_duplicate).alias("skips"),
        )
    )
    counts_df = distinct_df.filter(~is_miss).select(
        "digest", "n_tokens", lit(True).alias("was_cached")
    )
    if metrics.get["misses"]:
        # Join on the smaller digest set so texts are rarely shuffled, with a cold or warm cache.
        is_cold = metrics.get["skips"] < metrics.get["misses"]
        lookup = Lookup(
            distinct_df.filter(is_hit_or_duplicate if is_cold else is_miss), ["digest"]
        )
        should_tokenize = isnull("copies") | (
            is_miss & (col("chosen") == xxhash64("id"))
        )
        misses_df = lookup.join(texts_df, "left" if is_cold else "inner").filter(
            should_tokenize
        )
        new_counts_df = cache.rows_of(
            cache.add(_count_uncached_tokens(misses_df, vocabulary))
        )
        counts_df = counts_df.union(
            new_counts_df.select("digest", "n_tokens", lit(False))
        )

    result_df = Lookup(counts_df, ["digest"]).join(metadata_df)
    return result_df.select(
        col("id").alias(id_col), "n_bytes", "n_tokens", "was_cached"
    )


def _normalize_text(text: Column, vocabulary: Vocabulary) -> Column:
    if not vocabulary.encoder().ignores_spacing:
        return text
    return trim(regexp_replace(text, r"[\t-\r ](?:[\t-\r ]+|(?<! ))", " "))


def _count_uncached_tokens(misses_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def make_token_counter():
        encoder = vocabulary.encoder()
        return lambda texts: pa.array(np.diff(encoder.encode(Texts(texts))[1]))

    n_tokens = text_udf(make_token_counter, "bigint")(col("content")).alias("n_tokens")
    # Rows with the same id and text all get tokenized, so deduplicate to cache one count per digest.
    counts_df = misses_df.select("digest", n_tokens).distinct()
    return counts_df.select(lit(vocabulary.version).alias("tokenizer"), "*")
