"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of positional shingles. A passage that contains enough of
them must contain one of the window's prefix shingles, those with the lowest corpus frequency
(Chaudhuri, Ganti and Kaushik, 2006). Only prefix shingles are joined, and candidates go through
length and position filters before their words are compared.

Words are runs of ASCII alphanumerics and non-ASCII characters, with A-Z lower-cased.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from seriesflow.llm.batches import (
    SLICE_BYTES,
    slice_by_size,
    to_list_array,
    to_struct_array,
    text_udf,
    utf8_bytes,
)
from seriesflow.llm.bloom import BloomFilter
from seriesflow.llm.columns import (
    ascii_lower,
    digest,
    document_key,
    let,
    sanitize_text,
    unused_column_name,
)
from seriesflow.llm.words import ALPHANUMERIC, Words, hash_shingles
from seriesflow.operators.skew import Lookup
from seriesflow.workspace import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 4

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPANS_SCHEMA = "array<struct<start int, end int>>"

# A shingle hash, its word position, and the surrounding text, starting ``lead`` words before it.
_PROBE_TYPE = pa.struct(
    {
        "shingle": pa.int64(),
        "position": pa.int32(),
        "lead": pa.int32(),
        "context": pa.binary(),
    }
)
_PROBES_SCHEMA = (
    f"n_words bigint, probes array<{from_arrow_type(_PROBE_TYPE).simpleString()}>"
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    containment: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find the spans of each document that match a window of a benchmark item.

    ``items`` must have ``item_id`` and ``text`` columns. A window is ``window`` consecutive words
    of an item; a shorter, non-empty item is a single window. A window matches a passage of equal
    length if at least the fraction ``containment`` of its shingles appear at the same positions.
    The default requires a word-for-word match.

    Returns each input row's id, ``n_words``, the matched word ``spans``, their total length
    ``n_hit``, the distinct ``item_ids`` as sorted strings, and a ``contaminated`` flag. A null text
    has zero words. Items with a null id still match but are omitted from ``item_ids``, and
    duplicate items count once. Either input may be empty or arbitrarily large.
    """
    scanned, hits = _match_benchmark_items(
        docs, items, window, containment, id_col, text_col
    )
    n_hit = aggregate(
        "spans", expr("0L"), lambda acc, span: acc + span.end - span.start
    )
    return (
        Lookup(hits, ["doc"])
        .join(scanned.drop("probes"), "left")
        .select(
            col("id").alias(id_col),
            "n_words",
            coalesce("spans", array()).alias("spans"),
            coalesce(n_hit, lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            isnotnull("spans").alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    containment: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all columns."""
    _, hits = _match_benchmark_items(docs, items, window, containment, id_col, text_col)
    key_col = unused_column_name(docs, "_doc")
    contaminated = Lookup(hits.select(col("doc").alias(key_col)), [key_col])
    keyed_docs = docs.withColumn(key_col, document_key(id_col, text_col))
    return contaminated.join(keyed_docs, "left_anti").drop(key_col)


def _match_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    window: int,
    containment: float,
    id_col: str,
    text_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the word count and probes per row, and the spans and item ids per matched ``doc``."""
    if window < 1 or not 0 < containment <= 1:
        raise ValueError(
            "A window needs a word, and containment lies above 0 and up to 1."
        )
    item_windows = materialize(_build_item_windows(items, window, containment))
    windows = item_windows.drop("item_id").distinct()
    widths = [row.width for row in item_windows.select("width").distinct().collect()]
    texts = docs.select(
        col(id_col).alias("id"),
        document_key(id_col, text_col).alias("doc"),
        sanitize_text(text_col).alias("text"),
    )
    prefixes = materialize(_select_prefix_shingles(windows, texts, widths))

    bloom_filter = BloomFilter(prefixes.select("shingle"))
    probe_udf = text_udf(
        lambda: partial(_build_probes, bloom_filter, widths, window), _PROBES_SCHEMA
    )
    scanned = texts.select("id", "doc", probe_udf(col("text")).alias("found"))
    scanned = materialize(scanned.select("id", "doc", "found.*"))
    probes = scanned.select("doc", "n_words", inline("probes"))
    matches = _verify_matches(Lookup(prefixes, ["shingle"]).join(probes))

    item_matches = Lookup(item_windows.select("window", "item_id"), ["window"]).join(
        matches
    )
    hits = item_matches.groupBy("doc").agg(
        _merge_spans(collect_set(struct("start", "end"))).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return scanned, materialize(hits)


def _build_item_windows(items: DataFrame, window: int, containment: float) -> DataFrame:
    """Explode items into sliding windows with a shingle ``width`` and ``needed`` match count."""
    words = regexp_extract_all(
        ascii_lower(sanitize_text("text")), lit(_WORD_PATTERN), 0
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    slices = transform(starts, lambda start: F.slice("words", start, window))
    min_matches = [
        math.ceil(round(containment * count, 9)) for count in range(window + 1)
    ]
    return (
        items.select(col("item_id").cast("string"), words.alias("words"))
        .select("item_id", explode_outer(slices).alias("words"))
        .where("size(words) > 0")
        .withColumn("window", digest(array_join("words", " ")))
        .withColumn("width", least(size("words"), lit(SHINGLE_WORDS)))
        .withColumn("needed", lit(min_matches)[expr("size(words) - width + 1")])
        .distinct()
    )


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, widths: list[int]
) -> DataFrame:
    """Select each window's k + 1 rarest shingles, where k is the number of allowed mismatches."""
    shingle_hashes = text_udf(lambda: _window_shingles, "array<bigint>")(
        array_join("words", " ")
    )
    shingles = materialize(
        windows.withColumn("shingles", shingle_hashes)
        .select("*", posexplode("shingles").alias("offset", "shingle"))
        .drop("shingles")
    )
    count_fn = partial(_count_shingles, BloomFilter(shingles.select("shingle")), widths)
    counts = texts.select("text").mapInArrow(count_fn, "shingle bigint, count bigint")
    frequencies = materialize(
        counts.groupBy("shingle").agg(F.sum("count").alias("frequency"))
    )
    by_frequency = Window.partitionBy("window").orderBy(
        "frequency", "shingle", "offset"
    )
    return (
        Lookup(frequencies, ["shingle"])
        .join(shingles, "left")
        .withColumn("rank", row_number().over(by_frequency))
        .where("rank <= size(words) - width + 2 - needed")
        .drop("rank", "frequency")
    )


def _verify_matches(candidates: DataFrame) -> DataFrame:
    """Keep candidates that are within the document bounds and meet the containment threshold."""
    context = regexp_extract_all(col("context").cast("string"), lit(_WORD_PATTERN), 0)
    passage = F.slice(context, expr("greatest(lead - offset, 0) + 1"), size("words"))
    matched_positions = F.filter(
        expr("sequence(1, size(words) - width + 1)"),
        lambda pos: F.slice("words", pos, "width") == F.slice("passage", pos, "width"),
    )
    return (
        candidates.where("size(words) <= n_words")
        .withColumn("start", col("position") - col("offset"))
        .withColumn("end", col("start") + size("words"))
        .where("start >= 0 AND end <= n_words")
        .withColumn("passage", passage)
        .where(
            (col("passage") == col("words"))
            | (size(matched_positions) >= col("needed"))
        )
        .select("doc", "window", "start", "end")
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def to_spans(positions: Column) -> Column:
        starts = F.filter(
            positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
        )
        ends = F.filter(
            positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
        )
        return zip_with(starts, ends, lambda start, end: struct(start, end + 1))

    word_indices = flatten(
        transform(spans, lambda span: sequence(span.start, span.end - 1))
    )
    return let(sort_array(array_distinct(word_indices)), to_spans).cast(_SPANS_SCHEMA)


def _window_shingles(windows: pa.Array) -> pa.Array:
    words = Words.of(windows, ALPHANUMERIC)
    hashes, by_width = words.hashes(), []
    for width in range(1, SHINGLE_WORDS + 1):
        shingles, offsets = hash_shingles(hashes, words.offsets, width)
        by_width.append(to_list_array(offsets, shingles.view(np.int64)))
    width_indices = np.clip(words.counts, 1, SHINGLE_WORDS) - 1
    return pa.concat_arrays(by_width).take(
        width_indices * len(windows) + np.arange(len(windows))
    )


def _count_shingles(
    wanted: BloomFilter, widths: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_size(np.diff(utf8_bytes(batch["text"])[1]), SLICE_BYTES):
            words = Words.of(batch["text"][rows], ALPHANUMERIC)
            hashes = words.hashes()
            for width in widths:
                shingles = hash_shingles(hashes, words.offsets, width)[0].view(np.int64)
                shingle_counts = np.unique(
                    shingles[wanted.find(shingles)], return_counts=True
                )
                yield pa.record_batch(list(shingle_counts), names=["shingle", "count"])


def _build_probes(
    wanted: BloomFilter, widths: list[int], window: int, texts: pa.Array
) -> pa.Array:
    """Build a probe per Bloom filter hit, with enough ``context`` for any window containing it."""
    words = Words.of(texts, ALPHANUMERIC)
    hashes = words.hashes()
    probes = [[] for _ in range(len(texts))]
    for width in widths:
        shingles, offsets = hash_shingles(hashes, words.offsets, width)
        hits = wanted.find(shingles)
        rows = offsets.searchsorted(hits, "right") - 1
        positions = hits - offsets[rows]
        leads = np.minimum(positions, window - width)
        word_indices = words.offsets[rows] + positions
        starts = words.starts[word_indices - leads]
        ends = words.ends[
            np.minimum(word_indices + window, words.offsets[rows + 1]) - 1
        ]
        columns = (rows, starts, ends, shingles[hits].view(np.int64), positions, leads)
        for row, start, end, *probe in zip(*(column.tolist() for column in columns)):
            probes[row].append((*probe, words.data[start:end].tobytes()))
    return to_struct_array(
        n_words=words.counts, probes=pa.array(probes, pa.list_(_PROBE_TYPE))
    )
