"""Incremental line-level deduplication for a corpus ingested in batches.

Texts are split on line feeds; a null or empty text counts as one empty line. A line's deduplication
key is the line with surrounding whitespace trimmed and A-Z lowercased. Lines with an empty key are
always kept. Rows with the same ID and text, including nulls, are treated as one document.

Sorts and joins use line hashes instead of line text. Each function returns the input rows with the
text rebuilt from the retained lines, plus ``n_lines`` (the original count) and ``n_dropped``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    broadcast,
    btrim,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from seriesflow.llm.columns import (
    WHITESPACE,
    ascii_lower,
    document_key,
    let,
    sanitize_text,
    unused_column_name,
)
from seriesflow.llm.sorted_runs import HASH_COLUMNS, SortedRuns
from seriesflow.operators.skew import MAX_LISTED_KEYS, MIN_TASK_ROWS, Lookup
from seriesflow.workspace import materialize

MIN_DOCS = 10


def drop_frequent_lines(
    docs: DataFrame,
    runs: SortedRuns,
    min_docs: int = MIN_DOCS,
    batch_ids: range = range(1),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop lines whose key appears in at least ``min_docs`` documents, including earlier batches.

    Documents are hash-partitioned across ``batch_ids`` and added to ``runs``, so a restarted job
    skips the batches it has already stored. A sort-merge anti join then removes the lines whose
    hashes are frequent across all runs.
    """
    lines = materialize(_hash_lines(docs, id_col, text_col))
    for bucket, batch_id in enumerate(batch_ids):
        batch = lines.filter(pmod(xxhash64("doc"), len(batch_ids)) == bucket)
        runs.add(_count_by_hash(batch), batch_id)
    with runs.in_stored_order():
        frequent_hashes = materialize(
            runs.merged(runs.live).filter(col("n_docs") >= min_docs)
        )

    # Drop hot keys with a broadcast anti join first, since they would skew the sort-merge join.
    spark = docs.sparkSession
    hot_keys = (
        frequent_hashes.filter(col("n_lines") > MIN_TASK_ROWS.value(spark))
        .orderBy(desc("n_lines"))
        .limit(MAX_LISTED_KEYS.value(spark))
    )
    remaining = lines.join(broadcast(hot_keys), list(HASH_COLUMNS), "left_anti")
    return _rebuild_texts(
        docs, _merge_anti_join(remaining, frequent_hashes), id_col, text_col
    )


def drop_seen_lines(
    docs: DataFrame,
    runs: SortedRuns,
    batch_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate lines by key, keeping the first by batch, then document ID, then line number.

    The batch is sort-merge anti-joined against each existing run, then stored as a new run.
    Reprocessing a batch is idempotent, so this is safe to use in a streaming ``foreachBatch``.
    """
    lines = materialize(_hash_lines(docs, id_col, text_col))
    first_occurrence = F.min(struct("id", "doc", "line_no")).alias("first")
    unseen = lines.filter("NOT blank").groupBy(*HASH_COLUMNS).agg(first_occurrence)
    for run in runs.live:
        unseen = _merge_anti_join(
            unseen, runs.read(run).filter(col("first_batch") < batch_id)
        )
    runs.add(_count_by_hash(lines), batch_id)
    retained = (
        lines.filter("blank")
        .select("id", "doc", "line_no")
        .union(unseen.select("first.*"))
    )
    with runs.in_stored_order():
        return _rebuild_texts(docs, retained, id_col, text_col)


def _hash_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Hash each line, appending a blank sentinel line so every document keeps at least one row."""
    doc_lines = docs.select(
        col(id_col).alias("id"),
        document_key(id_col, text_col).alias("doc"),
        array_append(_split_lines(text_col), "").alias("lines"),
    )
    keyed = doc_lines.select(
        "id", "doc", posexplode_outer("lines").alias("line_no", "line")
    ).select(
        "id", "doc", "line_no", ascii_lower(btrim("line", lit(WHITESPACE))).alias("key")
    )
    # Hash blank lines by document and position to avoid skew. These hashes are never stored in runs.
    is_blank = col("key") == ""
    high_hash = when(is_blank, xxhash64("doc", "line_no")).otherwise(xxhash64("key"))
    new_cols = {"high": high_hash, "low": xxhash64(lit(1), "key"), "blank": is_blank}
    return keyed.withColumns(new_cols).drop("key")


def _count_by_hash(lines: DataFrame) -> DataFrame:
    agg_exprs = count_distinct("doc").alias("n_docs"), count("*").alias("n_lines")
    return lines.filter("NOT blank").groupBy(*HASH_COLUMNS).agg(*agg_exprs)


def _merge_anti_join(lines: DataFrame, hashes: DataFrame) -> DataFrame:
    return lines.join(
        hashes.select(*HASH_COLUMNS).hint("merge"), list(HASH_COLUMNS), "left_anti"
    )


def _rebuild_texts(
    docs: DataFrame, retained: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Rebuild each text from its retained lines. The lookup table holds only changed documents."""
    key_col = unused_column_name(docs, "_doc")
    retained_col = unused_column_name(docs, "_kept")
    changed_docs = (
        retained.groupBy("doc")
        .agg(sort_array(collect_set("line_no")).alias("kept"))
        .filter("size(kept) <= array_max(kept)")
        .select(
            col("doc").alias(key_col),
            expr("slice(kept, 1, size(kept) - 1)").alias(retained_col),
        )
    )
    keyed = docs.withColumn(key_col, document_key(id_col, text_col))
    filtered_lines = let(
        _split_lines(text_col),
        lambda lines: transform(retained_col, lambda i: lines[i]),
    )
    n_lines = size(_split_lines(text_col)).cast("bigint")
    is_unchanged = col(retained_col).isNull()
    output_cols = {
        text_col: when(is_unchanged, sanitize_text(text_col)).otherwise(
            array_join(filtered_lines, "\n")
        ),
        "n_lines": n_lines,
        "n_dropped": when(is_unchanged, 0).otherwise(n_lines - size(retained_col)),
    }
    joined = Lookup(materialize(changed_docs), [key_col]).join(keyed, "left")
    return joined.withColumns(output_cols).drop(key_col, retained_col)


def _split_lines(text_col: str) -> Column:
    return split(sanitize_text(text_col), "\n")
