"""Convert raw documents to token ids: filter, strip boilerplate, deduplicate, decontaminate, encode.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve the input columns. Null text is treated as empty and filtered out in the
first stage, duplicate rows are removed in the third, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, length, xxhash64, zeroifnull

from seriesflow.llm.columns import apply_text_operator
from seriesflow.llm.decontamination import drop_contaminated
from seriesflow.llm.jaccard_join import drop_near_duplicates
from seriesflow.llm.line_dedup import drop_frequent_lines
from seriesflow.llm.quality import judge_quality, measure_quality
from seriesflow.llm.queries import (
    FERTILITY_BANDS,
    FERTILITY_VOCABULARIES,
    LINE_BATCHES,
    PIECE_VOCABULARY,
    read_corpus_table,
)
from seriesflow.llm.segmentation import sample_segmentations
from seriesflow.llm.sorted_runs import SortedRuns
from seriesflow.llm.vocabulary import Vocabulary
from seriesflow.session import get_spark_session
from seriesflow.sources.versioned import VersionedTable
from seriesflow.workspace import (
    new_scratch_folder,
    resolve_output_folder,
    scratch_scope,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and their script's fertility bands."""
    vocabularies = [Vocabulary(spark, name) for name in FERTILITY_VOCABULARIES]
    apply_rules = partial(judge_quality, script_bands=FERTILITY_BANDS)
    return apply_text_operator(
        docs, lambda df: apply_rules(measure_quality(df, vocabularies)).filter("kept")
    )


def strip_frequent_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that occur in ten or more documents, keeping documents that become empty."""
    runs = SortedRuns(spark, new_scratch_folder(spark, "line-runs"))
    cleaned_df = apply_text_operator(
        docs, lambda df: drop_frequent_lines(df, runs, batch_ids=LINE_BATCHES)
    )
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn("n_chars", length("text").cast("bigint"))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id per cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two distinct SentencePiece segmentations of each document."""
    return sample_segmentations(docs, Vocabulary(spark, PIECE_VOCABULARY))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", strip_frequent_lines),
    ("jaccard_join", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output.

    Each stage writes a table under ``output`` (a new directory by default), after which its
    intermediate tables are deleted. A rerun with the same ``output`` resumes after the last
    completed stage, unless a document or benchmark file has changed.
    """
    output_dir = resolve_output_folder(spark, output, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    fingerprint = _fingerprint_input_files(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    for name, stage in STAGES:
        table = VersionedTable(spark, f"{output_dir}/{name}")
        with scratch_scope(spark):
            version = table.find(fingerprint) or table.replace(
                stage(spark, docs, sf_dir), fingerprint
            )
        docs = table.rows_of(version)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print the path of the final table."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="folder for each stage's table")
    options = parser.parse_args(argv)
    run(get_spark_session(), options.data, options.output)
    print(f"{options.output}/{STAGES[-1][0]}")


def _fingerprint_input_files(*tables: DataFrame) -> str:
    """Return a combined hash of the path, size and modification time of every file with rows."""
    metadata_cols = (
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_modification_time",
    )
    file_hashes = (
        table.select(xxhash64(*metadata_cols).alias("file")) for table in tables
    )
    combined_hash = F.hex(zeroifnull(bit_xor("file")))
    return reduce(DataFrame.union, file_hashes).distinct().agg(combined_hash).first()[0]


if __name__ == "__main__":
    main()
