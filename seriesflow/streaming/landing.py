"""Exactly-once ingestion of the feed into a typed landing table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seriesflow.functions.text import is_blank
from seriesflow.sources.feed import parse_feed_lines
from seriesflow.sources.lines import STATUS, clear_redundant_raw_text
from seriesflow.streaming.runner import run_until_caught_up


def land_lines(
    lines: DataFrame, output_dir: str, seconds_per_batch: float | None = None
) -> DataFrame:
    """Parse non-blank lines, append them to ``<output_dir>/landed`` and return that table.

    The table is partitioned by ``status``. The ``malformed`` partition is the quarantine and keeps
    the raw text. Valid and quarantined rows therefore share a single commit of Spark's file sink,
    whose metadata log hides files from uncommitted batches.
    """
    parsed_df = clear_redundant_raw_text(
        parse_feed_lines(lines.filter(~is_blank(col("line"))))
    )
    path = f"{output_dir}/landed"
    writer = (
        parsed_df.writeStream.format("parquet").partitionBy(STATUS).option("path", path)
    )
    run_until_caught_up(lines.sparkSession, writer, output_dir, seconds_per_batch)
    return lines.sparkSession.read.schema(parsed_df.schema).parquet(path)
