"""Per-session ingestion metrics, computed in line number order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, when

from seriesflow.functions.clock import seconds_between
from seriesflow.operators.numbering import POS
from seriesflow.operators.series import order_series
from seriesflow.operators.skew import Lookup
from seriesflow.sources.feed import parse_feed_lines
from seriesflow.sources.lines import filter_records, filter_complete_records
from seriesflow.sources.versioned import StreamTable, overwrite_table
from seriesflow.streaming.revision import Revision, run_revision_stream

PROGRESS_INTERVAL = 100


def track_ingest_progress(
    lines: DataFrame,
    sessions: DataFrame,
    output_dir: str,
    interval: int = PROGRESS_INTERVAL,
) -> DataFrame:
    """Compute elapsed seconds and throughput every ``interval`` records for each known session.

    The stream stores only the milestones. They are joined with ``sessions`` into
    ``<output_dir>/metrics`` at the end of each run, so a session registered after its lines arrive
    is still included.
    """
    milestones = StreamTable(
        lines.sparkSession,
        f"{output_dir}/milestones",
        "session_id bigint, records bigint, line_no bigint, received_at timestamp_ntz",
        key=["session_id", "records"],
    )

    def upsert_milestones(revision: Revision, label: str) -> None:
        series = order_series(
            revision.records, ["session_id"], ["line_no"], keep=["received_at"]
        )
        numbered_df = series.attach(
            series.rows(), revision.settled_total("1", "sum", "before")
        )
        running_counts = numbered_df.selectExpr(
            "session_id",
            f"coalesce(before, 0) + {POS} AS records",
            "line_no",
            "received_at",
        )
        milestones.add(running_counts.filter(col("records") % interval == 0), label)

    records = filter_records(parse_feed_lines(lines)).select(
        "session_id", "line_no", "received_at"
    )
    run_revision_stream(records, output_dir, "session_id", "line_no", upsert_milestones)

    elapsed_seconds = seconds_between(col("opened_at"), col("received_at")).cast(
        "double"
    )
    throughput = when(elapsed_seconds > 0, col("records") / elapsed_seconds).otherwise(
        0.0
    )
    session_lookup = Lookup(sessions.select("session_id", "opened_at"), ["session_id"])
    metrics = session_lookup.join(milestones.read()).select(
        "session_id",
        "records",
        "line_no",
        elapsed_seconds.alias("seconds"),
        throughput.alias("records_per_second"),
    )
    return overwrite_table(metrics, f"{output_dir}/metrics")


def count_out_of_order_records(lines: DataFrame, output_dir: str) -> DataFrame:
    """Count each session's records that are out of event-time order, and report the maximum delay.

    A late-arriving line can only increase delays, so upserting the late records is sufficient.
    """
    spark = lines.sparkSession
    late_table = StreamTable(
        spark,
        f"{output_dir}/late_records",
        "session_id bigint, line_no bigint, delay bigint",
        key=["session_id", "line_no"],
    )

    def upsert_late_records(revision: Revision, label: str) -> None:
        series = order_series(
            revision.records, ["session_id"], ["line_no"], "date_time"
        )
        df = series.running(series.rows(), {"latest": "date_time"}, how="max")
        df = series.attach(df, revision.settled_total("date_time", "max", "before"))
        delay = seconds_between(col("date_time"), greatest("latest", "before")).cast(
            "bigint"
        )
        late_table.add(
            df.filter(delay > 0).select("session_id", "line_no", delay.alias("delay")),
            label,
        )

    records = filter_complete_records(parse_feed_lines(lines)).select(
        "session_id", "line_no", "date_time"
    )
    stored_df = run_revision_stream(
        records, output_dir, "session_id", "line_no", upsert_late_records
    )

    delay_stats = (
        late_table.read()
        .groupBy("session_id")
        .agg(
            count("*").alias("late_records"), F.max("delay").alias("max_delay_seconds")
        )
    )
    record_counts = stored_df.groupBy("session_id").agg(count("*").alias("records"))
    return record_counts.join(delay_stats, "session_id", "left").fillna(0)
