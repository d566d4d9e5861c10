"""The JSON feed: one record per line, sent over numbered connections (sessions)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnull, when

from seriesflow.functions.clock import seconds_between
from seriesflow.functions.wire import IS_OBJECT, decode_records
from seriesflow.schemas import RECORD_COLUMNS, RECORD_SCHEMA, column_name
from seriesflow.sources.lines import (
    BLANK,
    COMPLETE,
    INCOMPLETE,
    MALFORMED,
    STATUS,
    line_status,
)

# End state of a session that the sender closed normally.
CLOSED = "closed"


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into typed record columns and a ``status``, for batch or streaming input.

    A line is a record if it is exactly one strict JSON object. Fields that are missing or have the
    wrong JSON type become null; the other fields are preserved.
    """
    status = line_status(col("line"), col(IS_OBJECT), RECORD_COLUMNS)
    return decode_records(lines).withColumn(STATUS, status).drop(IS_OBJECT)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return incomplete and malformed lines with a ``reason`` and the first ``bad_field``."""
    is_incomplete = col(STATUS) == INCOMPLETE
    first_null_field = coalesce(
        *(when(isnull(column_name(field.name)), field.name) for field in RECORD_SCHEMA)
    )
    return parsed.filter(col(STATUS).isin(INCOMPLETE, MALFORMED)).withColumns(
        {
            "reason": when(is_incomplete, "incomplete").otherwise("not_an_object"),
            "bad_field": when(is_incomplete, first_null_field),
        }
    )


def get_session_states(sessions: DataFrame) -> DataFrame:
    """Return each session's id and a ``closed`` flag, which is false for open or failed ones."""
    return sessions.select(
        "session_id", col("end_state").eqNullSafe(CLOSED).alias("closed")
    )


def validate_sessions(sessions: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return each session's line counts, throughput and whether it is accepted for training.

    A session is accepted or rejected as a whole: it must be closed and have at least one record.
    """
    status = col(STATUS)
    line_counts = parsed.groupBy("session_id").agg(
        count_if(status.isin(COMPLETE, INCOMPLETE)).alias("records"),
        count_if(status == BLANK).alias("blank_lines"),
        count_if(status == MALFORMED).alias("bad_lines"),
    )
    count_cols = ["records", "blank_lines", "bad_lines"]
    seconds = seconds_between(col("opened_at"), col("ended_at")).cast("double")
    return (
        sessions.join(line_counts, "session_id", "left")
        .fillna(0, count_cols)
        .select(
            "session_id",
            *count_cols,
            (col("end_state").eqNullSafe(CLOSED) & (col("records") > 0)).alias(
                "accepted"
            ),
            seconds.alias("seconds"),
            when(seconds > 0, col("records") / seconds).alias("records_per_second"),
        )
    )
