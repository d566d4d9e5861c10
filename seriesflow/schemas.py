"""Schema definitions for the input files and tables."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Field names and order of a count record in the training CSV files and the JSON feed.
RECORD_SCHEMA = StructType(
    [
        StructField("ID", StringType()),
        StructField("DateTime", TimestampNTZType()),
        StructField("Junction", LongType()),
        StructField("Vehicles", IntegerType()),
    ]
)

# Field names and order of a forecast request in the test CSV files. These files use "Datetime"
# (lowercase t) rather than "DateTime".
REQUEST_SCHEMA = StructType(
    [
        StructField("ID", StringType()),
        StructField("Datetime", TimestampNTZType()),
        StructField("Junction", LongType()),
    ]
)

RECORD_COLUMNS = ("id", "date_time", "junction", "vehicles")
REQUEST_COLUMNS = ("id", "date_time", "junction")

_RECORD_DDL = "id string, date_time timestamp_ntz, junction bigint, vehicles int"
_FILE_LINES_DDL = "file_id bigint, line_no bigint, line string"

TABLE_SCHEMAS = {
    "traffic_counts": _RECORD_DDL,
    "count_updates": f"{_RECORD_DDL}, received_at timestamp_ntz",
    "train_lines": _FILE_LINES_DDL,
    "test_lines": _FILE_LINES_DDL,
    "feed_lines": "session_id bigint, line_no bigint, received_at timestamp_ntz, line string",
    "feed_sessions": (
        "session_id bigint, sender string, opened_at timestamp_ntz, ended_at timestamp_ntz, "
        "end_state string"
    ),
    "stored_models": (
        "model_id bigint, junction bigint, saved_at timestamp_ntz, p int, d int, q int, "
        "intercept double, ar1 double, ar2 double, ar3 double, ma1 double, ma2 double, "
        "sigma double"
    ),
    "issued_forecasts": (
        "issued_at timestamp_ntz, junction bigint, date_time timestamp_ntz, forecast double"
    ),
    "events": "ts timestamp_ntz, event_type string",
    "lineitem": "l_suppkey bigint, l_shipdate timestamp_ntz, l_quantity double",
}


def column_name(field_name: str) -> str:
    """Map a source field name to its table column name, ignoring case."""
    lowercase_name = field_name.lower()
    return "date_time" if lowercase_name == "datetime" else lowercase_name
