"""Tests for the feed and CSV readers, using synthetic and deliberately corrupted input."""

import json
import random
import re
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from seriesflow.functions.text import parse_time
from seriesflow.functions.wire import IS_OBJECT, decode_records, encode_record
from seriesflow.schemas import (
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    REQUEST_SCHEMA,
    TABLE_SCHEMAS,
)
from seriesflow.sources.csv import open_csv, read_csv
from seriesflow.sources.lines import read_text_lines
from seriesflow.sources.tables import MissingInputError
from tests.support.odd_rows import (
    EDGE_CASE_IDS,
    EDGE_CASE_JSON_LINES,
    START,
    to_json_line,
)
from tests.support.tables import make_df


def refuse(token):
    raise ValueError(token)


def decode_in_python(line):
    try:
        fields = json.loads(line, parse_constant=refuse)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return False, None, None, None, None

    def get_int_field(name, bits):
        value = fields.get(name)
        return value if type(value) is int and -(2**bits) <= value < 2**bits else None

    record_id = fields.get("ID")
    text = fields.get("DateTime")
    timestamp = None
    if isinstance(text, str) and re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII
    ):
        try:
            timestamp = datetime.fromisoformat(text)
        except ValueError:
            timestamp = None
    record_id = record_id if isinstance(record_id, str) else None
    return (
        True,
        record_id,
        timestamp,
        get_int_field("Junction", 63),
        get_int_field("Vehicles", 31),
    )


def corrupt_line(rng, line):
    for _ in range(rng.randint(1, 3)):
        offset = rng.randint(0, len(line))
        noise = rng.choice(
            [*'"\\{}[],:~ \t\n-.e019', "", "", "null", '\\"', "\\u00e9", '"end":1']
        )
        line = line[:offset] + noise + line[offset + rng.choice([0, 0, 1, 1, 3, 40]) :]
    return line


def test_decode_records_matches_strict_json_parser(spark):
    rng = random.Random(3)
    seed_lines = EDGE_CASE_JSON_LINES + [to_json_line(("7268812", START, 7, 12))] * 40
    short_lines = [line for line in seed_lines if len(line) < 200]
    lines = seed_lines + [
        corrupt_line(rng, rng.choice(short_lines)) for _ in range(30_000)
    ]
    decoded_df = decode_records(
        make_df(spark, [(line,) for line in lines], "line string")
    )
    rows = decoded_df.select("line", IS_OBJECT, *RECORD_COLUMNS).collect()
    assert [row for row in rows if row[1:] != decode_in_python(row.line)][:5] == []


def test_json_round_trip_preserves_records_except_fractional_seconds(spark):
    ts = datetime(2024, 3, 10, 2, 30, 59)
    ids = [*EDGE_CASE_IDS, "", "two\nlines", "\x00"]
    records = [(id_, ts.replace(microsecond=999_999), -(2**63), -1) for id_ in ids]
    df = make_df(spark, records, TABLE_SCHEMAS["traffic_counts"])
    decoded = decode_records(df.select(encode_record(df).alias("line"))).collect()
    assert sorted(row[2:] for row in decoded) == sorted(
        (id_, ts, -(2**63), -1) for id_ in ids
    )
    assert not any("\n" in row.line for row in decoded)


def test_encode_record_leaves_string_timestamps_unchanged(spark):
    schema = "id int, date_time string, junction int, vehicles double"
    df = make_df(spark, [(7, "yesterday", 1, 5.0)], schema)
    line = df.select(encode_record(df)).first()[0]
    assert line == '{"ID":"7","DateTime":"yesterday","Junction":1,"Vehicles":5}'


def test_invalid_timestamp_raises_only_in_strict_mode(spark):
    df = make_df(spark, [("2024-02-30 00:00:00",)], "text string")
    assert df.select(parse_time(col("text"))).first()[0] is None
    with pytest.raises(PySparkException, match="Not a time: 2024-02-30"):
        df.select(parse_time(col("text"), strict=True)).collect()


def test_read_csv_supports_explicit_and_inferred_schemas(spark, tmp_path):
    path = tmp_path / "test.csv"
    path.write_text("Datetime,Junction,ID\n2024-03-10 02:30:00,4,007\n")
    fields = {"date_time": datetime(2024, 3, 10, 2, 30), "junction": 4}
    assert read_csv(spark, str(path), REQUEST_SCHEMA).first().asDict() == {
        "id": "007",
        **fields,
    }
    assert read_csv(spark, str(path), schema=None).first().asDict() == {
        "id": 7,
        **fields,
    }


def test_columns_resolve_by_header_and_quoted_fields_require_lenient_mode(
    spark, tmp_path
):
    path = tmp_path / "train.csv"
    ts = datetime(2024, 3, 10, 2, 30)
    path.write_text(
        "\ufeffDateTime, junction,Note,Vehicles,ID\r\n"
        "2024-03-10 02:30:00,4,,15,007\r\n"
        '2024-03-10T02:30,4,"wet, dark",16,"a""b"\r\n'
        "2024-03-10 02:30:00,4,17\r\n"
    )

    def parse_rows(lenient):
        df = (
            open_csv(spark, str(path), RECORD_SCHEMA, lenient)
            .parse()
            .orderBy("line_no")
        )
        return df.select(*RECORD_COLUMNS, "status").collect()

    unquoted = ("007", ts, 4, 15, "complete")
    malformed = (None, None, None, None, "malformed")
    assert parse_rows(lenient=False) == [unquoted, malformed, malformed]
    assert parse_rows(lenient=True) == [
        unquoted,
        ('a"b', ts, 4, 16, "complete"),
        malformed,
    ]


def test_differing_headers_are_resolved_per_file_or_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "ID,DateTime,Junction,Vehicles\na,2024-03-10 02:30:00,4,15\n"
    )
    (tmp_path / "b.csv").write_text(
        "ID,DateTime,Vehicles,Junction\nb,2024-03-10 02:30:00,16,4\n"
    )
    parsed_df = open_csv(spark, str(tmp_path), RECORD_SCHEMA).parse()
    actual = parsed_df.select("id", "junction", "vehicles").collect()
    assert sorted(actual) == [("a", 4, 15), ("b", 4, 16)]
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_missing_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "train.csv").write_text("ID,DateTime,Junction\n")
    with pytest.raises(MissingInputError, match="lacks Vehicles"):
        open_csv(spark, str(tmp_path), RECORD_SCHEMA)


def test_line_numbers_are_preserved_across_input_splits(spark, configure, tmp_path):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 0}
    )
    files = {
        "a.csv": [f"line {n}\r" if n % 9 else "" for n in range(200)],
        "b.csv": ["x", "y"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    assert sorted(read_text_lines(spark, str(tmp_path)).collect()) == [
        (file_id, *line)
        for file_id, lines in enumerate(files.values(), 1)
        for line in enumerate(lines, 1)
    ]


@pytest.mark.parametrize("name", ["train.csv", "train_lines.parquet"])
def test_missing_input_error_includes_file_name(spark, tmp_path, name):
    with pytest.raises(MissingInputError, match=name):
        open_csv(spark, f"{tmp_path}/{name}", RECORD_SCHEMA)
