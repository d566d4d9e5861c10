"""Small tables of edge-case rows. All data, including the corrupted lines, is synthetic."""

import json
import math
import random
from datetime import datetime, timedelta

HOUR = timedelta(hours=1)

# In New York, the tests' time zone, the DST transition skips 02:00 on the following day.
START = datetime(2024, 3, 9)

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1
HOT_JUNCTION = 1
EDGE_CASE_IDS = [
    "007",
    "7",
    "10",
    "9",
    "a",
    "A",
    "é",
    "Ω-1",
    "\uffee",
    "😀",
    'q"\\',
    "x~",
    "k" * 3000,
]

EDGE_CASE_JSON_LINES = [
    "",
    " \t\r",
    "\u00a0",
    "\x0c",
    "not json",
    "5",
    "null",
    '"text"',
    "[]",
    "{}",
    "{",
    '[{"ID": "a"}]',
    '{"ID": "a"}{"ID": "b"}',
    '{"ID": "a"},{"end": 1}',
    '{"ID": "a"}]',
    '{"ID": "a"} x',
    '{"ID": "a",}',
    '{"ID": "cut',
    '{"ID": "a\\qb"}',
    '{"ID": "a\tb"}',
    "{'ID': 'a'}",
    '{ID: "a"}',
    '\ufeff{"ID": "a"}',
    '{"ID": "a" /* note */}',
    '{"Vehicles": 3, "Junction": 2, "DateTime": "2024-03-10 02:30:00", "ID": "reordered"}',
    ' {"ID":"tight","DateTime":"2024-03-10 02:30:00","Junction":2,"Vehicles":-0}\r',
    '{"id": "a", "DateTime": "2024-03-10 02:30:00", "Junction": 2, "Vehicles": 3}',
    '{"\\u0049D": "\\u00e9\\n", "DateTime": "2024-03-10 02:30:00", "Junction": 2, "Vehicles": 3}',
    *(
        '{"ID": "j", "DateTime": "2024-03-10 02:30:00", "Junction": 2, "Vehicles": '
        + suffix
        for suffix in [
            "12.0}",
            "1e2}",
            '"12"}',
            "012}",
            "+12}",
            "NaN}",
            "null}",
            "true}",
            "[1]}",
            "2147483648}",
            '1, "Vehicles": 2}',
            '1, "Vehicles": null}',
            '"x", "Vehicles": 4}',
            '1, "ID": 13}',
            '1, "ID": ""}',
            '1, "ID": " padded "}',
            '1, "ID": {"ID": "x"}}',
            '1, "Junction": 9223372036854775808}',
            '1, "Junction": -9223372036854775808}',
            '1, "DateTime": "2024-02-30 00:00:00"}',
            '1, "DateTime": "2024-03-10T02:30:00"}',
            '1, "DateTime": "2024-03-10 24:00:00"}',
            '1, "DateTime": "2024-03-10 02:30:00\\n"}',
            '1, "Junction": 77, "DateTime": "2999-12-31 23:59:59"}',
            '1, "Junction": 77, "DateTime": "1500-01-01 00:00:01"}',
            '1, "extra": {"Vehicles": 9, "text": "NaN,]"}}',
            '1, "extra": "' + 'long \\"note\\" ' * 5000 + '"}',
        ]
    ),
]

EDGE_CASE_CSV_LINES = [
    "",
    " \r",
    "# comment",
    "ID,DateTime,Junction,Vehicles",
    ",,,",
    ",,",
    "a,b,c,d,e",
    " p ,\t2024-03-10 02:30:00 , +2 , -1 \r",
    " p ,\t2024-03-10 02:30:00 , +2 \r",
    '"quoted",2024-03-10 02:30:00,0002,00000000000000000000007',
    "\u00a0n,2024-03-10 02:30:00,2,\u00a07",
    *(
        f"v,2024-03-10 02:30:00,2,{text}"
        for text in ["12.0", "n/a", "2147483648", "٣", "1e2", "-"]
    ),
    *(f"j,2024-03-10 02:30:00,{text}" for text in [LONG_MAX, LONG_MAX + 1, "2.5"]),
    *(
        f"t,{timestamp},2,5"
        for timestamp in [
            "2023-02-29 00:00:00",
            "2024-3-1 00:00:00",
            "10/03/2024 02:30",
            "2024-03-10 23:59:60",
            "2024-03-10 02:30:00.5",
            "0000-01-01 00:00:00",
        ]
    ),
]


def generate_traffic_counts(
    rng: random.Random, hours: int, level: int = 40
) -> list[int]:
    """Generate hourly counts with daily seasonality and Gaussian noise."""
    return [
        round(level + 15 * math.sin(h * math.pi / 12) + rng.gauss(0, 5))
        for h in range(hours)
    ]


def make_hourly_records(junction: int, values: list[int]) -> list[tuple]:
    return [
        (f"{junction}-{h}", START + h * HOUR, junction, v) for h, v in enumerate(values)
    ]


def to_json_line(record: tuple) -> str:
    record_id, timestamp, junction, vehicles = record
    fields = {
        "ID": record_id,
        "DateTime": str(timestamp),
        "Junction": junction,
        "Vehicles": vehicles,
    }
    return json.dumps(fields)


def csv_line(record: tuple) -> str:
    return ",".join(map(str, record))


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return deterministic edge-case rows for every table."""
    rng = random.Random(7)
    history = _make_history(rng)
    return {
        "traffic_counts": history,
        "count_updates": _make_updates(rng, history),
        "train_lines": _make_train_lines(rng),
        "test_lines": _make_test_lines(rng),
        "feed_lines": _make_feed_lines(rng),
        "feed_sessions": _make_sessions(),
        "stored_models": _make_stored_models(),
        "issued_forecasts": _make_issued_forecasts(rng),
        "events": _make_events(rng),
        "lineitem": _make_line_items(rng),
    }


def _make_complete_records(rng: random.Random) -> list[tuple]:
    """Build typical, degenerate and very short series, plus a hot key with over 1/3 of the rows."""
    series = {
        2: generate_traffic_counts(rng, 150),
        -3: generate_traffic_counts(rng, 110, level=300),
        LONG_MAX: generate_traffic_counts(rng, 40),
        4: [7] * 60,
        5: [0] * 35,
        6: [3 * hour for hour in range(50)],
        7: [1, -1] * 25,
        8: [5, 9, 2] * 20,
        9: [4] * 40 + [6],
        **{
            20 + length: generate_traffic_counts(rng, length)
            for length in (1, 2, 3, 5, 7, 8, 11, 14, 19, 22, 29)
        },
    }
    records = [
        row
        for key, values in series.items()
        for row in make_hourly_records(key, values)
    ]
    for detector in range(3):
        records += [
            (
                rng.choice(
                    [f"{record_id}/{detector}"] * 5 + [rng.choice(EDGE_CASE_IDS)]
                ),
                *rest,
            )
            for record_id, *rest in make_hourly_records(
                HOT_JUNCTION, generate_traffic_counts(rng, 170, level=90)
            )
            if rng.random() > 0.3
        ]
    return records + [("copy", START + 30 * HOUR, HOT_JUNCTION, 88)] * 130


def _make_history(rng: random.Random) -> list[tuple]:
    records = _make_complete_records(rng)
    records += make_hourly_records(
        10, generate_traffic_counts(rng, 90, level=INT_MAX - 100)
    )
    records += make_hourly_records(15, [70_001, 3, 412_345] * 11 + [70_001])
    records += make_hourly_records(11, [INT_MAX, -INT_MAX - 1, INT_MAX])
    records += make_hourly_records(
        12,
        generate_traffic_counts(rng, 60) + [900, -1] + generate_traffic_counts(rng, 60),
    )
    records += [("late", START + timedelta(hours=26, seconds=59.999999), 2, 33)]
    records += [
        ("", START + 200 * HOUR, 2, 41),
        ("old", datetime(1969, 12, 31, 23, 59), 13, 1),
    ]
    for column in range(4):
        records += [
            (*row[:column], None, *row[column + 1 :]) for row in records[30:260:50]
        ]
    records += [(None, None, None, None)] * 2 + [("uncounted", START, 14, None)]
    rng.shuffle(records)
    return records


def _make_updates(rng: random.Random, history: list[tuple]) -> list[tuple]:
    first_ts = START + 300 * HOUR
    second_ts = START + 306 * HOUR
    return [
        *((*row, first_ts) for row in rng.sample(history, 20) * 2),
        *(
            (f"new-{hour}", START + hour * HOUR, -3, 290 + hour % 7, first_ts)
            for hour in (110, 111)
        ),
        ("2-50", START + 50 * HOUR, 2, 99, first_ts),
        ("2-50", START + 50 * HOUR, 2, 1, second_ts),
        ("2-60", START + 60 * HOUR, 2, None, second_ts),
        ("2-60", None, 2, 70, second_ts),
        ("2-70", START + 70 * HOUR, 12, 45, first_ts),
        ("9-40", START + 40 * HOUR, None, 6, first_ts),
        ("28-7", None, None, None, first_ts),
        ("28-6", None, None, None, first_ts),
        ("copy", START + 31 * HOUR, HOT_JUNCTION, 80, first_ts),
        ("COPY ", START, 99, 5, first_ts),
        (None, START, 2, 500, second_ts),
    ]


def _make_file_lines(file_id: int, header: str, lines: list[str]) -> list[tuple]:
    return [
        (file_id, line_no, line)
        for line_no, line in enumerate([header, *lines], start=1)
    ]


def _make_train_lines(rng: random.Random) -> list[tuple]:
    lines = [csv_line(record) for record in _make_complete_records(rng)]
    rng.shuffle(lines)
    header = "ID,DateTime,Junction,Vehicles"
    return [
        *_make_file_lines(3, "\ufeff" + header, lines[:900] + EDGE_CASE_CSV_LINES),
        *_make_file_lines(-1, header + "\r", lines[900:]),
        *_make_file_lines(4, "1,2024-03-09 00:00:00,2,3", []),
        *_make_file_lines(5, header, [f"{LONG_MAX + 1},,+1,2.5", "1,,-2,3"]),
    ]


def _make_test_lines(rng: random.Random) -> list[tuple]:
    row_counts = {
        HOT_JUNCTION: 200,
        2: 70,
        -3: 5,
        4: 3,
        6: 3,
        7: 4,
        21: 2,
        42: 6,
        404: 2,
    }
    lines = [
        csv_line((f"{junction}/{index}", START + (200 + index // 2) * HOUR, junction))
        for junction, count in row_counts.items()
        for index in range(count)
    ]
    rng.shuffle(lines)
    header = "ID,Datetime,Junction"
    return _make_file_lines(
        10, header, lines[:100] + EDGE_CASE_CSV_LINES
    ) + _make_file_lines(9, header, lines[95:])


def _make_feed_lines(rng: random.Random) -> list[tuple]:
    lines_by_session = {session: [] for session in (1, 2, 3, 4, 5, 6, 404)}
    for record in _make_complete_records(rng):
        session = rng.choices(list(lines_by_session), [30, 8, 1, 1, 1, 1, 6])[0]
        lines_by_session[session].append(to_json_line(record))
    lines_by_session[2][40:40] = EDGE_CASE_JSON_LINES
    lines_by_session[7] = ["", "broken"]
    lines_by_session[8] = [
        to_json_line(record) for record in make_hourly_records(4, [7] * 120)
    ]
    lines_by_session[10] = ["{}"]
    return [
        (session, 2 * line_no - 1, START + timedelta(seconds=line_no // 7 * 0.25), line)
        for session, lines in lines_by_session.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_sessions() -> list[tuple]:
    end = START + timedelta(seconds=90.5)
    states = {
        1: "closed",
        2: "closed",
        3: "reset",
        4: "Closed",
        7: "closed",
        9: "closed",
    }
    return [
        *((session, "relay", START, end, state) for session, state in states.items()),
        (5, "relay", START, None, None),
        (6, "relay", START, START, "closed"),
        (8, "relay", end, START, "closed"),
    ]


def _make_stored_models() -> list[tuple]:
    # junction, hour saved, d, intercept, ar1, ar2, ar3, ma1, ma2, sigma
    models = [
        (HOT_JUNCTION, 1, 1, 0.1, 0.3, -0.2, 0.1, -1.2, 0.25, 4.0),
        (HOT_JUNCTION, 2, 1, None, 0.3, None, None, -1.0, None, 4.0),
        (HOT_JUNCTION, 3, 2, None, 0.3, None, None, None, None, 4.0),
        (2, 1, 1, None, 0.9, None, None, None, None, None),
        (2, 1, 0, 9.0, 0.5, 0.2, None, 0.4, 0.3, 0.0),
        (-3, 1, 0, None, 1.3, None, None, None, None, -1.0),
        (-3, 2, 0, math.nan, 0.5, None, None, None, None, 2.0),
        (4, 1, 0, None, math.inf, None, None, math.nan, None, 2.0),
        (5, 1, 0, None, None, None, None, None, None, math.inf),
        (8, 1, 1, None, 1.5, -0.75, 0.125, 0.0, 0.99, 1.0),
        (10, 1, 1, None, 0.2, None, None, 0.5, None, math.nan),
        (11, 1, 1, None, 0.2, None, None, 0.5, None, 1.0),
        (13, 1, 0, 2.0, 0.5, 0.2, 0.1, 0.4, 0.1, 1.0),
        (21, 1, 1, 2.0, 0.5, 0.2, 0.1, 0.4, 0.1, 1.0),
        (22, 1, 1, 2.0, 0.5, 0.2, 0.1, 0.4, 0.1, 1.0),
        (404, 1, 0, None, 0.5, None, None, None, None, 1.0),
    ]
    return [
        (model_id, junction, START + hour * HOUR, 1, d, 1, *params)
        for model_id, (junction, hour, d, *params) in enumerate(models)
    ]


def _make_issued_forecasts(rng: random.Random) -> list[tuple]:
    invalid_values = [None, math.nan, math.inf, -math.inf]
    rows = [
        (
            START + timedelta(hours=issue_hour, minutes=20 * (issue_hour % 2)),
            junction,
            START
            + timedelta(hours=issue_hour + lead_step / 2, microseconds=lead_step == 4),
            rng.choice(invalid_values) if rng.random() < 0.15 else rng.uniform(-5, 90),
        )
        for issue_hour in (0, 21, 24)
        for junction in (HOT_JUNCTION, 2, -3, 4, 5, 6, 7, 8, 9, 12, 404, *range(21, 50))
        for lead_step in range(-3, 150 if junction == HOT_JUNCTION else 8)
    ]
    return rows + rows[::5] + [(START + 99 * HOUR, 4, START + 100 * HOUR, None)]


def _make_events(rng: random.Random) -> list[tuple]:
    event_types = ["view", "view", "View", "", None]
    rows = [
        (START + rng.uniform(0, 80) * HOUR, rng.choice(event_types)) for _ in range(500)
    ]
    return rows + [
        (None, "view"),
        (START - 9 * HOUR, None),
        (START + 85 * HOUR, "once"),
    ]


def _make_line_items(rng: random.Random) -> list[tuple]:
    suppliers = [0, 1, 1, 2, None]
    rows = [
        (
            rng.choice(suppliers),
            START + rng.uniform(0, 2000) * HOUR,
            rng.randint(1, 99) / 4,
        )
        for _ in range(300)
    ]
    rows += [
        (1, START - 500 * HOUR, quantity) for quantity in (None, math.nan, math.inf)
    ]
    rows += [(3, START + 24 * day * HOUR, 0.1) for day in range(20)]
    return rows + [(1, None, 5.0), (4, START, 5.0)]
