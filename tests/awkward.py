"""Synthetic edge-case rows, deliberately dirty and low-cardinality to force key collisions."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import HEADER

USERS = [100_001, 100_002, 200_003, 200_004, 2**40, 2**63 - 1]
PRODUCTS = [None, -3, 0, 7, 9, 10, 2**62]
CATEGORIES = [None, -1, 2_000_000_000_000_000_001, 2_000_000_000_000_000_002]
LEVELS = [None, "", "toys", "Toys", "é", "😀", "￮"]
BRANDS = [
    None,
    "",
    " ",
    "acme",
    " ACME ",
    "\tacme",
    "unknown",
    'a "b" \\ c, d',
    "é",
    "é",
]
PRICES = [None, 0.0, -0.0, -5.0, 0.1, 0.2, 0.3, 19.99, 19.99, 999_999.99]
SESSIONS = [None, "", "a", "a", "A", "b", " "]
STAGES = ["view", "view", "cart", "purchase"]
UNSAFE_IN_PATHS = ["a=b%2F:'\\", " x ", "${dt}", "*[?", "1. März"]
EDGE_CASE_DAYS = ["n/a", "N/A", "01/09/2019", "2019-02-30", "007", *UNSAFE_IN_PATHS]

# A month boundary, New York's DST gap, the Unix epoch boundary, and ordinary days.
BASE_TIMESTAMPS = [
    datetime(2019, 9, 30, 23, 59, 30),
    datetime(2019, 3, 10, 2, 30),
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(2019, 10, 1, 12),
    datetime(2019, 10, 17, 23, 30),
]
# Boundary values at and around a minute, the visit timeout, an hour, a day and a week.
OFFSET_SECONDS = [
    0,
    0,
    1,
    59,
    60,
    1800,
    3600,
    3601,
    5402,
    86_400,
    86_401,
    604_800,
    604_801,
]

NUMBERS = [
    "",
    '""',
    "+7",
    "-7",
    "007",
    '"7"',
    " 7",
    "7.0",
    "7e2",
    "guest",
    "9" * 19,
    "٧",
    "0x1F",
]
AMOUNTS = [
    "",
    "8",
    "8.",
    ".5",
    "-0.0",
    "$8.40",
    '"8,40"',
    "NaN",
    "Infinity",
    "1d",
    "8.4 ",
]
QUOTED = ['""', '"a,b"', r'"a\"b"', r'"a\\"']
TEXTS = ["", "x", *QUOTED, r"a\b", " pad ", 'in"ch', '"open', "#", "null"]


def _random_timestamp(rng: random.Random) -> datetime:
    return rng.choice(BASE_TIMESTAMPS) + timedelta(seconds=rng.choice(OFFSET_SECONDS))


def _skewed_choice(rng: random.Random, values: list):
    """Pick a random value, favoring the last one to create a hot key."""
    return values[-1] if rng.random() < 0.4 else rng.choice(values)


def _random_common_fields(rng: random.Random) -> dict:
    return {
        "event_type": rng.choice(STAGES),
        "product_id": _skewed_choice(rng, PRODUCTS),
        "category_id": rng.choice(CATEGORIES),
        "brand": rng.choice(BRANDS),
        "price": rng.choice(PRICES),
        "user_id": _skewed_choice(rng, USERS),
        "user_session": rng.choice(SESSIONS),
    }


def _random_detail_row(rng: random.Random) -> dict:
    event_ts = _random_timestamp(rng) if rng.random() < 0.9 else None
    day = (
        str(event_ts.date())
        if event_ts
        else rng.choice([*EDGE_CASE_DAYS, "2019-10-01"])
    )
    category_levels = {f"category_l{level}": rng.choice(LEVELS) for level in (1, 2, 3)}
    return (
        _random_common_fields(rng) | category_levels | {"event_ts": event_ts, "dt": day}
    )


def _random_staging_row(rng: random.Random) -> dict:
    event_ts = _random_timestamp(rng)
    row = _random_common_fields(rng) | {
        "event_time": f"{event_ts} UTC",
        "category_code": rng.choice([None, "", ".", "toys", "p..r", "p.q.r.s"]),
    }
    edge_case_times = [
        f"{event_ts}",
        f"{event_ts} UTC UTC",
        event_ts.isoformat(),
        f"{event_ts.date()} 24:00:00",
    ]
    dirty_values = {
        "event_time": [None, "", "event_time", *edge_case_times, *EDGE_CASE_DAYS],
        "event_type": [None, "View", "cart ", "remove_from_cart"],
        "user_id": [None, -1, 100_000],
    }
    return row | {
        column: rng.choice(values)
        for column, values in dirty_values.items()
        if rng.random() < 0.12
    }


def _random_csv_line(rng: random.Random) -> str:
    event_time = f"{_random_timestamp(rng)} UTC"
    fields = [
        event_time,
        rng.choice(STAGES),
        "7",
        "8",
        "p.q",
        "x",
        "8.4",
        "200003",
        "a",
    ]
    dirty_values = {
        0: ["", '"event_time"', "007", "n/a"],
        2: NUMBERS,
        3: NUMBERS,
        6: AMOUNTS,
        7: NUMBERS,
    }
    for index in rng.sample(range(len(fields)), 2):
        fields[index] = rng.choice(
            dirty_values.get(index, TEXTS if index in (5, 8) else [fields[index]])
        )
    if fields[5] == '"open':
        fields[6:] = ["8.4", "200003", "a"]
    line = ",".join(fields)
    return rng.choice(
        [line] * 12 + [f"{line},", ",".join(fields[:4]), "", HEADER, ",,,,,,,,"]
    )


def _random_landing_lines(rng: random.Random) -> list[dict]:
    files = {
        "a b+c%20.csv": ["﻿" + HEADER] + [_random_csv_line(rng) for _ in range(150)],
        "z.csv": [HEADER] + [_random_csv_line(rng) for _ in range(150)],
        "white_space.csv": [HEADER, " ", "\t", "", "  \t ", ",,,,,,,,"],
        "z.csv.tmp": [HEADER, _random_csv_line(rng)],
        "header_only_[é].csv": [HEADER],
        "_upload.log": ["started"],
    }
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def generate_edge_case_rows() -> dict[str, list[dict]]:
    """Generate the edge-case rows to append, keyed by dataset name."""
    rng = random.Random(7)
    detail_rows = [_random_detail_row(rng) for _ in range(1200)]
    staging_rows = [_random_staging_row(rng) for _ in range(400)]
    resent_rows = staging_rows[:60] + [_random_staging_row(rng) for _ in range(60)]
    profiles = [
        {
            "user_id": user_id,
            "signup_ts": rng.choice([None, *BASE_TIMESTAMPS]),
            "region": rng.choice([None, "", " North ", "north"]),
            "channel": rng.choice([None, " ", "ADS", "unknown"]),
            "erase_requested_at": BASE_TIMESTAMPS[0] if user_id in USERS[-2:] else None,
        }
        for user_id in USERS[1:]
    ]
    return {
        "detail_archive": detail_rows + detail_rows[:50] + detail_rows[:1] * 30,
        "staging_events": staging_rows + staging_rows[:30],
        "resent_events": [
            row | {"delivery_no": rng.choice([1, 3])} for row in resent_rows
        ],
        "late_events": [
            row | {"received_at": _random_timestamp(rng)}
            for row in resent_rows + resent_rows[-10:]
        ],
        "landing_lines": _random_landing_lines(rng),
        "user_profiles": profiles,
        "check_targets": [
            {"check_name": "funnel_view_users", "dt": "n/a"},
            {"check_name": ""},
        ],
    }


def write_with_edge_case_rows(data_dir: str, output_dir: Path) -> None:
    for name, rows in generate_edge_case_rows().items():
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{name}.parquet"
        )
