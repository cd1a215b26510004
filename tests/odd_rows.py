"""Edge-case rows to add to the standard tables. All values, including the malformed strings, are synthetic.

The rows cluster a few similar names around a few timestamps, so ties, duplicates and time-band boundary cases are common.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAMES = [
    *["Anna Smith"] * 6,
    *[
        "SMITH/ANNA",
        "Smith, Anna",
        "SMITH/ANNA DR",
        "Smith//Anna",
        "Anna Anna Smith",
        "A. Smith",
        "Anna Smyth",
    ],
    *[
        "Boris Smith",
        "Ines Rossi",
        "Ines Arcia",
        "Elena Al-Amin",
        "Elena Ossi",
        "So\N{LATIN SMALL LIGATURE FI}a Weiß",
    ],
    *[
        "José Ruiz",
        "Jose\N{COMBINING ACUTE ACCENT} Ruiz",
        "\tAnna\N{NO-BREAK SPACE}Smith\r\n",
        "-",
        " ",
        "",
        None,
    ],
    *["王伟", "Анна Смит"] * 3,
    "Anna Smith, Boris Smith, Chloe Smith, David Smith, Elena Smith, Farid Smith and guests",
]
SITES = [
    "North Lounge",
    "LOUNGE NORTH",
    " north lounge\t",
    "Nort Lounge",
    "north  lounge",
    "Café Süd",
    "GDN",
    " ",
    None,
]
CARDS = ["9001", "9001", "9001", "9002", "9003", "9004", "0000", "", None]
# Both year boundaries, a midnight, and the hours skipped and repeated by DST transitions in New York.
BASE_TIMESTAMPS = [
    datetime(2025, 1, 1),
    datetime(2026, 1, 1),
    datetime(2025, 7, 1),
    datetime(2025, 3, 9, 2, 30),
]
BASE_TIMESTAMPS += [datetime(2025, 11, 2, 1, 30), datetime(1970, 1, 1)]
TIME_OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 0, 0, 1, -1, 5, -10, 15, -15, 30, 90)
]
TIME_OFFSETS += [timedelta(minutes=15, microseconds=1), timedelta(microseconds=-1)]
BAD_DATES = [
    None,
    "",
    "n/a",
    "2025-02-30",
    " 2025-03-09",
    "0000-01-01",
    "0001-01-01",
    "9999-12-31",
    "2025-3-9",
]
BAD_TIMES = [
    None,
    "",
    "24:00",
    "10:60",
    "13:00 PM",
    "0:30 am",
    "10:00:00.1234567",
    "10:00\n",
]
ZONES = ["", "", "", "", "", "Z", "+00:15", "-05:00", "+18:00", "+18:01", "  "]
FIRST_ID = 90_000_000_000


def write_tables(source_dir: Path, target_dir: Path, count: int = 240) -> None:
    rng = random.Random(7)
    choice = rng.choice

    def sample_timestamp() -> datetime:
        return choice(BASE_TIMESTAMPS) + choice(TIME_OFFSETS)

    def maybe_replace(value, *alternatives):
        return value if rng.random() < 0.9 else choice(alternatives)

    def make_entry(ts: datetime) -> dict:
        return {
            "entry_date": maybe_replace(f"{ts:%Y-%m-%d}", *BAD_DATES),
            "entry_time": maybe_replace(
                ts.strftime(choice(["%H:%M:%S.%f", " %I:%M:%S.%f %p"])), *BAD_TIMES
            ),
            "name": choice(NAMES),
            "lounge": choice(SITES),
            "card": maybe_replace("Priority Pass", "priority pass", None),
            "type": maybe_replace("Main Passenger", "Guest", None),
        }

    def make_timestamp_string(ts: datetime) -> str | None:
        return maybe_replace(
            choice(["", " "])
            + ts.isoformat(choice(" T"), choice(["auto", "minutes"]))
            + choice(ZONES),
            *BAD_DATES,
        )

    def sample_load_time(ts: datetime) -> datetime:
        return ts + timedelta(hours=choice([0, 1, 24, 25, 6000]))

    def sample_id() -> int:
        return FIRST_ID + rng.randrange(count + 10)

    builders = {
        "lounge_entries": lambda ts: {
            **make_entry(ts),
            "flight": "XX1",
            "loaded_at": sample_load_time(ts),
        },
        "kiosk_entries": lambda ts: {
            **make_entry(ts),
            "entry_date": make_timestamp_string(ts),
        },
        "pass_visits": lambda ts: {
            "time": make_timestamp_string(ts),
            "name": choice(NAMES),
            "airport_code": choice(SITES),
            "priority_pass_number": choice(CARDS),
            "loaded_at": sample_load_time(ts),
        },
        "reader_visits": lambda ts: {
            "time": maybe_replace(
                (ts - datetime(1970, 1, 1)) // timedelta(milliseconds=1),
                None,
                -1,
                2**63 - 1,
                -(2**63),
            ),
            "name": choice(NAMES),
            "lounge_code": choice(SITES),
            "priority_pass_number": choice([999_999_999_999_999_999, 1, None]),
        },
        "sheet_visits": lambda ts: {
            "visit_datetime": maybe_replace(ts, None),
            "visit_time": str(ts),
            "name": choice(NAMES),
        },
        "entry_corrections": lambda ts: {
            **make_entry(ts),
            "entry_id": sample_id(),
            "changed_at": choice(BASE_TIMESTAMPS[:2]),
            "voided": rng.random() < 0.3,
        },
        "pair_reviews": lambda ts: {
            "entry_id": choice([FIRST_ID + 1, sample_id(), sample_id()]),
            "visit_id": sample_id(),
            "same_person": choice([True, False, None]),
            "reviewed_at": choice(BASE_TIMESTAMPS[:2]),
        },
    }
    for table_name, build_row in builders.items():
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        new_rows = [
            {**build_row(sample_timestamp()), table.column_names[0]: FIRST_ID + i}
            for i in range(count)
        ]
        if table_name in ("kiosk_entries", "reader_visits", "entry_corrections"):
            new_rows += new_rows[:20] * 2  # Simulate duplicate delivery
        rng.shuffle(new_rows)
        pq.write_table(
            pa.concat_tables([pa.Table.from_pylist(new_rows, table.schema), table]),
            target_dir / f"{table_name}.parquet",
        )
