"""Small edge-case datasets that cover the anomalies allowed in the inputs.

All data is synthetic, and much of it is deliberately corrupted.
"""

import math
from datetime import datetime, timedelta
from random import Random

from shiftline.schemas import (
    DROPOFF_COORDINATES,
    PICKUP_COORDINATES,
    REQUIRED_FIELDS,
    RIDE_FIELDS,
)
from tests.rows import HEADER, as_raw, make_batch, csv_line

TAXIS = ["pool"] * 5 + [
    "",
    "a",
    "A",
    "a ",
    "abcd",
    "fahrer-é",
    "\U0001f695x",
    "￮x" * 40,
]
COMPANIES = [
    None,
    "",
    "  ",
    "Blue",
    " blue ",
    "Straße",
    'Cabs, "R" \\ us',
    "Red",
    "x" * 4100,
]
AMOUNTS = [None, 0.0, -0.0, -4.5, 7.25, 7.25, 12.5, 19.75, 31.0, 9000.0]
NOT_FINITE = [math.nan, math.inf, -math.inf]
COORDINATES = [
    *((47 + step * 0.005, -31.0) for step in range(6)),
    (0.0, 179.999),
    (0.0, -179.999),
    (90.0, 0.0),
    (89.999, 120.0),
    (91.0, 0.0),
    (None, -31.0),
    (math.nan, math.inf),
]

# Base start times, chosen so that rides cross DST, week and ISO year boundaries.
EVENINGS = [
    datetime(2024, 11, 2, 20),
    datetime(2024, 12, 29, 15),
    datetime(2025, 1, 5, 15),
    datetime(2025, 1, 19, 15),
    datetime(2025, 3, 8, 20),
]

PARSEABLE_EDGE_CASES = [
    ("trip_seconds", " +007 "),
    ("trip_seconds", "-2147483648"),
    ("pickup_census_tract", "9223372036854775807"),
    ("trip_miles", ".5"),
    ("fare", "1.2E+01"),
    ("tips", "-nan"),
    ("tolls", "INFINITY"),
    ("extras", "7."),
]
UNPARSEABLE_VALUES = [
    ("trip_start", "n/a"),
    ("trip_seconds", "12.5"),
    ("trip_end", "02/30/2024 01:00:00 PM"),
    ("fare", "1.5d"),
    ("trip_start", "2024-12-30 24:00:00"),
    ("pickup_community_area", "2147483648"),
    ("tips", ""),
    ("trip_miles", "inf"),
]
HEADERS = [
    HEADER,
    "﻿" + HEADER,
    HEADER.title(),
    ",".join(reversed(RIDE_FIELDS)),
    "id,taxi",
]
MALFORMED_LINES = ["", "a,b,c", HEADER + ",", HEADER + '"']


def generate_edge_case_datasets(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all five datasets, keyed by dataset name."""
    rng = Random(seed)
    trips = _generate_trips(rng)
    files, lines = _generate_intake(rng, trips)
    return {
        "trips": trips,
        "staged_trips": _generate_staged_rows(rng, trips),
        "intake_files": files,
        "intake_lines": lines,
        "export_lines": _generate_exports(rng),
    }


def _generate_ride(rng: Random) -> dict:
    def sample_amount() -> float | None:
        return rng.choice(NOT_FINITE if rng.random() < 0.02 else AMOUNTS)

    def sample_duration(quarter_hours: int) -> timedelta:
        return timedelta(
            minutes=15 * quarter_hours, seconds=rng.choice([0, 0, 0, 0, 1e-6, 0.5, 47])
        )

    start = rng.choice(EVENINGS) + sample_duration(rng.randrange(90))
    return {
        **dict.fromkeys(RIDE_FIELDS),
        "trip_id": rng.choice(["", "t1", "T1", *[f"t{rng.randrange(2500)}"] * 20]),
        "taxi_id": rng.choice([*TAXIS, f"cab{rng.randrange(30)}"]),
        "trip_start": start,
        "trip_end": start
        + sample_duration(rng.choice([0, 0, 1, 1, 1, 2, 3] * 9 + [20, 800])),
        "trip_seconds": rng.choice([None, 0, 0, -5, 60, 600, 901, 1800, 2**31 - 1]),
        "payment_type": rng.choice([None, "", "Card", "card ", "Cash"]),
        "company": rng.choice(COMPANIES),
        **{
            name: sample_amount()
            for name in ("trip_miles", "fare", "tips", "extras", "trip_total")
        },
        **{
            name: rng.choice([None, -1, *range(6)])
            for name in RIDE_FIELDS
            if "area" in name
        },
        **{
            name: rng.choice([None, *range(9)])
            for name in RIDE_FIELDS
            if "tract" in name
        },
        **dict(
            zip(
                (*PICKUP_COORDINATES, *DROPOFF_COORDINATES),
                rng.choice(COORDINATES) + rng.choice(COORDINATES),
            )
        ),
    }


def _generate_trips(rng: Random) -> list[dict]:
    rides = [_generate_ride(rng) for _ in range(500)]
    rides += [{**rng.choice(rides[:20]), "trip_id": f"copy{i}"} for i in range(30)]
    trips_by_key = {}
    for ride in rides:
        start = ride["trip_start"]
        delay = timedelta(days=rng.choice([-9, 0, 1, 1, 2, 3, 20, 70]))
        created_at = datetime(start.year, start.month, start.day) + delay
        trips_by_key[ride["trip_id"], start.isocalendar()[:2]] = {
            **ride,
            "created_at": created_at,
        }
    return list(trips_by_key.values())


def _format_us_timestamp(ts: datetime, rng: Random) -> str:
    padded = f"{ts:%m/%d/%Y %I:%M:%S %p}"
    unpadded = f"{ts.month}/{ts.day}/{ts.year} {ts.hour % 12 or 12}:{ts:%M:%S %p}"
    return rng.choice([padded, unpadded.lower()])


def _generate_raw_rides(
    rng: Random, seen_rides: list[dict], n_unparseable: int
) -> list[dict]:
    """Generate one batch of rides as raw strings, adding each to ``seen_rides`` so later batches can duplicate it."""
    rides = []
    for _ in range(rng.choice([1, 4, 15, 30])):
        ride = rng.choice(
            [
                _generate_ride(rng),
                _generate_ride(rng),
                rng.choice(seen_rides),
                seen_rides[-1],
            ]
        )
        seen_rides.append(ride)
        raw = as_raw(ride)
        if rng.random() < 0.5:
            raw["trip_start"] = _format_us_timestamp(ride["trip_start"], rng)
            raw["trip_end"] = f" {ride['trip_end'].isoformat()} "
        if rng.random() < 0.3:
            missing_required = [(name, None) for name in REQUIRED_FIELDS]
            end_before_start = [("trip_end", "2024-01-01 00:00:00")] * 2
            raw.update(
                [rng.choice(PARSEABLE_EDGE_CASES + missing_required + end_before_start)]
            )
        rides.append(raw)
    for _ in range(n_unparseable):
        rng.choice(rides).update([rng.choice(UNPARSEABLE_VALUES)])
    return rides


def _generate_staged_rows(rng: Random, trips: list[dict]) -> list[dict]:
    seen_rides = trips[:100]
    return [
        {**row, "source": f"/inbox/{batch_id % 9}.csv"}
        for batch_id in range(-10, 140, 5)
        for row in make_batch(
            batch_id,
            *_generate_raw_rides(rng, seen_rides, rng.choice([0, 0, 0, 1, 1, 6])),
        )
    ]


def _generate_intake(rng: Random, trips: list[dict]) -> tuple[list[dict], list[dict]]:
    seen_rides, files, lines = trips[:100], [], []
    suffixes = [".csv"] * 8 + [
        ".staged.csv",
        ".failed.csv",
        ".STAGED.csv",
        ".failed.csv.bak",
    ]
    for file_id in rng.sample(range(-20, 100), 40):
        path = f"/in, take/{rng.randrange(12)}{rng.choice(suffixes)}"
        notification = {
            "file_id": file_id,
            "path": path,
            "arrived_at": rng.choice(EVENINGS),
        }
        files += [notification] * rng.choice([1, 1, 2])
        records = [
            *map(csv_line, _generate_raw_rides(rng, seen_rides, rng.choice([0, 0, 1])))
        ]
        records = [record.replace(",Cash,", ',C"a,"s""h,') for record in records]
        malformed_body = [*records, rng.choice(MALFORMED_LINES)]
        body = rng.choice(
            [records] * 8 + [[], [HEADER, *records], malformed_body, malformed_body]
        )
        file_lines = rng.choice([[rng.choice(HEADERS), *body]] * 8 + [body, []])
        line_numbers = range(*rng.choice([(1, 99, 1)] * 4 + [(1, 999, 3), (2, 99, 1)]))
        lines += [
            {"file_id": file_id, "line_no": n, "line": line}
            for n, line in zip(line_numbers, file_lines)
        ]
    rng.shuffle(lines)
    return files, lines


def _generate_exports(rng: Random) -> list[dict]:
    def make_record() -> str:
        ride = _generate_ride(rng)
        return csv_line(
            {**ride, "trip_start": _format_us_timestamp(ride["trip_start"], rng)}
        )

    duplicates = [make_record() for _ in range(10)]
    exports = {
        10: [
            "﻿" + HEADER,
            *(make_record() for _ in range(90)),
            *duplicates,
            *duplicates,
        ],
        9: [
            HEADER,
            *duplicates,
            *(make_record() for _ in range(40)),
            make_record() + ",one too many",
        ],
        3: [HEADER, make_record(), csv_line(_generate_ride(rng))],
        4: [HEADER, make_record(), ""],
        5: [HEADER],
        -6: [make_record(), make_record()],
    }
    return [
        {"export_id": export_id, "line_no": line_no, "line": line}
        for export_id, lines in exports.items()
        for line_no, line in enumerate(lines, 1)
    ]
