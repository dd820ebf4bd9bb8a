"""Generate small edge-case datasets.

All values are synthetic test data, including the deliberately corrupted text and JSON. Values are
sampled from short lists so that ties, duplicate keys and exact boundary values occur frequently.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ticketmill.schema import (
    HEATING,
    SERVICE_FIELDS,
    TEMPERATURE_COLUMNS,
    TICKET_TEXT_COLUMNS,
    TICKET_TIME_COLUMNS,
)

TEXT = pa.string()
TIME = pa.timestamp("us")
DAY = pa.date32()
WHOLE = pa.int64()
REAL = pa.float64()
POINT = pa.struct({"type": TEXT, "coordinates": pa.list_(REAL)})
SOURCE_FIELD_TYPES = dict.fromkeys(SERVICE_FIELDS, TEXT)
LINEAGE_FIELD_TYPES = {"_ingested_at": TIME, "_source_file": TEXT}

SCHEMAS = {
    "bronze_complaints": SOURCE_FIELD_TYPES | LINEAGE_FIELD_TYPES,
    "stored_tickets": {"complaint_id": WHOLE}
    | dict.fromkeys(TICKET_TIME_COLUMNS, TIME)
    | dict.fromkeys(TICKET_TEXT_COLUMNS, TEXT)
    | LINEAGE_FIELD_TYPES,
    "source_records": {"row_id": WHOLE, "published_at": TIME, "modified_at": TIME}
    | SOURCE_FIELD_TYPES
    | {"location": POINT},
    "landing_lines": {"file_path": TEXT, "line_no": WHOLE, "line_text": TEXT},
    "extract_runs": {"run_id": TEXT}
    | dict.fromkeys(
        ["started_at", "start_date", "cursor_start_date", "cursor_max_created"], TIME
    ),
    "weather_requests": {
        "request_id": WHOLE,
        "requested_at": TIME,
        "latitude": REAL,
        "longitude": REAL,
    }
    | {"start_date": DAY, "end_date": DAY},
    "weather_replies": {
        "request_id": WHOLE,
        "attempt": pa.int32(),
        "http_status": pa.int32(),
        "body": TEXT,
    },
    "stored_weather": {"date": DAY} | dict.fromkeys(TEMPERATURE_COLUMNS, REAL),
}

HOUR, TICK = 3600, 1e-6
BOUNDARY_DATES = [
    datetime.fromisoformat(day)
    for day in "2025-10-01 2026-03-01 2026-04-01 2026-05-29 2026-06-01 2026-09-01 2026-10-01 2026-11-15 "
    "2026-11-16 2026-12-01 2026-12-08 2026-12-15".split()
]
OFFSETS = [
    0,
    0,
    TICK,
    -TICK,
    0.5,
    -0.5,
    1,
    6 * HOUR,
    12 * HOUR + TICK,
    24 * HOUR,
    -24 * HOUR,
    48 * HOUR + TICK,
]
DURATIONS = [0, 0, TICK, -0.25, -1, 17, 18, 54, 60, 61, 157_788_000, 157_788_001] + [
    hours * HOUR + offset for hours in (6, 24, 168, 720) for offset in (0, TICK)
]
BAD_TIMES = [
    *(
        None,
        "",
        "N/A",
        "2026",
        "2026-03-01",
        "2026-03-01 10:00:00",
        "2026-02-30T10:00:00",
        "2026-03-01T24:00:00",
    ),
    *(
        " 2026-03-01T10:00:00",
        "2026-03-01T10:00:00\n",
        "2026-03-01T10:00:00Z",
        "2026-03-01T10:00:00.",
    ),
]
BAD_KEYS = [
    "",
    "N/A",
    "1.0",
    "1e3",
    "12 3",
    "0x1F",
    "7\x01",
    "٣",
    "9223372036854775808",
    "\xa05",
]
MISSING_VALUES = [None, "", " n/A ", "UNKNOWN", "\tUnspecified\n"]
AGENCIES = [None, "HQB", "HQB", "HQB", " hqb", "Éau", "Ａ", "\U0001f3e2"]
TYPES = [
    None,
    HEATING,
    HEATING,
    HEATING,
    "heat/hot water",
    f"{HEATING} ",
    "Loud  Noise",
    "Loud\xa0Noise",
]
BOROUGHS = [
    None,
    "EAST\t\tMOOR",
    "east moor",
    "o'nell-on-sea",
    "Unspecified/Missing",
    "Unspecified",
]
ADDRESSES = [
    None,
    "",
    "1 MILL LANE",
    "1 MILL LANE",
    "1  MILL LANE",
    "2 MILL LANE",
    "17",
]
DEGREES = [None, "0", "0.0", "4e1", "NaN", "91", "-90", "+40.", ".5", "\t40.7"]
LOCATIONS = [
    *(
        None,
        "",
        "[1,2]",
        '{"coordinates":[0,0]}',
        '{"coordinates":[-74,40.7]}',
        '{"coordinates":["-74",40.7]}',
    ),
    *(
        '{"coordinates":[-74,40.7,3]}',
        '{"coordinates":[-74,40.7]} x',
        '{"coordinates":[-7.4e1,4',
    ),
    *(
        '{"coordinates":[181,4]}',
        ' {"type":"Point", "coordinates":[-1.8e2, 9e1]}',
        '{"coordinates":[true,null]}',
    ),
]
BOARDS = [
    None,
    "",
    "7",
    " 07  EAST  MOOR ",
    "0 Unspecified",
    "123 MOOR",
    "Unspecified MOOR",
    "07\tMOOR",
    "+7 N/A",
]
BAD_LINES = [
    *(
        "",
        " \t",
        "<html>busy</html>",
        "null",
        "5",
        "[]",
        '[{"unique_key":"1"},{"unique_key":"2"}]',
        "{}",
    ),
    *(
        '{"unique_key":"1"',
        '{"unique_key":"1"} junk',
        '{"unique_key":"1"}{"unique_key":"2"}',
        "{'unique_key':'1'}",
    ),
    *(
        '{"unique_key":"1"},{"unique_key":"2"}',
        '{"unique_key":null}',
        '{"UNIQUE_KEY":"3"}',
        '{"unique_key":4}',
    ),
    *(
        '{"unique_key":true}',
        '{"unique_key":"x","":[],"é.`":{"a":null},"agency":1.5}',
        '{"unique_key":\r"6"}\r',
    ),
]
BAD_BODIES = [
    None,
    "",
    "busy",
    "[]",
    '{"daily":[]}',
    '{"daily":{"time":"2025-10-01"}}',
    '{"daily":{"time":["20',
]
WEATHER_COORDINATES = [
    (40.7128, -74.006),
    (40.7128, -74.006),
    (40.7, -73.9),
    (-33.9, 151.2),
    (89.9, 179.9),
]


def write_data_dir(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, columns in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(columns)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


class EdgeCaseTableGenerator:
    """Generate edge-case tables from a seed. With ``bad_keys``, some tickets have an unparseable key."""

    def __init__(self, seed: int, bad_keys: bool = False):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.bad_keys = bad_keys

    def draw(self) -> dict[str, list[dict]]:
        requests = [self.weather_request(request_id) for request_id in range(60)]
        return {
            "bronze_complaints": self.bronze(),
            "stored_tickets": [
                self.ticket(complaint_id)
                for complaint_id in range(-5, 1200)
                if complaint_id % 7
            ],
            "source_records": [
                self.source_record(row_id)
                for row_id in self.random.sample(range(999), 200)
            ],
            "landing_lines": self.landing_lines(),
            "extract_runs": [self.extract_run(run_number) for run_number in range(25)],
            "weather_requests": requests,
            "weather_replies": [
                response
                for request in requests
                for response in self.weather_replies(request)
            ],
            "stored_weather": self.stored_weather(),
        }

    def time(self) -> datetime:
        return self.pick(BOUNDARY_DATES) + timedelta(seconds=self.pick(OFFSETS))

    def mostly(self, default, *alternatives):
        return default if self.random.random() < 0.85 else self.pick(alternatives)

    def lifecycle(self) -> tuple[datetime, datetime | None]:
        created = self.time()
        return created, self.pick(
            [
                None,
                self.time(),
                *(created + timedelta(seconds=self.pick(DURATIONS)),) * 3,
            ]
        )

    def time_text(self, timestamp: datetime | None) -> str | None:
        return self.mostly(
            timestamp
            and timestamp.isoformat(timespec=self.pick(["auto", "milliseconds"])),
            *BAD_TIMES,
        )

    def record(self) -> dict:
        created, closed = self.lifecycle()
        key = self.pick(["{}", "{}", "{}", " {} ", "\t{}\n", "+{}", "0{}"]).format(
            self.random.randrange(150)
        )
        return {
            "unique_key": (
                self.mostly(key, *BAD_KEYS)
                if self.bad_keys
                else self.mostly(key, "-3", "9" * 18, key)
            ),
            "created_date": self.time_text(created),
            "closed_date": self.time_text(closed),
            "due_date": self.time_text(self.pick([closed, self.time()])),
            "resolution_action_updated_date": self.time_text(
                self.pick([None, *BOUNDARY_DATES[:3]])
            ),
            "agency": self.mostly(self.pick(AGENCIES), *MISSING_VALUES),
            "agency_name": self.pick([None, "Housing \x0b Bureau"]),
            "complaint_type": self.pick(TYPES),
            "descriptor": self.mostly(' "No"\\ \r\n heat  ', *MISSING_VALUES),
            "status": self.pick(
                ["Closed", " CLOSED ", "closed\t", "Assigned", "Open", *MISSING_VALUES]
            ),
            "resolution_description": self.pick(
                [None, "", "A crew mended it.", "Nobody\nwas \U0001f6aa home. "]
            ),
            "open_data_channel_type": self.pick(
                ["PHONE", "phone", "WEB  FORM", *MISSING_VALUES]
            ),
            "incident_address": self.pick(ADDRESSES),
            "bbl": self.pick([None, "", "17", "017", "18", " 18", "18\n", "1x"]),
            "borough": self.pick(BOROUGHS),
            "city": self.pick(["ÉLM PARK", "elm\xa0park", *MISSING_VALUES]),
            "community_board": self.pick(BOARDS),
            "latitude": self.pick(
                [f" {40.7 + self.random.randrange(8) / 500:.3f}"] * 20 + DEGREES
            ),
            "longitude": self.mostly(
                f"{-74 + self.random.randrange(-4, 4) / 500:.3f} ", *DEGREES
            ),
            "location": self.pick(LOCATIONS),
        }

    def bronze(self) -> list[dict]:
        versions = {}
        for _ in range(700):
            lineage = {
                "_ingested_at": self.time(),
                "_source_file": self.pick(["a.gz", " b.gz", "a.gz ", "N/A"]),
            }
            row = self.record() | lineage
            versions[row["unique_key"], *lineage.values()] = row
        rows = list(versions.values())
        return rows + self.random.sample(rows, 30)

    def ticket(self, complaint_id: int) -> dict:
        created, closed = self.lifecycle()
        return {
            "complaint_id": complaint_id,
            "created_at": self.mostly(created, None),
            "closed_at": closed,
            "last_updated_at": self.pick([None, *BOUNDARY_DATES[:3]]),
            "agency": self.pick([None, "HQB", self.pick(AGENCIES)]),
            "complaint_type": self.pick([None, HEATING, self.pick(TYPES)]),
            "description": self.pick([None, "No heat", " NO HEAT", "Music"]),
            "borough": self.pick(BOROUGHS),
            "status": self.pick(["Open", "Closed"]),
            "intake_channel": self.mostly(
                self.pick([None, "Phone"]), "phone", *["Phone"] * 30
            ),
            "incident_address": self.pick(ADDRESSES),
            "city": self.pick([None, "Elm Park"]),
            "_ingested_at": min(
                self.time(),
                BOUNDARY_DATES[-2] - timedelta(microseconds=self.pick([0] + [1] * 20)),
            ),
        }

    def source_record(self, row_id: int) -> dict:
        timestamps = {
            "published_at": self.pick([BOUNDARY_DATES[0], self.time()]),
            "modified_at": self.time(),
        }
        point = self.pick(
            [
                None,
                {"type": "Point", "coordinates": [-74.0, 40.7]},
                {"type": None, "coordinates": []},
            ]
        )
        return {"row_id": row_id} | timestamps | self.record() | {"location": point}

    def landing_lines(self) -> list[dict]:
        paths = [
            f"ingest_date=2026-{month}-01/run {page}+%.json.gz"
            for month in ("03", "09")
            for page in "12é"
        ]
        rows = []
        for path in (
            *paths,
            "_cursor/state.json",
            "scratch/ingest_date=2026-01-01/trial.json",
        ):
            lines = [
                json.dumps(self.record(), ensure_ascii=self.pick([True, False]))
                for _ in range(30)
            ]
            lines += self.random.sample(BAD_LINES, 12) + [
                json.dumps({"unique_key": self.pick(BAD_KEYS)}),
                lines[0],
            ]
            self.random.shuffle(lines)
            rows += [
                {"file_path": path, "line_no": i, "line_text": line}
                for i, line in enumerate(lines, start=1)
            ]
        return rows

    def extract_run(self, run_number: int) -> dict:
        start = self.pick([BOUNDARY_DATES[0], self.time()])
        return {
            "run_id": f"run-{run_number}",
            "started_at": self.time(),
            "start_date": start,
            "cursor_start_date": self.mostly(start, None, self.time()),
            "cursor_max_created": self.mostly(self.time(), None),
        }

    def weather_request(self, request_id: int) -> dict:
        start = self.pick([BOUNDARY_DATES[0], self.time()]).date()
        latitude, longitude = self.pick(WEATHER_COORDINATES)
        return {
            "request_id": request_id,
            "requested_at": self.pick([BOUNDARY_DATES[-1], self.time()]),
            "latitude": latitude,
            "longitude": longitude,
            "start_date": start,
            "end_date": start + timedelta(days=self.random.randrange(-1, 5)),
        }

    def weather_replies(self, request: dict) -> list[dict]:
        return [
            {
                "request_id": request["request_id"],
                "attempt": attempt,
                "http_status": self.pick(
                    [200, 200, 200, 200, 200, None, 429, 503, 404, 501]
                ),
                "body": self.mostly(
                    self.weather_body(request["start_date"]), *BAD_BODIES
                ),
            }
            for attempt in self.random.sample(range(6), self.random.randrange(6))
        ]

    def weather_body(self, start: date) -> str:
        days = [
            self.mostly(
                str(start + timedelta(days=self.random.randrange(-1, 4))),
                None,
                7,
                "2026-02-30",
                "2025-10-1",
            )
            for _ in range(self.random.randrange(9))
        ]
        readings = [-3, 2.675, -1.005, 1e-7, 12.5, 0.1 + 0.2, None, "4.5", True, [1]]
        daily = {"time": days, "unit": "C", "gaps": None}
        for name in self.random.sample(
            [*TEMPERATURE_COLUMNS, "Rain sum.mm"], self.pick([0, 3, 4, 4])
        ):
            length = len(days) + self.mostly(0, 1, 2, -1)
            daily[name] = [self.pick(readings) for _ in range(length)]
        return json.dumps({"daily": daily}) + self.mostly("", " ", "}")

    def stored_weather(self) -> list[dict]:
        days = {
            boundary.date() + timedelta(days=offset)
            for boundary in BOUNDARY_DATES
            for offset in range(-2, 4)
        }
        readings = [
            None,
            0.0,
            -0.001,
            -5.0,
            -1.005,
            -2.5,
            -7.25,
            -12.0,
            -3.0,
            2.675,
            18.0,
            25.0,
        ]
        return [
            {"date": day} | {name: self.pick(readings) for name in TEMPERATURE_COLUMNS}
            for day in self.random.sample(sorted(days), len(days) - 5)
        ]
