"""Small input tables that are full of edge cases. All of it is made up for the tests.

A third of the trips are copies of one. Others lie at the poles, on the date line and on box edges,
in skipped and repeated clock hours, or hold deliberately corrupted text.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripyard.schemas import RECORD_FIELDS
from tripyard.sources.inputs import INPUT_TABLES

EDGE_CASE_TEXTS = [
    "",
    None,
    'a,"b"',
    "x\ny",
    "x\r\ny",
    "x\r",
    " pad ",
    "NA",
    "#no",
    "\\",
    "𝔘",
    "～",
]
REGIONS = (
    ["Aster"] * 14
    + ["Brême"] * 8
    + ["aster", "Aster ", "BRÊME", "𝔘" * 10, *EDGE_CASE_TEXTS]
)
SOURCES = (
    ["cheap_mobile"] * 8 + ["vans"] * 8 + ["Cheap_Mobile", "s" * 100, *EDGE_CASE_TEXTS]
)
BASE_TIMESTAMPS = [
    datetime(2019, 12, 29, 23, 59, 30),
    datetime(2020, 3, 29, 1, 59, 30),
    datetime(2020, 3, 29, 2, 30),
    datetime(2020, 10, 25, 2, 30),
    datetime(2020, 12, 31, 23, 59, 30),
    datetime(2021, 1, 3, 23, 59, 30),
]
TIME_OFFSETS_S = [
    0,
    0,
    1,
    30,
    59,
    60,
    61,
    120,
    3599,
    3600,
    21599,
    21600,
    86400,
    86401,
    604800,
]
BASE_COORDINATES = [
    (7.5, 45.0),
    (7.56, 45.03),
    (-0.0002, -38.0),
    (179.9999, 10.0),
    (-179.9999, 10.0),
]
POLAR_COORDINATES = [(0.0, 90.0), (120.0, 89.9996), (-60.0, 89.9996)]
EDGE_CASE_COORDINATES = [
    ("7.5", "45"),
    ("7.50", "45.0"),
    ("-0", "0"),
    ("0", "-0.0"),
    ("45", "7.5"),
    ("181", "0"),
    ("0", "90.1"),
    ("NaN", "NaN"),
    ("1e1", "2"),
    ("7.", "45"),
    ("7.5", "45\n"),
    ("7.5", " 45"),
    ("7.5", "45 12"),
    ("٧", "45"),
    ("7.5", ""),
    ("", None),
    ("7.5", None),
    (None, "7.5"),
    (None, None),
]
MALFORMED_POINTS = [
    "POINT EMPTY",
    "POINT(7.5 45)",
    "7.5 45",
    "POINT (7.5 45",
    "POINT (7.5 45)\n",
    "",
]
BAD_VALUES = [
    {"datetime": "2021-02-29 10:00:00"},
    {"datetime": "2020-01-01 24:00:00"},
    {"datetime": "2020-01-01 23:59:60"},
    {"datetime": "2020-1-1 1:00:00"},
    {"datetime": "2020-01-01 10:00:00\n"},
    {"datetime": "2020-01-01T10:00:00"},
    {"datetime": ""},
    {"region": "Aster" + " " * 6},
    {"datasource": "s" * 101},
    {"origin_coord": f"POINT (7.{'5' * 99} 45)"},
    {"destination_coord": f"POINT (7 {'4' * 400})"},
]
HOT_KEY_TRIP = (datetime(2020, 1, 1), "0", "0", "0", "0")
HEADER = ",".join(RECORD_FIELDS)


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write the given rows as a data folder. Tables that are not given are empty."""
    for name, columns in INPUT_TABLES.items():
        pq.write_table(
            to_arrow(tables.get(name, []), columns), folder / f"{name}.parquet"
        )
    return str(folder)


def to_arrow(rows: list, columns: StructType) -> pa.Table:
    """Tuples as an Arrow table."""
    named = [dict(zip(columns.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(named, to_arrow_schema(columns))


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """All nine tables, each in shuffled order."""
    rng = random.Random(seed)
    loaded = [_generate_trip(rng) for _ in range(900)]
    loaded.append(
        ("Aster", datetime(1969, 12, 31, 23, 59, 59, 500), "vans", "1", "1", "2", "2")
    )
    loaded.append(("Brême", None, "timeless", "1", "1", "2", "2"))
    staged = [_generate_trip(rng) for _ in range(200)] + rng.sample(loaded, 60)
    files = _generate_files(rng, loaded)
    tables = {
        "trips_ldw": _add_random_ids(rng, loaded, 5_000_000_000),
        "trips_stg": _add_random_ids(rng, staged + staged[:30], 1_000),
        "trips_by_area_ldw": _add_random_ids(
            rng, _generate_weekly_counts(rng, 80), 500
        ),
        "trips_by_area_stg": _add_random_ids(
            rng, _generate_weekly_counts(rng, 80), 500
        ),
        "raw_trips": [
            row for file in files.items() for row in _add_line_numbers(rng, *file)
        ],
        "drop_files": [
            _generate_arrival(rng, file_id) for file_id in [*list(files)[1:], 77, 78]
        ],
        "csv_lines": _generate_bucket_rows(rng, loaded),
        "ingest_attempts": _generate_attempts(rng, [*files, 77]),
        "area_boxes": _generate_bounding_boxes(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_trip(rng: random.Random) -> tuple:
    shift = timedelta(
        seconds=rng.choice(TIME_OFFSETS_S), microseconds=rng.choice([0] * 9 + [1])
    )
    time = rng.choice(BASE_TIMESTAMPS) + shift if rng.random() > 0.04 else None
    time, *halves = (
        HOT_KEY_TRIP
        if rng.random() < 1 / 3
        else (time, *_generate_point(rng), *_generate_point(rng))
    )
    return rng.choice(REGIONS), time, rng.choice(SOURCES), *halves


def _generate_point(rng: random.Random) -> tuple:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_COORDINATES)
    if rng.random() < 0.15:
        return tuple(map(str, rng.choice(POLAR_COORDINATES)))
    lon, lat = rng.choice([BASE_COORDINATES[0], *BASE_COORDINATES])
    return f"{lon:.4f}", f"{lat + rng.choice([0, 0, 0.0005, 0.0010]):.4f}"


def _generate_record(rng: random.Random, loaded: list, **changes: str) -> tuple:
    region, time, source, *halves = (
        rng.choice(loaded) if rng.random() < 0.3 else _generate_trip(rng)
    )
    points = [
        None if None in pair else "POINT ({} {})".format(*pair)
        for pair in (halves[:2], halves[2:])
    ]
    if rng.random() < 0.08:
        points[0] = rng.choice(
            [*MALFORMED_POINTS, f"POINT (7.{'5' * 60} 45.{'1' * 60})"]
        )
    values = region, *points, time and f"{time:%Y-%m-%d %H:%M:%S}", source
    return tuple({**dict(zip(RECORD_FIELDS, values)), **changes}.values())


def _generate_files(rng: random.Random, loaded: list) -> dict[int, list]:
    sizes = {-4: 30, 2: 400, 9: 120, 10: 60, 11: 1, 5_000_000_000: 80}
    files = {
        key: [_generate_record(rng, loaded) for _ in range(size)]
        for key, size in sizes.items()
    }
    for file_id, changes in enumerate(BAD_VALUES, 20):
        files[file_id] = [
            _generate_record(rng, loaded),
            *[_generate_record(rng, loaded, **changes)] * 2,
        ]
    files[40] = [files[9][0], ("much too long", *files[9][0][1:])]
    files[41] = files[42] = files[10]
    files[43] = files[10][::-1]
    files[44], files[45] = [(None, "", None, None, None)], [
        ("", None, None, None, None)
    ]
    return files


def _add_line_numbers(rng: random.Random, file_id: int, records: list) -> list:
    """Line numbers with gaps, which take the largest file through several chunks."""
    step = 700 if len(records) > 200 else 2
    numbers = sorted(rng.sample(range(1, step * len(records) + 1), len(records)))
    return [(file_id, number, *record) for number, record in zip(numbers, records)]


def _generate_arrival(rng: random.Random, file_id: int) -> tuple:
    name = rng.choice(
        ["feed.csv", "feed.csv", "zähler log.csv.csv", "feed.CSV", ".csv"]
    )
    return (
        file_id,
        name,
        BASE_TIMESTAMPS[2] + timedelta(microseconds=rng.choice([0, 0, 999_999])),
    )


def _generate_attempts(rng: random.Random, file_ids: list) -> list:
    attempts = [
        (
            attempt_id,
            rng.choice(file_ids),
            rng.choice(
                ["chunk", "load_trips", "load_counts", "load_counts", "LOAD_COUNTS"]
            ),
            rng.randint(1, 4),
            BASE_TIMESTAMPS[2]
            + timedelta(seconds=rng.choice([-5, 3600, 3600.000001, 3601, 9000, 9000])),
            rng.choice([None, 0.25, 12.5]),
            rng.choice(["success", "failed", "running"]),
            rng.choice([None, "", "made-up error\nline 2"]),
        )
        for attempt_id in range(90)
    ]
    return attempts + attempts[::3]


def _generate_bucket_rows(rng: random.Random, loaded: list) -> list:
    def line(record: tuple) -> str:
        fields = [(value or "").replace("\n", " ") for value in record]
        quoted = ['"{}"'.format(field.replace('"', '""')) for field in fields]
        return ",".join(quoted if rng.random() < 0.7 else fields)

    damaged = [
        "",
        "\r",
        HEADER,
        'a,"cut off',
        'a"b,c',
        '"a"b',
        "a,b",
        ",,,,",
        ",,,,,",
        '"NA",n/a',
    ]
    headers = {
        "consume/a.csv": HEADER,
        "consume/a/zähler log.csv": f"\ufeff{HEADER}\r",
        "consume/_100% [x]+.csv": '"datasource","origin_coord",destination_coord,datetime,"region"',
        "consume/B.csv": "region,origin_coord,destination_coord,datetime,region,note",
        "consume/no header 10:30.csv": None,
        "consume/empty header.csv": "",
        "consume/broken header.csv": 'region,"origin',
        "consume/partial.csv.tmp": HEADER,
        "done/old.csv": HEADER,
    }
    rows = [("consume/header only.csv", 1, HEADER)]
    for key, header in headers.items():
        records = [
            _generate_record(rng, loaded, **changes)
            for changes in [{}] * 60 + BAD_VALUES
        ]
        body = [*map(line, records), *damaged, '"' + 'x""' * 5_000 + '"']
        rows += [(key, 2 * index + 2, text) for index, text in enumerate(body)]
        rows += [] if header is None else [(key, 1, header)]
    return rows


def _generate_weekly_counts(rng: random.Random, size: int) -> list:
    choices = (
        ["Aster", "Brême", "Ghost", None],
        [1, 13, 53, None],
        [0, 1, 2, 2_000_000_000, None],
    )
    return [tuple(map(rng.choice, choices)) for _ in range(size)]


def _generate_bounding_boxes() -> list:
    infinity = float("inf")
    boxes = [
        ("city", "Aster", 7.4, 44.9, 7.6, 45.1),
        ("city", "Brême", 7.55, 45.0, 7.7, 45.2),
        ("city", "Brême", -0.1, -38.1, 0.1, -37.9),
        ("city", None, -1.0, -1.0, 1.0, 1.0),
        ("district", "Aster", 7.5, 45.0, 7.5, 45.0),
        ("district", "Aster", 7.5, 45.0, 7.56, 45.03),
        ("district", None, 179.0, 9.0, 180.0, 90.0),
        ("district", "Aster", 7.6, 45.1, 7.4, 44.9),
        ("district", "Aster", 7.4, 44.9, None, 45.1),
        ("custom", None, -180.0, -90.0, 180.0, 90.0),
        ("custom", None, -infinity, -infinity, infinity, infinity),
        ("custom", None, 180.5, -1.0, 200.0, 1.0),
        (None, None, -0.0, -0.0, 0.0, 0.0),
    ]
    return [(area_id, None, *box) for area_id, box in enumerate(boxes, 1)]


def _add_random_ids(rng: random.Random, rows: list, highest: int) -> list:
    return [
        (key, *row) for key, row in zip(rng.sample(range(-9, highest), len(rows)), rows)
    ]
