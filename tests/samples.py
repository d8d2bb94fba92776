"""Builders for small input tables. All names and malformed lines are synthetic test data."""

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from scoreloom.functions.clock import (
    CALENDAR_FIRST_MS,
    CALENDAR_LAST_MS,
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    midnight_ms,
)
from scoreloom.sources.tables import SCHEMAS

INT64_MAX = 2**63 - 1
INT64_MIN = -(2**63)
FIRST_DAY = dt.date(2024, 2, 26)
T0 = midnight_ms(FIRST_DAY)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}

_USERS = [
    "ada",
    "ada",
    "ada",
    "Ada",
    " ada",
    "",
    '"bo"',
    "\xe9",
    "e\N{COMBINING ACUTE ACCENT}",
    "x" * 300,
    None,
]
_USERS += [
    "\N{ZERO WIDTH NO-BREAK SPACE}cy",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
    "di",
    "ed",
    "flo",
    "gus",
]
_TEAMS = [
    "Owls",
    "Owls",
    "Owls",
    "owls",
    "",
    "Yaks\t",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
    None,
]
_SCORES = [0, 1, 1, 2, 5, 5, 30, -7, 400, 999, -1500, 2600, 2**33, -(2**33), None]
_BAD_TIMESTAMPS = [None, -1, 0, 1, 2, INT64_MIN, INT64_MAX]
_BAD_TIMESTAMPS += [CALENDAR_FIRST_MS - 1, CALENDAR_LAST_MS, CALENDAR_LAST_MS + 1]
_BOUNDARY_OFFSETS_MS = [
    0,
    0,
    1,
    MINUTE_MS - 1,
    MINUTE_MS,
    5 * MINUTE_MS,
    10 * MINUTE_MS + 1,
    -1,
    -MINUTE_MS,
    -5 * MINUTE_MS,
]
_DELAYS = [
    0,
    0,
    0,
    1,
    -1,
    HOUR_MS,
    3 * HOUR_MS - 1,
    3 * HOUR_MS,
    DAY_MS,
    2 * DAY_MS,
    7 * DAY_MS,
    7 * DAY_MS + 1,
]
_BAD_NUMBERS = [
    "",
    "7.5",
    "1e3",
    "0x1F",
    "1_0",
    "+",
    "--1",
    "5\x1f",
    "\N{ARABIC-INDIC DIGIT FIVE}",
    str(INT64_MAX + 1),
]
_MALFORMED_DATETIMES = ["", "2023-02-29 00:00:00.000", "2024-1-1 0:0:0.0"]
_PADDING = ["", "", "", "", " ", "\t", "\xa0", "\N{IDEOGRAPHIC SPACE}", "\x85 "]
_LAYOUTS = [(",", 5), (";", 5), ("||", 6), (".", 4), (";", 5), ("\\E", 4), (",", 4)]
_LAYOUTS += [("", 5), (None, 5), (",", 3), (",", None)]


def to_datetime(ms: int, micros: int = 0) -> dt.datetime:
    """Convert epoch milliseconds, plus optional microseconds, to a UTC datetime."""
    return dt.datetime.fromtimestamp(0, dt.UTC) + dt.timedelta(
        milliseconds=ms, microseconds=micros
    )


def day(offset: int) -> dt.date:
    """Return the date `offset` days after `FIRST_DAY`, the date of `T0`."""
    return FIRST_DAY + dt.timedelta(days=offset)


def make_event(user="ada", team="Owls", score=1, time=T0, arrival=None) -> tuple:
    """Build a `game_events` row. The arrival time defaults to the event time."""
    return user, team, score, time, to_datetime(time if arrival is None else arrival)


def make_log_row(
    user="ada", team="Owls", score=1, time=T0, batch=0, file="a.txt"
) -> tuple:
    """Build a `game_lines` row."""
    return f"{user},{team},{score},{time},", day(batch), file


def make_input_df(spark, table_name: str, rows: list):
    """Create a DataFrame from `rows` using the schema of input table `table_name`."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_arrow_table(table_name: str, rows: list) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder: Path, **tables: list) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def make_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate tables with many nulls, duplicates, ties, unusual names, and timestamps at or near each boundary."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp_ms() -> int:
        return (
            T0
            + choice([0, 0, 1, 3, 7]) * DAY_MS
            + choice([0, 0, 1, 2, 23]) * HOUR_MS
            + choice(_BOUNDARY_OFFSETS_MS)
        )

    def random_event() -> tuple:
        event_ms = random_timestamp_ms()
        reported_ms = choice(_BAD_TIMESTAMPS) if rng.random() < 0.1 else event_ms
        team = choice(_TEAMS) if rng.random() < 0.8 else f"team{rng.randrange(12)}"
        return (
            choice(_USERS),
            team,
            choice(_SCORES),
            reported_ms,
            to_datetime(event_ms + choice(_DELAYS), choice([0, 0, 0, 999])),
        )

    def format_line(row: tuple, sep: str | None, num_fields: int | None) -> str | None:
        fields = [
            choice(_BAD_NUMBERS) if value is None or rng.random() < 0.02 else str(value)
            for value in row[:4]
        ]
        offset_ms = choice([0, 1, 15, 14 * 60, 14 * 60 + 15]) * MINUTE_MS
        local_time = to_datetime(
            random_timestamp_ms() if row[3] in _BAD_TIMESTAMPS else row[3] + offset_ms
        )
        formatted_time = choice(
            [f"{local_time:%Y-%m-%d %H:%M:%S.%f}"[:-3]] * 6 + _MALFORMED_DATETIMES
        )
        fields = (fields + [formatted_time] * 4)[: num_fields or 5]
        line = (sep or ",").join(
            choice(_PADDING) + field + choice(_PADDING) for field in fields
        )
        return (
            choice([None, "", "junk", line + ",", line[:9]])
            if rng.random() < 0.04
            else line
        )

    def with_duplicates(rows: list) -> list:
        return rows + rng.sample(rows, len(rows) // 8)

    events = with_duplicates([random_event() for _ in range(700)])
    for row in rng.sample(events, 60):
        for redelivery_delay in rng.sample(
            [
                to_datetime(DAY_MS),
                to_datetime(DAY_MS, 1),
                to_datetime(HOUR_MS),
                to_datetime(2 * DAY_MS),
                to_datetime(3 * DAY_MS),
            ],
            2,
        ):
            events.append((*row[:4], row[4] + (redelivery_delay - to_datetime(0))))
    lines = []
    for row in (random_event() for _ in range(600)):
        layout = choice(_LAYOUTS) if rng.random() < 0.08 else _LAYOUTS[0]
        lines.append(
            (
                format_line(row, *layout),
                day(choice([0, 1, 2, 4])),
                f"log{rng.randrange(12)}.txt",
            )
        )
    feed_lines = [
        (feed_id, format_line(random_event(), *layout))
        for feed_id, layout in enumerate(_LAYOUTS)
        for _ in range(20)
    ]
    period_bounds = [
        None,
        INT64_MIN,
        INT64_MAX,
        -DAY_MS,
        T0,
        T0 + MINUTE_MS,
        T0 + DAY_MS,
        T0 + 60 * DAY_MS,
        T0 - 60 * DAY_MS,
    ]
    window_sizes = [None, 0, -5, 7, HOUR_MS, INT64_MAX]
    return {
        "game_events": events,
        "game_lines": with_duplicates(lines),
        "feed_lines": with_duplicates(
            feed_lines + [(None, "a,b,1,2,"), (99, "a,b,1,2,"), (2, "a|||b||1||2||||")]
        ),
        "feed_layouts": [
            (feed_id, None, *layout) for feed_id, layout in enumerate(_LAYOUTS)
        ],
        "score_periods": [
            (
                period_id,
                None,
                choice(period_bounds),
                choice(period_bounds),
                choice(["team", "team", "Team", "user", None]),
                choice(window_sizes),
            )
            for period_id in range(60)
        ],
        "bonus_scores": with_duplicates(
            [(choice(_USERS[5:] + ["new"]), choice(_SCORES)) for _ in range(60)]
        ),
        "player_reviews": [
            (
                review_id,
                choice(_USERS[2:] + ["new"]),
                choice([True, False, None]),
                to_datetime(random_timestamp_ms()),
            )
            for review_id in rng.sample(range(1000), 150)
        ],
    }
