"""Synthetic test data. Invalid rows and malformed lines are intentional."""

import io
import math
import random
import zipfile
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stargauge.session import create_local_df
from stargauge.sources import schemas

SCHEMAS = {
    "ratings": schemas.RATINGS,
    "movies": schemas.CATALOGUE,
    "rating_lines": schemas.LINES,
    "movie_lines": schemas.LINES,
    "rating_archives": schemas.ARCHIVES,
    "rating_feed": schemas.FEED,
    "score_requests": schemas.REQUESTS,
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
HOT_USER, HOT_ITEM = 3, 7
USER_IDS = [-5, 0, *range(1, 60), 2**40, 2**63 - 1]
ITEM_IDS = [-2, 0, *range(1, 90), 2**35]
RATING_VALUES = [0.5, 1, 2, 2.5, 3, 3, 3.5, 4, 4, 4, 4.5, 5, 5]
INVALID_RATING_VALUES = [None, math.nan, math.inf, -math.inf, -1, 0, 3.7, 10]
GENRES = [
    None,
    "",
    "|",
    "Drama",
    "drama",
    " Drama |Comedy",
    "Comedy|Drama|Drama",
    "ÉPIC||épic",
    "Z",
]
TITLES = [
    None,
    "",
    "Quay (1995)",
    "Quay (1995)  ",
    "Tide (2001)\u2028",
    "(1999) Fog",
    'É, "x" (１９９９)',
]
BAD_RATING_LINES = [
    "",
    "   ",
    "\t",
    "user::item::rating::time",
    "1::2::3",
    "1::2::3::4::5",
    "1:::2::3::4",
    "1::2::3,5::4",
    "1::2::3.::4",
    "1::2::NA::4",
    "-1::2::3::4",
    '"1::2::3::4',
    "１::2::3::4",
    "1::2::3::4\u2028",
    "1::2::3::4\u0085",
    "\u00a01::2::3::4",
    "1::2::3::12345678901",
    "1234567890123456789::2::3::4",
]
EDGE_CASE_ITEM_LINES = [
    "",
    " ",
    "x::a",
    "5",
    "6::only",
    " 007 ::a: b::c::d",
    "8:::x:::",
    "９::a::b",
    "-2::a::b",
]


def create_ratings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(user, item, rating)`` tuples with an optional timestamp."""
    return create_local_df(spark, [(*row, None)[:4] for row in rows], schemas.RATINGS)


def zipped(
    members: Mapping[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Return the bytes of a zip archive containing the given text members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def write_dataset(folder: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write every table as Parquet and return the folder. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        fields = dict(field.split() for field in schema.split(", "))
        records = [dict(zip(fields, row, strict=True)) for row in tables.get(name, [])]
        arrow_schema = pa.schema(
            {field: ARROW_TYPES[dtype] for field, dtype in fields.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), folder / f"{name}.parquet"
        )
    return str(folder)


def odd() -> dict[str, list[tuple]]:
    """Generate tables with item and user skew, many duplicates and every kind of invalid input."""
    rng = random.Random(11)
    ratings = _history(rng)
    feed = _generate_feed(rng)
    return {
        "ratings": ratings,
        "movies": [
            (item, rng.choice(TITLES), rng.choice(GENRES)) for item in ITEM_IDS[:-8]
        ]
        + [(900, "Unrated (2020)", "Novel|Drama"), (901, None, None)],
        "rating_lines": _add_line_numbers(_generate_rating_lines(rng, ratings))
        + [("only bad.dat", 1, "junk")],
        "movie_lines": _add_line_numbers(_generate_item_lines(rng)),
        "rating_feed": feed,
        "score_requests": _generate_requests(rng, feed),
    }


def _generate_rating(rng: random.Random) -> float | None:
    return rng.choice(INVALID_RATING_VALUES if rng.random() < 0.08 else RATING_VALUES)


def _generate_user_item_pair(
    rng: random.Random, cold_start_ids: tuple[int, ...] = ()
) -> tuple[int, int]:
    users = [*USER_IDS, *cold_start_ids * 3]
    items = [*ITEM_IDS, *ITEM_IDS[:12] * 6, *cold_start_ids * 3]
    user = HOT_USER if rng.random() < 0.33 else rng.choice(users)
    item = HOT_ITEM if rng.random() < 0.33 else rng.choice(items)
    return user, item


def _history(rng: random.Random) -> list[tuple]:
    before_epoch = datetime(1969, 12, 31, 23, 30, tzinfo=UTC)
    edge_cases = [None, before_epoch, NEW_YEAR - timedelta(days=365, hours=1)]
    timestamps = [
        NEW_YEAR - timedelta(hours=rng.randrange(1, 30_000)) for _ in range(40)
    ] + edge_cases
    rows = [
        (*_generate_user_item_pair(rng), _generate_rating(rng), rng.choice(timestamps))
        for _ in range(1200)
    ]
    duplicates = [(HOT_USER, HOT_ITEM, 4.0, None)] * 600
    isolated_component = [
        (200 + i, 300 - i - offset, 2.0, None) for i in range(6) for offset in (0, 1)
    ]
    null_rating_rows = [(777, 777, None, None)]
    return rows + rows[:30] + duplicates + isolated_component + null_rating_rows


def _generate_feed(rng: random.Random) -> list[tuple]:
    delays = [timedelta(hours=hours) for hours in (-2, 0, 0, 0, 1, 24, 25, 400)]
    events = []
    for event_id in rng.sample(range(10_000), 300):
        received_at = NEW_YEAR + timedelta(hours=rng.randrange(0, 400, 4))
        rated_at = None if rng.random() < 0.1 else received_at - rng.choice(delays)
        events.append(
            (
                event_id,
                *_generate_user_item_pair(rng, (777, 900, 901, 902)),
                _generate_rating(rng),
                rated_at,
                received_at,
            )
        )
    extreme_timestamp_events = [
        (10_000 + year, HOT_USER, 1, 2.0, datetime(year, 10, 10, tzinfo=UTC), NEW_YEAR)
        for year in (1, 1582, 9999)
    ]
    return events + rng.sample(events, 40) + events[:1] * 100 + extreme_timestamp_events


def _generate_requests(rng: random.Random, feed: list[tuple]) -> list[tuple]:
    lead_times = [
        timedelta(hours=h, microseconds=us) for h in (0, 5, 24) for us in (-1, 0, 1)
    ]
    feed_requests = [
        (user, item, ts - rng.choice(lead_times))
        for _, user, item, _, _, ts in feed[:150]
    ]
    null_key_requests = [(None, HOT_ITEM, NEW_YEAR)] * 70 + [
        (1, None, NEW_YEAR),
        (None, None, NEW_YEAR),
    ]
    return [
        (request_id, *request)
        for request_id, request in enumerate(feed_requests + null_key_requests)
    ]


def _generate_rating_lines(rng: random.Random, history: list[tuple]) -> list[str]:
    def generate_line(user: int, item: int, epoch_seconds: int) -> str:
        return f"{user}::{item}::{rng.choice(RATING_VALUES)}::{epoch_seconds}"

    new_lines = [
        generate_line(
            *_generate_user_item_pair(rng, (900, 902)), rng.randrange(2 * 10**9)
        )
        for _ in range(500)
    ]
    updates = [
        generate_line(user, item, int(rated_at.timestamp()) + rng.choice([-1, 0, 0, 1]))
        for user, item, _, rated_at in history[:200]
        if rated_at
    ]
    edge_cases = ["  0001::02::03.50::0  ", "1::2::99.125::9999999999"]
    lines = new_lines + updates + new_lines[:1] * 200 + edge_cases + BAD_RATING_LINES
    return rng.sample(lines, len(lines))


def _generate_item_lines(rng: random.Random) -> list[str]:
    field_values = [ITEM_IDS[1:70] + [900, 902], TITLES[1:], GENRES[1:]]
    lines = [
        "::".join(str(rng.choice(values)) for values in field_values)
        for _ in range(120)
    ]
    return lines + EDGE_CASE_ITEM_LINES


def _add_line_numbers(lines: list[str]) -> list[tuple]:
    lines_per_file = len(lines) // 3 + 1
    rows = [
        (f"part-{i // lines_per_file}.dat", i % lines_per_file + 1, line)
        for i, line in enumerate(lines)
    ]
    return rows[::-1]
