"""Small input tables covering edge cases. All values, including the malformed strings, are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_DATE = pa.date32()
_STAMP = pa.timestamp("us")
_MEMBER_COLUMNS = {
    "member_id": _LONG,
    "site_id": _LONG,
    "member_rating": _INT,
    **dict.fromkeys(
        ["optin_time", "confirm_time", "last_changed", "unsub_time"], _DATE
    ),
    **dict.fromkeys(["country_code", "signup_source", "notes"], _TEXT),
}
_TRAFFIC_COLUMNS = {
    "site_id": _LONG,
    "date_hour": _TEXT,
    **dict.fromkeys(["page_views", "organic_searches", "sessions"], _LONG),
    "received_at": _STAMP,
}
TABLE_COLUMNS = {
    "sites": {
        "site_id": _LONG,
        "site_name": _TEXT,
        "calendar_code": _TEXT,
        "created_on": _DATE,
    },
    "optins": _MEMBER_COLUMNS,
    "optin_changes": {
        "change_id": _LONG,
        "batch_no": _INT,
        "changed_at": _STAMP,
        "is_deleted": pa.bool_(),
        **_MEMBER_COLUMNS,
    },
    "traffic_hourly": _TRAFFIC_COLUMNS,
    "traffic_revisions": {"revision_id": _LONG, **_TRAFFIC_COLUMNS},
    "revenue_weekly": {
        "site_id": _LONG,
        "purchased_at": _DATE,
        "revenue": pa.float64(),
    },
    "promotions": {
        "promo_id": _LONG,
        "site_id": _LONG,
        **dict.fromkeys(["title", "start_text", "end_text", "run_for"], _TEXT),
    },
    "kpi_readings": {
        "site_id": _LONG,
        "metric": _TEXT,
        "observed_on": _DATE,
        "reading": pa.float64(),
    },
    "undated_series": {
        "series_id": _LONG,
        "site_id": _LONG,
        "amounts": pa.list_(_LONG),
    },
    "holiday_calendars": {
        "calendar_code": _TEXT,
        "holiday_date": _DATE,
        "holiday_name": _TEXT,
    },
    "events": {
        "event_id": _LONG,
        "ts": _STAMP,
        "event_type": _TEXT,
        "value": pa.float64(),
        "user_id": _LONG,
    },
}

INVALID_HOURS = [
    *(
        None,
        "",
        "(other)",
        "2019050824",
        "2019023013",
        "2019130100",
        "2019010000",
        "0000010100",
    ),
    *("20190508", "201905081200", "２０１９０５０８１２", "+201905081", "2019.05081"),
]


def write_table(data_dir: Path, name: str, rows: list[tuple]) -> None:
    """Append one Parquet file to a table. Omitted trailing values in a row are written as null."""
    columns = TABLE_COLUMNS[name]
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    pq.write_table(table, table_dir / ".arriving")
    (table_dir / ".arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate some of the early rows, leaving the exact patterns at the end of the list intact."""
    return rows + rng.choices(rows[: len(rows) // 3], k=len(rows) // 20) + [rows[0]] * 9


def _make_traffic_row(
    rng: random.Random, site_id: int, day: date, hour: int, *measures: int | None
) -> tuple:
    hour_start = datetime(day.year, day.month, day.day, hour)
    date_hour = hour_start.strftime(
        rng.choice(["%Y%m%d%H", "%Y%m%d%H", "%Y-%m-%d %H", " %Y/%m/%d-%Hh\n"])
    )
    delay = rng.choice(
        [
            timedelta(hours=1),
            timedelta(hours=72 - hour),
            timedelta(hours=72 - hour, microseconds=-1),
        ]
    )
    return (site_id, date_hour, *measures, hour_start + delay)


def _generate_measures(rng: random.Random) -> list[int | None]:
    return [
        rng.choices([None, -1, rng.randint(0, 60)], [1, 1, 60])[0] for _ in range(3)
    ]


def _generate_promotions(rng: random.Random) -> list[tuple]:
    dates = [
        None,
        "2019",
        "2019-12",
        " 2019-11-30 ",
        "2019-12-24",
        "2020-01-31",
        "2018-05",
    ]
    dates += ["", "2019-13", "2019-02-30", "19-7-4", "2019-12\n", "\t2019"]
    durations = [
        None,
        "0 days",
        "6 weeks",
        " 1 MONTH ",
        "1 quarter",
        "999 years",
        "",
        "1000 days",
        "2  days",
        "week",
    ]
    end_dates = dates + [None] * len(dates)
    return [
        (
            promo_id,
            rng.choice([0, 1, 4, 7, 50]),
            None,
            rng.choice(dates),
            rng.choice(end_dates),
            rng.choice(durations),
        )
        for promo_id in range(120)
    ] + [
        (200, 5, None, "2019-12-10", None, "3 days"),
        (201, 5, None, "2020-01-05", "2019-11-20", "soon"),
    ]
