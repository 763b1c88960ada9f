from bisect import bisect_right
from datetime import date, datetime

import pytest

import seriesloom as sl
from seriesloom.functions.clock import DATE, TIMESTAMP_LTZ, TIMESTAMP_NTZ

# Maps each period to a predicate that checks whether a date is the start of a bucket.
BUCKET_START_PREDICATES = {
    "day": lambda dt: True,
    "10 days": lambda dt: dt.day in (1, 11, 21, 31),
    "week": lambda dt: dt.isoweekday() == 7,
    "2 weeks": lambda dt: (dt - date(1970, 1, 4)).days % 14 == 0,
    "month": lambda dt: dt.day == 1,
    "quarter": lambda dt: dt.day == 1 and dt.month % 3 == 1,
    "5 months": lambda dt: dt.day == 1 and dt.month in (1, 6, 11),
    "year": lambda dt: (dt.month, dt.day) == (1, 1),
    "2 years": lambda dt: (dt.month, dt.day) == (1, 1) and dt.year % 2 == 0,
}


def reference_bucket_labels(timestamp, boundaries):
    index = bisect_right(boundaries, timestamp)
    start = boundaries[index - 1]
    next_start = boundaries[index]
    ceiling = (
        start if isinstance(timestamp, datetime) and timestamp == start else next_start
    )
    return (
        timestamp,
        start,
        ceiling,
        start if timestamp - start < next_start - timestamp else next_start,
    )


@pytest.mark.parametrize(
    ("by", "dtype", "options"),
    [
        ("hour", DATE, {}),
        ("45 days", DATE, {}),
        ("25 hours", TIMESTAMP_LTZ, {}),
        ("day", DATE, {"label": "nearest"}),
        ("week", DATE, {"week_start": "Monday"}),
    ],
)
def test_time_bucket_rejects_invalid_arguments(spark, by, dtype, options):
    with pytest.raises(ValueError):
        sl.time_bucket("t", by, dtype, **options)
