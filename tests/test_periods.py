import pytest

from seriesloom.functions.periods import Period, DateSpan, offset_date


@pytest.mark.parametrize(
    ("text", "size", "unit"),
    [
        ("day", 1, "day"),
        ("6 weeks", 42, "day"),
        (" Quarter ", 3, "month"),
        ("2 hours", 7200, "second"),
    ],
)
def test_normalizes_periods_to_base_units(text, size, unit):
    assert (Period.of(text).size, Period.of(text).base_unit) == (size, unit)


@pytest.mark.parametrize("text", ["", "soon", "-1 day", "1.5 days", "3"])
def test_rejects_malformed_periods(text):
    with pytest.raises(ValueError, match="not a period"):
        Period.of(text)


def test_rejects_zero_length_step():
    with pytest.raises(ValueError, match="at least one day"):
        Period.step("0 days")


@pytest.mark.parametrize(
    "text", ["19-7-4", "2019-13", "2019-02-30", "2019-00", "December"]
)
def test_rejects_malformed_dates(text):
    with pytest.raises(ValueError):
        DateSpan.of(text)
