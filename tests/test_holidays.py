import pytest

import seriesloom as sl
from seriesloom.plans.calendars import holiday_signature, holiday_signature_worldwide


def test_rejects_unknown_calendar(spark):
    with pytest.raises(ValueError, match="unknown calendar"):
        sl.holiday_calendar(spark, "2011", calendar="moon")
