import pytest

import seriesloom as sl


def test_make_grid_handles_empty_ranges_and_rejects_conflicting_arguments(spark):
    assert sl.make_grid(spark.range(1), "2011", length=0).isEmpty()
    assert sl.make_grid(spark.range(1), "2011", "2010").isEmpty()
    with pytest.raises(ValueError, match="not both"):
        sl.make_grid(spark.range(1), "2011", "2012", length=3)
