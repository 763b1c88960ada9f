"""Registry of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from seriesloom.plans import (
    calendars,
    combined,
    events,
    forecasts,
    optins,
    promotions,
    recipes,
    revenue,
    stored,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    optins,
    traffic,
    events,
    revenue,
    combined,
    forecasts,
    calendars,
    promotions,
    stored,
    recipes,
)


def named_queries() -> dict[str, Query]:
    """Return the query modules' public functions with signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
