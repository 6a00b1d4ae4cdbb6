"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playmart.queries import (
    checks,
    dimensions,
    facts,
    feed,
    loads,
    staging,
    streams,
    traffic,
    upkeep,
    videos,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    staging,
    dimensions,
    facts,
    loads,
    streams,
    upkeep,
    checks,
    feed,
    traffic,
    videos,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
