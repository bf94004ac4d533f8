"""Registry of shop queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowtide.shop import (
    insights,
    listings,
    live,
    loading,
    messages,
    records,
    replica,
    schemas,
    source,
    upkeep,
)

_MODULES = (
    insights,
    listings,
    live,
    loading,
    messages,
    records,
    replica,
    schemas,
    source,
    upkeep,
)


def queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
