"""Query lookup by name, for the CLI and callers that select queries at runtime."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stargauge.queries import (
    effects,
    evaluation,
    jobs,
    loading,
    profiles,
    recommendations,
    splits,
    streams,
    structure,
    tuning,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    jobs,
    loading,
    splits,
    effects,
    profiles,
    tuning,
    evaluation,
    recommendations,
    structure,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
