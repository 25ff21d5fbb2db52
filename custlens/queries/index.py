"""Registry of the predefined queries, used by the CLI to look them up by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from custlens.queries import (
    campaigns,
    clusters,
    customers,
    estimates,
    lines,
    reports,
    retention,
    streams,
    updates,
    value,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    reports,
    lines,
    customers,
    retention,
    value,
    clusters,
    campaigns,
    updates,
    streams,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and not name.startswith("_")
    }
