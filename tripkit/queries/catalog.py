"""Catalog for looking up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tripkit.queries import (
    areas,
    averages,
    datasources,
    demand,
    geocoding,
    landing,
    loading,
    marts,
    network,
    predictions,
    resampling,
    rides,
    routes,
    streams,
    upkeep,
)

QUERY_MODULES = (
    loading,
    landing,
    geocoding,
    marts,
    upkeep,
    averages,
    datasources,
    demand,
    routes,
    areas,
    rides,
    network,
    predictions,
    resampling,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the reference SQL for ``query``, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
