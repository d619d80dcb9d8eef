"""Look up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carrel.queries import (
    access,
    catalog,
    circulation,
    fees,
    ingest,
    predictions,
    quality,
    replication,
    reviews,
    stand_ins,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    replication,
    quality,
    upkeep,
    fees,
    access,
    circulation,
    catalog,
    ingest,
    reviews,
    streams,
    predictions,
    stand_ins,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
