"""Discover the named queries and their reference SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordertide.plans import (
    customers,
    ingestion,
    live,
    predictions,
    products,
    quality,
    reports,
    storage,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingestion,
    reports,
    live,
    storage,
    trends,
    customers,
    products,
    quality,
    predictions,
)


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
