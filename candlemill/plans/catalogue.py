"""Registry of predefined queries by name, for the CLI and for callers that run every query."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from candlemill.plans import (
    histories,
    index,
    indicators,
    intraday,
    lake,
    live,
    market,
    messages,
    models,
    quality,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    histories,
    messages,
    lake,
    index,
    indicators,
    intraday,
    quality,
    market,
    live,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has no SQL equivalent."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )
