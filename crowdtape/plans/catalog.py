"""Discover named queries and load their DuckDB reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from crowdtape.plans import (
    daily,
    learning,
    loading,
    people,
    quality,
    scoring,
    steps,
    streams,
    symbols,
    tickers,
)

_QUERY_MODULES = (
    loading,
    scoring,
    daily,
    symbols,
    quality,
    tickers,
    people,
    learning,
    streams,
    steps,
)
_SQL_DIR = resources.files("crowdtape.plans") / "sql"


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def with_shared_definitions(statement: str) -> str:
    """Make a SQL statement self-contained by prepending the shared definitions (items, mentions, etc.)."""
    return f"{(_SQL_DIR / 'forum_definitions.sql').read_text('utf-8')}SELECT * FROM (\n{statement})"


def get_duckdb_sql(name: str) -> str:
    """Return the query's DuckDB reference SQL, which expects views named after the input tables."""
    return with_shared_definitions((_SQL_DIR / f"{name}.sql").read_text("utf-8"))
