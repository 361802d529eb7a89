"""Discovery of built-in queries: the public functions in each package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from cardscope.sources.readers import Portfolio

PACKAGES = (
    "jobs",
    "plans",
    "operators",
    "sources",
    "incremental",
    "streaming",
    "quality",
    "analytics",
    "sketches",
    "models",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Each takes a session and a portfolio or a directory of Parquet tables."""
    modules = [import_module(f"cardscope.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def run_query(name: str, portfolio: Portfolio, **options) -> DataFrame:
    """Run the named query on a portfolio from any source, ignoring options the query does not accept."""
    query = discover_queries()[name]
    accepted_params = inspect.signature(query).parameters
    return query(
        portfolio.spark,
        portfolio,
        **{key: value for key, value in options.items() if key in accepted_params},
    )
