"""Registry of named queries: functions that take ``(spark, data_dir)`` and return a DataFrame."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stationlake import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]

_queries: dict[str, Query] = {}


def named_query(query: Query) -> Query:
    """Register a query under its function name so that the CLI can run it."""
    _queries[query.__name__] = query
    return query


def get_named_queries() -> dict[str, Query]:
    """Discover and return all named queries, sorted by name."""
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_queries.items()))
