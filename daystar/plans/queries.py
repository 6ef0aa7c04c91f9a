"""Index of the named warehouse queries, for tools that pick one by name.

Every query is a function ``(spark, folder) -> DataFrame`` defined in one of
the plan modules; this module only finds it.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "daystar.plans.dimension_queries",
    "daystar.plans.landing_queries",
    "daystar.plans.page_loads",
    "daystar.plans.request_extracts",
    "daystar.plans.request_reports",
    "daystar.plans.request_star",
    "daystar.plans.stream_queries",
)


def by_name(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The query function called ``name``."""
    for module in QUERY_MODULES:
        fn = getattr(import_module(module), name, None)
        if fn is not None and name in getattr(import_module(module), "__all__", ()):
            return fn
    raise KeyError(f"no query named {name!r}")


def names() -> list[str]:
    """Names of all queries."""
    return sorted(n for m in QUERY_MODULES for n in import_module(m).__all__)
