"""Registry of built-in queries and jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from spark_explain.jobs import classifiers, extremes, ingest, pitfalls, wages
from spark_explain.queries import (
    attribution,
    distributions,
    encoding,
    evaluation,
    explaining,
    feed,
    fitting,
    importance,
    loading,
    mllib_models,
    splitting,
    stability,
    what_if,
)

JOB_MODULES = (ingest, wages, classifiers, extremes, pitfalls)
QUERY_MODULES = (
    loading,
    splitting,
    encoding,
    fitting,
    evaluation,
    stability,
    importance,
    explaining,
    attribution,
    distributions,
    what_if,
    mllib_models,
    feed,
)


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [param.name for param in parameters if param.default is param.empty]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions defined in the query and job modules, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES + QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_query(function)
    }
