"""Registry of built-in queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from casemill.plans import (
    analysis,
    estimates,
    exploration,
    files,
    loading,
    modelling,
    quality,
    streams,
    updates,
)

QUERY_MODULES = (
    loading,
    files,
    exploration,
    quality,
    updates,
    streams,
    analysis,
    estimates,
    modelling,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
