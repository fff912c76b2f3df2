"""Discover the predefined queries and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lapsewatch import queries

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query subpackages, keyed by name."""
    registry = {}
    for package in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if package.ispkg:
            module = importlib.import_module(package.name)
            registry |= {
                name: function
                for name, function in inspect.getmembers(module, inspect.isfunction)
                if function.__module__ == package.name and not name.startswith("_")
            }
    return registry
