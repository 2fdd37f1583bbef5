"""Discovery and lookup of predefined queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from visitweave import queries

Query = Callable[[SparkSession, str], DataFrame]


@cache
def all_queries() -> dict[str, Query]:
    """Return this package's public functions that take `(spark, data_dir)`, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, prefix=f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and function.__module__ == module.name
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
