"""Discovery of named queries."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from skyledger import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every ``plans.<subpackage>.queries`` module, keyed by name."""
    subpackages = [info.name for info in iter_modules(plans.__path__) if info.ispkg]
    modules = [
        import_module(f"{plans.__name__}.{package}.queries") for package in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
