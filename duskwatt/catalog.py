"""Registry of named queries that run against a data folder."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "operators",
    "functions",
    "audits",
    "reports",
    "changes",
    "streaming",
    "spatial",
    "learning",
    "matching",
)


def named_queries() -> dict[str, Query]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [import_module(f"duskwatt.{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
