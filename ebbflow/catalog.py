"""Catalog of named queries: functions that take a SparkSession and a source directory and return a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "jobs",
    "lifecycle",
    "customers",
    "marketing",
    "sales",
    "audits",
    "feed",
    "estimates",
    "models",
    "streaming",
)

Query = Callable[..., DataFrame]


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_queries() -> dict[str, Query]:
    """Collect the query functions from every package's ``queries`` module."""
    modules = [import_module(f"ebbflow.{package}.queries") for package in PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }
