"""Catalog of built-in queries: the ``(spark, data_dir)`` functions in each ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "jobs",
    "plans",
    "checks",
    "sources",
    "analysis",
    "revisions",
    "streaming",
    "learning",
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    queries = {}
    for package in PACKAGES:
        module = import_module(f"ledgergate.{package}.queries")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                queries[name] = member
    return queries
