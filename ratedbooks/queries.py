"""Discovery of the library's queries by name.

A *query* is a public function that requires only ``spark`` and ``source`` and returns a DataFrame.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = (
    "jobs",
    "plans",
    "quality",
    "history",
    "portfolio",
    "models",
    "streaming",
    "inspection",
)


def all_queries() -> dict[str, Query]:
    """Return all query functions keyed by name, in package order."""
    queries = {}
    for package in (importlib.import_module(f"ratedbooks.{name}") for name in PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if _is_query(member) and member.__module__ == module_info.name:
                    queries[name] = member
    return queries


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "source"]
