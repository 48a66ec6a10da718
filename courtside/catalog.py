"""Discover the library's queries by name and load their equivalent SQL."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame

PACKAGES = ("plans", "ingest", "reports", "quality", "analysis", "streaming", "models")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's `queries` module by name. Each takes a SparkSession and a folder."""
    modules = [import_module(f"courtside.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_equivalent_sql() -> dict[str, str]:
    """Return DuckDB SQL for each query that has an exact equivalent. The SQL favours readability over scalability."""
    return {
        name: build_sql_with_views(f"SELECT * FROM {name}")
        for name in discover_queries()
        if name in _load_views()
    }


def build_sql_with_views(query: str) -> str:
    """Prepend the views that `query` depends on as CTEs, so the DuckDB statement needs only the base tables.

    Each file in a package's `sql` folder defines a view of the same name, which may reference tables and other views.
    """
    ctes = ",\n".join(
        f"{view} AS (\n{_load_views()[view]})"
        for view in dict.fromkeys(_resolve_view_dependencies(query))
    )
    return f"WITH {ctes}\n{query}" if ctes else query


def _resolve_view_dependencies(query: str) -> list[str]:
    referenced_views = [
        name
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", query)
        if name in _load_views()
    ]
    return [
        view
        for name in referenced_views
        for view in (*_resolve_view_dependencies(_load_views()[name]), name)
    ]


@cache
def _load_views() -> dict[str, str]:
    folders = (resources.files(f"courtside.{package}") / "sql" for package in PACKAGES)
    files = (file for folder in folders if folder.is_dir() for file in folder.iterdir())
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
