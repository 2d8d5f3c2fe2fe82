"""Registry for looking up queries and their reference SQL by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+) \}\}")


def _list_query_packages() -> list[Traversable]:
    entries = resources.files(__package__).iterdir()
    return sorted(
        (entry for entry in entries if (entry / "queries.py").is_file()), key=str
    )


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    modules = [
        import_module(f"{__package__}.{package.name}.queries")
        for package in _list_query_packages()
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@cache
def sql_files() -> dict[str, Traversable]:
    folders = [
        package / "sql"
        for package in _list_query_packages()
        if (package / "sql").is_dir()
    ]
    return {
        file.name.removesuffix(".sql"): file
        for folder in folders
        for file in folder.iterdir()
    }


def load_sql(name: str) -> str:
    """Load the DuckDB statement in ``<name>.sql``, inlining ``{{ other }}`` files as subqueries."""
    template = sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql(match[1])})", template)
