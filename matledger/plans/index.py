"""Look up the built-in queries and their SQL by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from matledger import plans

Query = Callable[[SparkSession, str], DataFrame]

_USES_DIRECTIVE = "-- uses:"


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each subpackage's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"{package}.queries")
        for package in _list_subject_packages()
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    return name in _load_sql_files()


def get_sql(name: str) -> str:
    """Return a query's SQL with its dependencies inlined as CTEs.

    A first line of ``-- uses: a, b AS c`` exposes the files ``a`` and ``b`` as the CTEs ``a`` and
    ``c``. Each CTE is visible to the query and to the files listed after it on that line.
    """
    sql = _load_sql_files()[name]
    if not sql.startswith(_USES_DIRECTIVE):
        return sql
    directive, _, body = sql.partition("\n")
    dependencies = [
        entry.split() for entry in directive.removeprefix(_USES_DIRECTIVE).split(",")
    ]
    ctes = ",\n".join(
        f"{tokens[-1]} AS (\n{get_sql(tokens[0])})" for tokens in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"


def _list_subject_packages() -> list[str]:
    modules = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    return [module.name for module in modules if module.ispkg]


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _list_subject_packages()
        for file in resources.files(package).iterdir()
        if file.name.endswith(".sql")
    }
