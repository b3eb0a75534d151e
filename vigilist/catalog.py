"""Catalog of named queries and the DuckDB reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "vigilist.plans.sync",
    "vigilist.plans.impact",
    "vigilist.plans.quality",
    "vigilist.plans.screening",
    "vigilist.plans.networks",
    "vigilist.plans.learning",
    "vigilist.streaming",
    "vigilist.plans.steps",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"{package}.queries") for package in QUERY_PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dirs = [resources.files(package) / "sql" for package in QUERY_PACKAGES]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return a SQL file's transitive dependencies in topological order."""
    header = re.search(r"^-- uses: (.*)$", _load_sql_files()[name], re.MULTILINE)
    direct_deps = header[1].split(", ") if header else []
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in [*_resolve_dependencies(direct_dep), direct_dep]
        )
    )


def expected_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none.

    The SQL reads from views named after the input tables. Dependencies listed in a file's
    ``-- uses:`` header are included as CTEs.
    """
    sql_files = _load_sql_files()
    if name not in sql_files:
        return None
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_files[cte_name]})"
        for cte_name in [*_resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
