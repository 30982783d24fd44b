"""Discovery of the named queries and their SQL definitions."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

_PLANS_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query subpackages, keyed by name."""
    subpackages = (
        module_info.name
        for module_info in pkgutil.iter_modules([str(_PLANS_DIR)])
        if module_info.ispkg
    )
    modules = [
        importlib.import_module(f"{__package__}.{subpackage}")
        for subpackage in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_sql_files() -> dict[str, Path]:
    """Return the path of every query and intermediate relation defined in SQL, keyed by name."""
    return {path.stem: path for path in _PLANS_DIR.glob("*/*.sql")}


def build_sql_definition(name: str) -> str:
    """Build one DuckDB statement for ``name``, with its ``uses`` dependencies included as CTEs."""
    sql_files, ctes = discover_sql_files(), {}

    def add_cte(relation: str) -> None:
        sql = sql_files[relation].read_text(encoding="utf-8")
        for uses_line in _USES_PATTERN.findall(sql):
            for dependency in uses_line.split(", "):
                add_cte(dependency)
        ctes.setdefault(relation, f"{relation} AS MATERIALIZED (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def build_sql_definitions() -> dict[str, str]:
    """Build the DuckDB statement for every query that has a SQL definition, keyed by name."""
    return {
        name: build_sql_definition(name)
        for name in sorted(discover_queries().keys() & discover_sql_files().keys())
    }
