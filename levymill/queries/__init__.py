"""Named queries over a directory of Parquet tables, grouped into modules by topic.

Every public function in a query module takes ``(spark, data_dir)`` and returns a ``DataFrame``.
Queries that write tables also take ``out``, which defaults to a scratch folder in the shared folder.

Most queries have a ``.sql`` file of the same name with a reference implementation in plain DuckDB
SQL. The reference SQL favours clarity over performance, and the tests compare query results
against it.
"""

import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources
from inspect import getmembers, isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame

# Replaces the $WS whitespace placeholder in the SQL files: space, tab, CR, LF and no-break space.
_WHITE_SPACE_SQL = "(' ' || chr(9) || chr(13) || chr(10) || chr(160))"


def _list_query_modules() -> list[str]:
    return [f"{__name__}.{module.name}" for module in iter_modules(__path__)]


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module_name in _list_query_modules()
        for name, function in getmembers(import_module(module_name), isfunction)
        if function.__module__ == module_name and not name.startswith("_")
    }


@cache
def statements() -> dict[str, str]:
    """Load all ``.sql`` files, keyed by name. Some define shared CTEs rather than full queries."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for module_name in _list_query_modules()
        for file in resources.files(module_name).iterdir()
        if file.name.endswith(".sql")
    }


def build_standalone_sql(statement: str) -> str:
    """Prepend a statement's dependencies as CTEs so that it requires only the input tables."""
    sql_by_name, dependencies = statements(), {}

    def visit(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in sql_by_name and name not in dependencies:
                visit(sql_by_name[name])
                dependencies[name] = sql_by_name[name]

    visit(statement)
    ctes = [
        f"{name} AS (\n{sql})"
        for name, sql in {**dependencies, "result": statement}.items()
    ]
    return ("WITH " + ",\n".join(ctes) + "\nSELECT * FROM result").replace(
        "$WS", _WHITE_SPACE_SQL
    )


def get_query_sql(name: str) -> str:
    """Return the standalone DuckDB SQL for a named query."""
    return build_standalone_sql(statements()[name])
