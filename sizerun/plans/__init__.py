"""Query registry: functions that take a SparkSession and a data directory and return a DataFrame.

The `sql` directory holds reference implementations of most queries in plain DuckDB SQL, which are
not designed to scale. The tests compare the results of the two.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from sizerun.plans import (
    availability,
    cleansing,
    estimates,
    publishing,
    rule_upkeep,
    steps,
    stored,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    cleansing,
    publishing,
    availability,
    rule_upkeep,
    stored,
    streams,
    estimates,
    steps,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
    if not name.startswith("_")
}

_SQL_FOLDER = files(__name__) / "sql"


def has_sql(name: str) -> bool:
    """Check whether a SQL file exists for the given query or CTE."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def build_sql(name: str) -> str:
    """Build a single SQL statement for a query, including the files it depends on as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if table not in ctes and has_sql(table):
                add_cte(table)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
