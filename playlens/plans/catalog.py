"""Registry of named queries and, where available, their reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from playlens.plans import (
    dashboard,
    evaluation,
    exploration,
    layers,
    monitoring,
    scoring,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    layers,
    exploration,
    training,
    evaluation,
    scoring,
    monitoring,
    dashboard,
    streams,
)
_SQL_FOLDER = resources.files("playlens.plans") / "sql"


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_descriptions() -> dict[str, str]:
    """Return the first line of each query's docstring, keyed by query name."""
    return {
        name: inspect.getdoc(query).splitlines()[0]
        for name, query in get_named_queries().items()
    }


def has_reference_sql(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Load the query's reference implementation, plain DuckDB SQL over the input tables.

    The SQL is used to document and test the query. A `${other}` placeholder is expanded to the
    contents of `other.sql`.
    """
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"({load_reference_sql(match[1])})", sql
    )
