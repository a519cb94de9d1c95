"""Equivalent DuckDB SQL for validating query results against a second engine.

Each query's SQL is stored in the ``sql`` folder next to its module and reads the raw tables as views.
``{{name}}`` is a placeholder for the shared fragment ``name.sql`` in this folder.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def _get_sql_path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def _read(path: Path) -> str:
    return expand_fragments(path.read_text("utf-8").strip())


def expand_fragments(statement: str) -> str:
    """Replace each ``{{name}}`` placeholder with its shared SQL fragment."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: _read(Path(__file__).with_name(f"{match[1]}.sql")),
        statement,
    )


def has_equivalent_sql(query: Callable) -> bool:
    """Return whether the query has equivalent SQL. Non-deterministic queries, such as models and samples, do not."""
    return _get_sql_path(query).exists()


def load_equivalent_sql(query: Callable) -> str:
    """Load the query's equivalent SQL with all fragments expanded."""
    return _read(_get_sql_path(query))
