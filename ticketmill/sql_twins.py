"""Load the equivalent DuckDB SQL that tests use as a reference for each query's result.

A query's SQL lives at ``sql/<function name>.sql`` in the query's package. It is written for clarity rather
than scale and never runs on Spark. A ``{name}`` placeholder expands to the contents of ``name.sql`` in parentheses.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def get_equivalent_sql(query: Callable) -> str | None:
    """Return a self-contained SQL statement for the query, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        expand_placeholders(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def expand_placeholders(sql: str) -> str:
    """Recursively expand each ``{name}`` placeholder into a subquery."""

    def load_subquery(match: re.Match) -> str:
        (path,) = Path(__file__).parent.glob(f"*/sql/{match[1]}.sql")
        return f"(\n{expand_placeholders(path.read_text(encoding='utf-8'))})"

    return re.sub(r"\{([a-z_]+)\}", load_subquery, sql)
