"""Load the reference SQL that defines the expected result of a report or dry run."""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def load_query_sql(query: Callable) -> str | None:
    """Load the DuckDB SQL for ``query`` from its package's ``sql`` folder.

    Return None if the query has no SQL equivalent.
    """
    package, _, _ = query.__module__.rpartition(".")
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text() if sql_file.is_file() else None
