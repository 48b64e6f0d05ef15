"""Reference SQL definitions of the queries.

Each query with an exact SQL equivalent has a ``sql/<name>.sql`` file in its package, written in
DuckDB's dialect for readability on small data. The tests validate each query against this file.
"""

from collections.abc import Callable
from importlib.resources import files


def get_sql_definition(query: Callable) -> str | None:
    """Return the reference SQL for ``query``, or None if it has no exact SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
