"""Reference SQL implementations of the queries.

Each query's SQL is in `sql/<function name>.sql` next to its module. It targets DuckDB, with the
input tables registered as views and the time zone set to UTC. It favours clarity over scalability
and serves as an independent cross-check in the tests.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_query_sql(query: Callable) -> str | None:
    """Return the query's reference SQL, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
