"""Reference SQL for validating query results against a second engine.

Each query's SQL is stored next to its module, in a file named after the query. The statements use the DuckDB
dialect, read the raw tables by name and favour clarity over scalability.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS = Path(__file__).parent / "plans" / "shared_views.sql"


def with_shared_views(statement: str) -> str:
    """Make a statement self-contained by prepending the definitions of the cleaned tables and marts."""
    return f"{_SHARED_VIEWS.read_text('utf-8')}SELECT * FROM (\n{statement}\n)"


def get_query_sql(query: Callable) -> str:
    """Return a self-contained SQL statement that produces the same rows as ``query``."""
    return with_shared_views(
        Path(inspect.getfile(query))
        .with_name(f"{query.__name__}.sql")
        .read_text("utf-8")
    )
