"""Reference SQL statements that define the expected results of queries.

A query's statement is stored in `<query>.sql` next to its module. It runs on DuckDB against views
named after the input tables, and is written for clarity rather than scale. Jobs never run it;
tests compare the query's result against it.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def read_sql_statement(query: Callable, name: str | None = None) -> str | None:
    """Read a query's reference SQL, or the statement called `name` in the same folder.

    Estimates and models have no direct SQL equivalent. Their statements return the ground truth
    they are evaluated against.
    """
    path = Path(inspect.getfile(query)).with_name(f"{name or query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
