"""Reference DuckDB SQL for each job, used as documentation and as a test oracle.

The queries are deliberately naive: floating-point statistics, self-joins, recursion. They have the
same semantics as the Spark jobs but are implemented independently.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_PATH = Path(__file__).with_name("shared_relations.sql")


def plain_sql(job: Callable) -> str | None:
    """Return the job's reference query over views named after warehouse tables, or None if absent."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not sql_path.exists():
        return None
    shared_sql, job_sql = (
        path.read_text(encoding="utf-8") for path in (_SHARED_SQL_PATH, sql_path)
    )
    return f"{shared_sql}SELECT * FROM (\n{job_sql})"
