"""Reference implementations of the jobs in plain DuckDB SQL.

Each query is named after its job, is stored in the ``sql`` directory next to it, and reads the input
tables as views. The queries share no logic with the jobs and are not optimized, so tests can use them
to verify job output independently. No job runs them.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def get_job_sql(job: Callable) -> str | None:
    """Return the job's reference SQL, or None if the job has no exact expected result."""
    query_file = (
        resources.files(job.__module__.rpartition(".")[0])
        / "sql"
        / f"{job.__name__}.sql"
    )
    if not query_file.is_file():
        return None
    views_file = resources.files("winnowry.plans") / "sql" / "shared_views.sql"
    return f"WITH {views_file.read_text('utf-8')}\nSELECT * FROM (\n{query_file.read_text('utf-8')})"
