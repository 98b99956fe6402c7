"""Reference DuckDB SQL that specifies each job's output.

A job's query is in ``sql/<job>.sql`` next to its module. It is written for readability rather than
speed, and the tests validate the job against it. All queries share the definitions in ``sql/definitions.sql``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def with_definitions(query: str) -> str:
    """Prepend the shared definitions so the query can run against views named after the input tables."""
    definitions_file = files(__package__) / "sql" / "definitions.sql"
    return f"{definitions_file.read_text('utf-8')}SELECT * FROM (\n{query})"


def get_job_sql(job: Callable) -> str | None:
    """Return the reference SQL for a job with its default parameters, or None if it has no SQL equivalent."""
    sql_file = files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    return with_definitions(sql_file.read_text("utf-8")) if sql_file.is_file() else None
