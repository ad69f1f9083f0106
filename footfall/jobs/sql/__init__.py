"""Reference DuckDB queries used to validate the jobs that produce exact results.

Each query reads the input tables by name and may use the derived tables defined in
``events_and_sessions.sql``. Timestamps are timezone-naive UTC.
"""

from importlib.resources import files

_SHARED_SQL_NAME = "events_and_sessions"


def list_sql_jobs() -> list[str]:
    """List the names of the jobs that have a reference query."""
    names = (
        path.name for path in files(__name__).iterdir() if path.name.endswith(".sql")
    )
    return sorted({name.removesuffix(".sql") for name in names} - {_SHARED_SQL_NAME})


def build_job_sql(job_name: str) -> str:
    """Build a job's full reference query, including the shared SQL."""
    shared_sql, job_sql = (
        files(__name__).joinpath(f"{name}.sql").read_text()
        for name in (_SHARED_SQL_NAME, job_name)
    )
    return f"{shared_sql}SELECT * FROM (\n{job_sql})"
