"""Runnable jobs: each function takes a session and the folder holding the
input tables, loads what it needs and returns the job's result DataFrame.

Next to a job's module sits ``<job>.sql`` where the job's result can be
stated in plain SQL over the same tables; the tests compare the two.
"""

from pathlib import Path

SQL_DIR = Path(__file__).parent


def job_sql(name: str) -> str:
    """The SQL statement of job ``name`` (tables referenced by their names)."""
    return (SQL_DIR / f"{name}.sql").read_text()


def jobs_with_sql() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
