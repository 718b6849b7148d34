"""Reference SQL of the jobs, kept beside them in ``sql/<job>.sql``.

Each file states a job's result independently of the Spark plan, in plain SQL
over the input tables registered under their own names (it runs on any
engine with standard SQL, e.g. DuckDB over the same Parquet files). The test
suite compares every job with its reference. Files in ``sql/without_tokens/`` say of
masked columns only whether they are null.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(job: str) -> str:
    """The reference SQL of ``job``."""
    return (SQL_DIR / f"{job}.sql").read_text()


def jobs_with_reference_sql() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
