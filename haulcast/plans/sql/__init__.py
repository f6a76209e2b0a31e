"""Unoptimised DuckDB reference queries that the tests compare with each job's output.

Each file is named after its job and may use the input tables and the common CTEs in ``_terms.sql``.
"""

from importlib import resources


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    names = (entry.name for entry in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in names
        if name.endswith(".sql") and not name.startswith("_")
    )


def get_job_sql(job: str) -> str:
    """Return the complete reference query for ``job``."""
    return with_common_ctes(_read(job))


def with_common_ctes(query: str) -> str:
    """Wrap ``query`` so that it can reference the common CTEs."""
    return f"{_read('_terms')}SELECT * FROM (\n{query}\n)"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
