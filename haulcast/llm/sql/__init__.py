"""DuckDB reference queries that define the expected output of some corpus jobs. Each file is named after its job."""

from importlib import resources


def get_job_sql(job_name: str) -> str:
    """Return a job's reference SQL, which expects views named after the job's tables."""
    return (resources.files(__name__) / f"{job_name}.sql").read_text(encoding="utf-8")
