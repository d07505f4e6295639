"""Reference SQL implementations of the corpus jobs that have one, in the DuckDB dialect.

The queries use all-pairs comparisons, so they only suit small tables. Tests validate the jobs
against them.
"""

from importlib.resources import files


def get_job_sql(name: str) -> str:
    """Return a job's reference query, which reads the ``documents`` and ``embeddings`` views."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
