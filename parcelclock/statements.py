"""Reference SQL queries that define each job's expected result, in the DuckDB dialect.

They are written for clarity rather than speed, and the tests compare the Spark jobs against them.
"""

from importlib.resources import files


def load_job_query(package: str, name: str) -> str:
    """Load the full query for a subpackage's job. It reads views named after the staged tables."""
    return with_shared_ctes(_read_resource(package, "sql", f"{name}.sql"))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as ``current_perf`` and ``plan``, to ``query``."""
    return f"{_read_resource('sql', 'shared_terms.sql')}\nSELECT * FROM (\n{query}\n)"


def _read_resource(*parts: str) -> str:
    return files(__package__).joinpath(*parts).read_text(encoding="utf-8")
