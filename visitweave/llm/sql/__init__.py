"""Reference SQL for the corpus queries expressible in plain SQL, for cross-checking with DuckDB."""

from pathlib import Path


def get_query_sql(query_name: str) -> str:
    """Return the SQL for the named query, which reads from a view named `documents`."""
    return (Path(__file__).parent / f"{query_name}.sql").read_text()
