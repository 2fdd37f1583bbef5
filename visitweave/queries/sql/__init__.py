"""Reference implementations of the queries in plain DuckDB SQL.

The statements favour clarity over speed and share no code with the Spark queries, so tests can
compare their results. Each file is named for what it computes. A `-- uses: a, b` line declares
dependencies on other files in this folder.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the names of the transitive dependencies of `sql` in topological order."""
    names = []
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in line.split(", "):
            names += [*_resolve_dependencies(_read_sql(name)), name]
    return list(dict.fromkeys(names))


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def complete(sql: str) -> str:
    """Inline the dependencies of `sql` as CTEs so that it reads only a data folder's tables."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{_read_sql(name)})"
        for name in _resolve_dependencies(sql)
    ]
    return (
        "WITH " + ",\n".join([*ctes, f"result AS (\n{sql})"]) + "\nSELECT * FROM result"
    )


def load_statements(folder: Path = _SQL_DIR) -> dict[str, str]:
    """Load all SQL files in `folder` with their dependencies inlined, keyed by file stem."""
    files = sorted(folder.glob("*.sql"))
    return {path.stem: complete(path.read_text(encoding="utf-8")) for path in files}
