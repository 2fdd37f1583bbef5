"""Helpers for comparing Spark results with DuckDB reference queries."""

from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "ed_episodes",
    "episode_updates",
    "extract_lines",
    "code_dictionary",
    "facility_list",
    "study_cohort",
    "patient_links",
)


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    conn = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return conn


def run_sql(query: str, data_dir: Path | str) -> pa.Table:
    """Run `query` against the tables in `data_dir` and return the result as an Arrow table."""
    with connect(data_dir) as conn:
        return pa.table(conn.sql(query))


def _sort_table(table: pa.Table) -> pa.Table:
    sort_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns])


def _values_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return abs(actual - expected) <= 1e-9 * max(1.0, abs(expected))
    return actual == expected


def assert_matches_sql(result: DataFrame, query: str, data_dir: Path | str) -> None:
    """Assert that column names, types and rows match the result of `query`, ignoring row order."""
    actual = _sort_table(result.toArrow())
    expected = _sort_table(run_sql(query, data_dir))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
        for index, pair in enumerate(pairs):
            rows = (table.slice(index, 1).to_pylist() for table in (actual, expected))
            assert _values_close(*pair), "{} differs:\n{}\n{}".format(name, *rows)
