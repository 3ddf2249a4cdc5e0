"""Route-level pipelines: each turns a table of requests into outcomes."""

from pathlib import Path


def reference_sql(name: str) -> str:
    """DuckDB SQL stored beside the plans as ``<name>.sql``.

    Each file states independently what a pipeline returns, over views named
    like the tables; the test suite runs it in DuckDB and compares rows.
    """
    return Path(__file__).with_name(f"{name}.sql").read_text()
