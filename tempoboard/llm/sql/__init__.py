"""DuckDB reference queries that the tests use to verify the exact results of the corpus jobs."""

from importlib.resources import files


def load_sql(name: str) -> str:
    """Return the contents of ``<name>.sql`` from this package."""
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
