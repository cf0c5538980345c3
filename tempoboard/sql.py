"""DuckDB reference queries that the tests compare job results against.

Each query is stored in the ``sql`` directory next to its job, reads the source tables by name and
uses the default clocks. A ``${name}`` placeholder expands to another query, in parentheses.
"""

import re
from importlib.resources import files

_SQL_FOLDERS = [
    files("tempoboard") / package / "sql" for package in ("plans", "streaming")
]


def has_sql(name: str) -> bool:
    """Return whether a query with this name exists."""
    return any((folder / f"{name}.sql").is_file() for folder in _SQL_FOLDERS)


def load_sql(name: str) -> str:
    """Load ``NAME.sql``, recursively expanding references to other queries."""
    for folder in _SQL_FOLDERS:
        if (file := folder / f"{name}.sql").is_file():
            template = file.read_text(encoding="utf-8")
            return re.sub(
                r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", template
            )
    raise FileNotFoundError(f"There is no query named {name}")
