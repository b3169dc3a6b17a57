"""Reference SQL for the queries, in DuckDB's dialect. Tests validate query results against it."""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\{(\w+)\}")


def has_statement(name: str) -> bool:
    """Return whether the named SQL file exists. Fitted models, random splits and approximate queries have none."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def expand_includes(sql: str) -> str:
    """Replace each ``{name}`` placeholder with the named statement as a parenthesized subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)


def load_statement(name: str) -> str:
    """Load the named SQL statement and expand its includes, so it depends only on the input tables."""
    return expand_includes((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
