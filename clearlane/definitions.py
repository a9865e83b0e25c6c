"""Reference SQL for the queries, in DuckDB's dialect. Tests compare query results against it.

The files are in the `sql` folders next to the queries and favour readability over performance. A `$name`
placeholder expands to the contents of `name.sql`.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definition_names() -> set[str]:
    return set(_find_sql_files())


def read_sql_definition(name: str) -> str:
    """Read `name.sql` and expand its placeholders. The SQL expects views named after the standard tables."""
    return re.sub(
        r"\$(\w+)",
        lambda match: f"\n{read_sql_definition(match[1])}",
        _find_sql_files()[name].read_text(encoding="utf-8"),
    )
