"""Reference SQL statements that the tests use to verify query results.

Each package keeps its statements in a ``sql`` directory. They use the DuckDB dialect, query views
named after the source tables, and assume the default run timestamp. ``${name}`` is a placeholder
for ``name.sql``. The statements are part of the source tree, but not of the installed package.
"""

import re
from pathlib import Path


def load_sql(name: str) -> str:
    """Load the named SQL statement and recursively expand its placeholders."""
    [path] = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return expand_sql(path.read_text(encoding="utf-8"))


def expand_sql(statement: str) -> str:
    """Expand each ``${name}`` placeholder into a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", statement)
