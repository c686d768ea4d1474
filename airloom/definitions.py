"""Reference SQL definitions of the jobs, in DuckDB's dialect.

The queries favour readability over scalability, and the tests compare each job's output with its
reference query. Each query lives in the ``sql`` folder of its job's package and can include others
as ``${name}``. All timestamps are returned as timezone-naive UTC.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for package in ("sources", "plans", "streaming", "models")
    for file in (files(f"airloom.{package}") / "sql").iterdir()
}


def has_definition(name: str) -> bool:
    """Check whether a job has reference SQL. Fitted, iterative and approximate results do not."""
    return name in _SQL_FILES


def sql_definition(name: str) -> str:
    """Return the query with includes expanded. It expects views named after the input tables."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{sql_definition(match[1])})", template
    )
