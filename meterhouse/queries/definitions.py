"""Reference implementations of the queries in plain DuckDB SQL.

The files in ``sql/<module>/<query>.sql`` favour clear correctness over performance, and the tests
compare the Spark results against them. They expect a view for each landing table. A file's
``-- uses:`` line lists its dependencies, each exposed as a CTE named after its file. A file
referenced in double braces is inlined as a subquery instead, so it sees tables redefined in the
enclosing query.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def load_definition(name: str) -> str:
    """The self-contained statement of a file, named as in ``metrics/daily_summary``."""
    return inline_dependencies(_read_sql(name))


def inline_dependencies(statement: str) -> str:
    """Prepend the dependencies of ``statement`` as CTEs and expand double-brace references into subqueries."""
    ctes = [
        f"{Path(name).name} AS (\n{_read_sql(name)})"
        for name in _resolve_dependencies(statement)
    ]
    body = re.sub(
        r"\{\{(.+?)}}", lambda match: f"({load_definition(match[1])})", statement
    )
    return f"WITH {', '.join(ctes)}\nFROM (\n{body})" if ctes else body


def _read_sql(name: str) -> str:
    return (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(statement: str) -> list[str]:
    direct_deps = [
        name
        for line in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE)
        for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_read_sql(name)), name)
        )
    )
