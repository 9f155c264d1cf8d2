"""Loader for the reference SQL statements that accompany the jobs, written in the DuckDB dialect.

A statement references input tables by name. It can also depend on other statements, declared on a
``-- uses: first, second`` line. The statements favour clarity over speed; no job runs them.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_files() -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def load_sql(name: str) -> str:
    """Load the named statement with its dependencies included as CTEs."""
    return prepend_ctes(list_statement_files()[name].read_text(encoding="utf-8"))


def prepend_ctes(statement: str) -> str:
    """Prepend the dependencies declared on the ``uses`` line to ``statement`` as CTEs."""
    dependencies = [
        name.strip()
        for line in _USES_PATTERN.findall(statement)
        for name in line.split(",")
    ]
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{load_sql(name)}\n)" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"
