"""Reference SQL implementations of the jobs, which the tests run on DuckDB.

Each ``sql/<name>.sql`` file alongside the jobs uses the default settings and favours clarity over
performance. Dependencies on other definitions are declared on a line starting with ``-- uses:``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions, both jobs and shared intermediate steps."""
    return set(_SQL_FILES)


def build_sql_definition(name: str) -> str:
    """Build a definition as a single query over the input tables, with dependencies as CTEs."""
    ctes = ",\n".join(f"{step} AS (\n{_read_sql(step)})" for step in _steps(name))
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _steps(name: str) -> list[str]:
    """Return the definition's transitive dependencies in topological order, then its own name."""
    deps = [
        dep
        for line in _USES_PATTERN.findall(_read_sql(name))
        for dep in line.split(", ")
    ]
    return list(dict.fromkeys([*(step for dep in deps for step in _steps(dep)), name]))
