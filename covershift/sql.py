"""DuckDB SQL versions of the jobs, run on the input tables to verify results independently.

Each job's SQL file is named after the job and stored in the ``sql`` folder next to its code. Shared
steps are stored next to the operators. A ``-- with: a, b`` line declares the steps or jobs that a
statement depends on, which are prepended as common table expressions.
"""

import re
from pathlib import Path

_SQL_FILES = {
    file.stem: file for file in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_steps(name: str) -> list[str]:
    lines = re.findall(r"^-- with: (.+)$", _read_sql(name), re.MULTILINE)
    dependencies = [
        step
        for line in lines
        for dep in line.split(", ")
        for step in _resolve_steps(dep)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def build_statement(name: str) -> str:
    """Build the full SQL statement for a job or shared step, including its dependencies."""
    ctes = ",\n".join(
        f"{step} AS (\n{_read_sql(step)})" for step in _resolve_steps(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def build_job_statements() -> dict[str, str]:
    """Build the full SQL statement for each job that has one, keyed by job name."""
    jobs = [
        name for name, file in _SQL_FILES.items() if file.parents[1].name != "operators"
    ]
    return {name: build_statement(name) for name in jobs}
