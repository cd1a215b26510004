"""Simple, unoptimized DuckDB SQL reference implementations of the exact queries, used to test the Spark versions.

Each file is one SELECT, named for what it computes. It references another file as ``@name``, or as ``@name(a, b)`` to
pass table arguments, which that file reads as ``$1`` and ``$2``. ``shared/`` holds steps that are not standalone queries.
"""

from __future__ import annotations

import re
from importlib.resources import files

# Matches an innermost step reference, i.e. one whose arguments are already resolved to table names.
_STEP_REFERENCE_PATTERN = re.compile(r"@(\w+)\b(?:\(([\w, ]+)\)|(?!\())")


def has_sql(name: str) -> bool:
    """Return whether the named query has a reference SQL file."""
    return (files(__name__) / f"{name}.sql").is_file()


def sql_steps(name: str) -> dict[str, str]:
    """Map step table names to their SQL in dependency order. The last step is the query's result."""
    steps: dict[str, str] = {}

    def resolve_step(step_name: str, table_args: list[str]) -> str:
        table = "__".join(["step", step_name, *table_args])
        if table not in steps:
            sql = (
                files(__name__)
                / f"{'' if has_sql(step_name) else 'shared/'}{step_name}.sql"
            ).read_text(encoding="utf-8")
            sql = re.sub(r"\$(\d)", lambda match: table_args[int(match[1]) - 1], sql)
            while _STEP_REFERENCE_PATTERN.search(sql):
                sql = _STEP_REFERENCE_PATTERN.sub(
                    lambda match: resolve_step(
                        match[1], re.findall(r"\w+", match[2] or "")
                    ),
                    sql,
                )
            steps[table] = sql
        return table

    resolve_step(name, [])
    return steps


def sql_for(name: str) -> str:
    """Build the query as a single statement over the standard tables, with one CTE per step."""
    steps = sql_steps(name)
    ctes = ",\n".join(f"{table} AS (\n{sql})" for table, sql in steps.items())
    return f"WITH {ctes}\nSELECT * FROM {list(steps)[-1]}"
