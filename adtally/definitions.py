"""Reference SQL queries for verifying job results with DuckDB.

Each package has one `sql/<name>.sql` file per result. A file declares its dependencies in a
`-- uses:` line and queries them as tables. An `-- insert:` line is replaced with another result's
full query, which can then reference any tables defined by the enclosing query.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INSERT_PATTERN = re.compile(r"^-- insert: (\w+)$", re.MULTILINE)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _collect_dependencies(
    statement: str, dependencies: dict[str, str]
) -> dict[str, str]:
    for name in " ".join(_USES_PATTERN.findall(statement)).replace(",", " ").split():
        if name not in dependencies:
            sql = _files()[name].read_text(encoding="utf-8")
            _collect_dependencies(sql, dependencies)[name] = sql
    return dependencies


def inline_dependencies(statement: str) -> str:
    """Inline a statement's dependencies as CTEs, so that it reads only from the feeds."""
    ctes = {**_collect_dependencies(statement, {}), "result": statement}
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql}\n)" for name, sql in ctes.items()
    )
    return _INSERT_PATTERN.sub(
        lambda match: load_sql_definition(match[1]),
        f"WITH {cte_sql}\nSELECT * FROM result",
    )


def load_sql_definition(name: str) -> str:
    """Return the SQL for the result `name`, with its dependencies inlined."""
    return inline_dependencies(_files()[name].read_text(encoding="utf-8"))
