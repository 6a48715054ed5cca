"""DuckDB reference queries, stored alongside the jobs, that independently compute their expected results.

Each `.sql` file holds one query. A `-- uses: a, b` line declares the other query files that it reads as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def statement_names() -> set[str]:
    return set(_find_sql_files())


def statement(name: str) -> str:
    """Build the named query with its dependencies as CTEs. The query expects the input tables to exist as views."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _find_sql_files()[cte_name].read_text(encoding="utf-8")
        for dependency in (
            dep.strip()
            for line in _USES_PATTERN.findall(sql)
            for dep in line.split(",")
        ):
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
