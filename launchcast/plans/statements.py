"""Load the reference SQL definitions stored alongside the queries.

Each ``<name>.sql`` defines the expected result of the query of that name in DuckDB SQL, independently of the Spark
implementation. The tests compare the two. A definition declares its dependencies in a ``-- uses: a, b`` line.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8").strip()
        for path in Path(__file__).parents[1].rglob("*.sql")
    }


def names() -> list[str]:
    """Return the sorted names of all SQL definitions, both queries and shared CTEs."""
    return sorted(_load_sql_definitions())


def build_sql_statement(name: str) -> str:
    """Build a single SQL statement over the input tables, with the definition and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_definitions()[cte]}\n)"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    header = re.search(r"^-- uses: (.+)$", _load_sql_definitions()[name], re.MULTILINE)
    dependencies = header[1].split(", ") if header else []
    return list(
        dict.fromkeys(
            [*(cte for dep in dependencies for cte in _resolve_dependencies(dep)), name]
        )
    )
