"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than scale.

Tests compare each query with its SQL statement. Each file in ``sql/`` holds one SELECT over the
archive tables and can reference another file's result by name in a FROM or JOIN clause.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def names() -> list[str]:
    """Return the names of all SQL statements, including shared subqueries."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def load_statement(name: str) -> str:
    """Return the named SQL statement with its dependencies inlined."""
    return inline_dependencies(f"SELECT * FROM {name}")


def inline_dependencies(query: str) -> str:
    """Prepend a query's direct and transitive dependencies as CTEs."""
    known_names, cte_bodies = set(names()), {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in known_names and name not in cte_bodies:
                body = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
                collect_dependencies(body)
                cte_bodies[name] = body

    collect_dependencies(query)
    ctes = (
        f"{name} AS (\n{body}\n)"
        for name, body in (cte_bodies | {"answer": query}).items()
    )
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM answer"
