"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

Tests compare each query against the SQL file of the same name. A file can declare dependencies on
other files with a ``-- needs: first, second`` line.
"""

from __future__ import annotations

from importlib import resources

_DEPENDENCY_PREFIX = "-- needs:"


def load_statement(name: str) -> str:
    """Build a self-contained SQL statement over a season's tables, with dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (
            resources.files(__name__)
            .joinpath(f"{cte_name}.sql")
            .read_text(encoding="utf-8")
        )
        for line in sql.splitlines():
            if line.startswith(_DEPENDENCY_PREFIX):
                for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()
