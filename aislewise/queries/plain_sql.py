"""Reference implementations of the queries in DuckDB SQL, not optimised for scale.

Each file in `sql/` defines one result. It documents the query of the same name, and the tests
compare the two. A first line `-- uses: a, b` includes other definitions as CTEs.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_DEPENDENCY_PREFIX = "-- uses:"


def names() -> list[str]:
    """Return the names of all SQL definitions, including shared dependencies."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def statement(name: str) -> str:
    """Build a definition's self-contained SQL statement, over views named after the tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _read_sql_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql_with_dependencies(name: str) -> dict[str, str]:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    definitions = {}
    if sql.startswith(_DEPENDENCY_PREFIX):
        for dependency in (
            sql.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
        ):
            definitions |= _read_sql_with_dependencies(dependency.strip())
    return definitions | {name: sql}
