"""Reference DuckDB SQL that defines each query's expected result from the source tables.

The statements favor clear correctness over performance; tests compare the Spark plans against them.
A `-- uses: a, b` first line includes `shared/a.sql` and `shared/b.sql` as CTEs.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def list_sql_queries() -> list[str]:
    """Return the sorted names of all queries that have reference SQL."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def build_expected_sql(query_name: str) -> str:
    """Build the reference SQL for `query_name`, including the shared CTEs it depends on."""
    statement = _read_resource(f"{query_name}.sql")
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_subqueries(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _read_resource(path: str) -> str:
    return files(__name__).joinpath(path).read_text(encoding="utf-8")


def _resolve_subqueries(statement: str) -> dict[str, str]:
    first_line = statement.partition("\n")[0]
    subqueries: dict[str, str] = {}
    if first_line.startswith(_USES_DIRECTIVE):
        for name in first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split():
            sql = _read_resource(f"shared/{name}.sql")
            subqueries |= {**_resolve_subqueries(sql), name: sql}
    return subqueries
