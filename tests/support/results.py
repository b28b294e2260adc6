"""Helpers for comparing Spark results against DuckDB and plain Python results."""

import math
from collections import defaultdict
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from deckwright.sources.schemas import SOURCE_SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the source tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SOURCE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(statement).to_arrow_table()


def run_sql_as_tuples(data_dir: str, statement: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), selecting only `columns` if given."""
    records = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def group_by_key(records) -> dict:
    """Group each record's last value into a set, keyed by its leading value or tuple of values."""
    groups = defaultdict(set)
    for *key, value in records:
        groups[key[0] if len(key) == 1 else tuple(key)].add(value)
    return dict(groups)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert _column_types(actual) == _column_types(expected), (
        actual.schema,
        expected.schema,
    )
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, row.values(), expected_row.values())
        ), f"{row} is not {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows for {expected.num_rows}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_files_read(df: DataFrame) -> int:
    """Execute `df` and return the number of files read by its scans."""

    def count_files(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_files(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_files(node.plan())
        metric = node.metrics().get("numFiles")
        children = node.children()
        child_total = sum(
            count_files(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return count_files(df._jdf.queryExecution().executedPlan())


def _column_types(table: pa.Table) -> list[tuple]:
    type_ids = (getattr(dtype, "value_type", dtype).id for dtype in table.schema.types)
    return list(zip(table.column_names, type_ids))


def _sorted_rows(table: pa.Table) -> list[dict]:
    def exact_values_first(row: dict) -> tuple:
        exact = [
            0.0 if isinstance(value, float) else str(value) for value in row.values()
        ]
        return repr(exact), [
            round(value, 8) for value in row.values() if isinstance(value, float)
        ]

    return sorted(table.to_pylist(), key=exact_values_first)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
