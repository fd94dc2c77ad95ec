"""Test helpers for comparing query results with reference SQL and with each other."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shiftledger.sources.store import Store
from shiftledger.sources.table import Table

INPUT_TABLES = (
    "clock_history",
    "audit_history",
    "clock_export",
    "audit_export",
    "manager_paths",
    "landing_files",
)


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run a DuckDB query against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            path = Path(folder, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def bag(data: DataFrame | pa.Table) -> Counter:
    """Return rows as a multiset of tuples, rounding floats to ignore floating-point error."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        [
            round(value, 9) if isinstance(value, float) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    ]
    return Counter(zip(*columns))


def diff_against_sql(actual: pa.Table, sql: str, folder: str | Path) -> str:
    """Describe how ``actual`` differs from the SQL result, or return an empty string if they match."""
    expected = run_sql(sql, folder)
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names} instead of {expected.column_names}"
    actual_rows = bag(actual)
    expected_rows = bag(expected)
    if actual_rows == expected_rows:
        return ""
    extra = sorted(actual_rows - expected_rows, key=repr)
    missing = sorted(expected_rows - actual_rows, key=repr)
    return f"{len(extra)} surplus rows such as {extra[:2]}, {len(missing)} missing such as {missing[:2]}"


def assert_matches_sql(actual: DataFrame, sql: str, folder: str | Path) -> None:
    differences = diff_against_sql(actual.toArrow(), sql, folder)
    assert not differences, differences


def collect_sorted_rows(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted for deterministic comparison."""
    return sorted(
        bag(data.select(*columns) if columns else data).elements(), key=_nulls_first_key
    )


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def get_formatted_plan(df: DataFrame) -> str:
    """Return the ``explain("formatted")`` output via the JVM, since capturing stdout is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def list_data_files(folder: str | Path) -> set[str]:
    """Return the relative paths of all Parquet files under ``folder``."""
    folder = to_local_path(folder)
    return {str(path.relative_to(folder)) for path in folder.rglob("*.parquet")}


def to_local_path(location: str | Path) -> Path:
    return Path(str(location).removeprefix("file:"))


class Stopped(Exception):
    """Raised to simulate a job failure."""


def inject_failure_before_commit(store: Store, table_name: str) -> Store:
    """Return a copy of ``store`` that raises ``Stopped`` just before committing a write to ``table_name``."""

    def fail_before_commit(table: Table, kind: str) -> None:
        if table.name == table_name:
            raise Stopped(table_name)

    return replace(store, before_publish=fail_before_commit)
