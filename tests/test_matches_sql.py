"""Check that queries with a SQL equivalent return the same rows as that SQL on realistic, edge-case and empty data."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor, wait

import pytest
from pyspark.sql import DataFrameWriter

from shiftledger import analytics, plans, streaming
from tests.support import get_formatted_plan, run_sql, diff_against_sql


def collect_reference_sql() -> dict:
    """Map each query function to its reference SQL, looked up by uppercased name in its package's ``sql`` module."""
    sql_by_query = {}
    for package in (plans, streaming, analytics):
        module_names = [
            f"{package.__name__}.{module.name}"
            for module in pkgutil.iter_modules(package.__path__)
        ]
        modules = list(map(importlib.import_module, module_names))
        for module in modules:
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if "data_dir" in inspect.signature(function).parameters and hasattr(
                    package.sql, name.upper()
                ):
                    sql_by_query[function] = getattr(package.sql, name.upper())
    return sql_by_query


REFERENCE_SQL = collect_reference_sql()
UNSCALABLE_PLAN_PATTERNS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "SinglePartition",
)


@pytest.fixture(scope="module")
def written_plans():
    """Capture the plans of tables and intermediate results written to Parquet, which a query's final plan omits."""
    captured_plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        captured_plans.append(get_formatted_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield captured_plans


@pytest.fixture(scope="module")
def runs(request, spark, small_tables, awkward_tables, empty_tables, written_plans):
    """Run the selected test cases in a thread pool, since query planning dominates runtime on tiny tables."""
    data_dirs = {
        "small": small_tables,
        "awkward": awkward_tables,
        "empty": empty_tables,
    }

    def run_case(query, tables):
        result_df = query(spark, data_dirs[tables])
        return get_formatted_plan(result_df), diff_against_sql(
            result_df.toArrow(), REFERENCE_SQL[query], data_dirs[tables]
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["query"], case["tables"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_its_sql(runs, query, tables):
    plan, differences = runs[query, tables].result()
    assert not differences, differences
    assert not [pattern for pattern in UNSCALABLE_PLAN_PATTERNS if pattern in plan]


def test_write_plans_have_no_unscalable_operators(runs, written_plans):
    wait(runs.values())
    for plan in written_plans:
        assert not [
            pattern for pattern in UNSCALABLE_PLAN_PATTERNS if pattern in plan
        ], plan


def test_every_query_is_validated_on_non_empty_results(
    spark, small_tables, awkward_tables, medium_tables
):
    for query, sql in REFERENCE_SQL.items():
        if not any(
            run_sql(sql, data_dir).num_rows
            for data_dir in (awkward_tables, small_tables)
        ):
            result = query(spark, medium_tables).toArrow()
            assert result.num_rows and not diff_against_sql(
                result, sql, medium_tables
            ), query.__name__
