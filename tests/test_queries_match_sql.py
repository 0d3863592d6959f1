"""Every query with a fixed result matches its reference SQL under every execution plan."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from inspect import getmembers, isfunction
from pkgutil import iter_modules

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from rangeloom import plans
from tests.support import to_multiset, physical_plan, run_sql

UNSCALABLE_STEPS = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
SETUPS = {
    "standard tables": ("spark", "small_dir"),
    "odd rows": ("spark", "odd_dir"),
    "odd rows, skew plans": ("strained", "odd_dir"),
    "no rows": ("spark", "empty_dir"),
}


def _discover_queries_with_sql() -> dict[str, tuple]:
    """Find the queries in each module ``x`` that have a same-named statement in ``x_sql``."""
    queries = {}
    modules = {
        module.name for module in iter_modules(plans.__path__, f"{plans.__name__}.")
    }
    for module in sorted(name for name in modules if f"{name}_sql" in modules):
        statements = vars(import_module(f"{module}_sql"))
        for name, query in getmembers(import_module(module), isfunction):
            if (
                query.__module__ == module
                and name[0] != "_"
                and name.upper() in statements
            ):
                queries[name] = (query, statements[name.upper()])
    return queries


QUERIES = _discover_queries_with_sql()


def _run(
    name: str, session: SparkSession, data_dir: str
) -> tuple[pa.Table, pa.Table, str]:
    query, sql = QUERIES[name]
    result_df = query(session, data_dir)
    return result_df.toArrow(), run_sql(data_dir, sql), physical_plan(result_df)


@pytest.fixture(scope="module")
def runs(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since each query uses one core on such small inputs."""
    selected = request.session.items
    cases = [item.callspec.params for item in selected if item.module is request.module]
    thread_pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["setup"]): thread_pool.submit(
            _run, case["name"], *map(request.getfixturevalue, SETUPS[case["setup"]])
        )
        for case in cases
    }
    thread_pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setup", SETUPS)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(runs, name, setup):
    actual, expected, plan = runs[name, setup].result(timeout=600)
    assert actual.column_names == expected.column_names
    assert to_multiset(actual) == to_multiset(expected)
    assert not [step for step in UNSCALABLE_STEPS if step in plan]
