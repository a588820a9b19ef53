"""Tests that every query with a SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from launchcast.cli import discover_commands
from launchcast.plans import statements
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import assert_same_rows, run_sql_definition, write_tables

QUERIES = {
    name: query
    for name, query in discover_commands().items()
    if name in statements.names()
}


@pytest.fixture(scope="module")
def results(request, spark, small_dir, tmp_path_factory):
    """Run the selected cases in Spark and DuckDB, several at a time because a small query leaves most cores idle."""
    data_dirs = {
        "sample": small_dir,
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_TABLES),
    }

    def run_case(name: str, tables: str) -> tuple:
        return QUERIES[name](spark, data_dirs[tables]).toArrow(), run_sql_definition(
            data_dirs[tables], name
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(results, name, tables):
    assert_same_rows(*results[name, tables].result())
