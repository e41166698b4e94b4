"""Check that every query with a SQL statement returns the same rows as that statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from hourloom import catalogue
from hourloom.statements import read_sql_statement
from tests.awkward import write_edge_case_tables
from tests.support import assert_same_rows, run_sql, write_tables

QUERIES = {
    name: query
    for name, query in catalogue.discover_queries().items()
    if read_sql_statement(query)
}


@pytest.fixture(scope="module")
def data_dirs(sample_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_dir,
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, data_dirs) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries concurrently, since each one is mostly idle on small tables."""

    def run_query(name: str, tables: str):
        return QUERIES[name](spark, data_dirs[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_statement(name, tables, results, data_dirs):
    expected = run_sql(data_dirs[tables], read_sql_statement(QUERIES[name]))
    assert_same_rows(results[name, tables].result(), expected)
    assert expected.num_rows or tables != "sample"
