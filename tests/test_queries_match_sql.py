"""Check that each query with reference SQL matches it on a mix of sample and corrupted rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from ratedbooks.crosscheck import has_sql, build_sql
from ratedbooks.queries import all_queries
from tests.support import (
    as_multiset,
    dtypes,
    executed_plans,
    merge_tables,
    read_warehouse,
    run_sql,
    write_warehouse,
)
from tests.tangled import make_edge_case_tables

QUERIES = all_queries()

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module")
def source(data_dir, tmp_path_factory):
    tables = merge_tables(
        read_warehouse(data_dir / "sf0.001"), make_edge_case_tables(seed=1)
    )
    return write_warehouse(tmp_path_factory.mktemp("mixed"), tables)


@pytest.fixture(scope="module")
def outcomes(request, spark, source):
    """Run the selected queries concurrently, since each uses only one core."""

    def run_query(name):
        with executed_plans(spark) as plans:
            result_df = QUERIES[name](spark.newSession(), source)
            rows = result_df.collect()
        return result_df, rows, "".join(plans)

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_its_sql(name, outcomes, source):
    result_df, rows, plans = outcomes[name].result()
    expected = run_sql(source, build_sql(name))

    assert rows, "the test data must give the query something to return"
    assert result_df.dtypes == dtypes(expected)
    assert as_multiset(rows) == as_multiset(expected.fetchall())
    assert "Physical Plan" in plans
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plans] == []
