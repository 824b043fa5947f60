"""Tests that approximate queries stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from ratedbooks.crosscheck import build_sql
from ratedbooks.portfolio.benchmarks import (
    QUARTILES,
    STORED_RATIOS,
    approx_ratio_benchmarks,
)
from ratedbooks.quality.ledger import (
    approx_heavy_financial_sets,
    approx_ledger_cardinality,
)
from tests.support import as_multiset, merge_tables, run_sql, statement, write_warehouse
from tests.tangled import make_edge_case_tables


@pytest.fixture(scope="module", params=["sample", "tangled", "empty"])
def source(request, data_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_dir / "sf0.1")
    high_precision_row = statement(
        "x", "1", "1", "1", 1999, quickratio="1234567890123456789.0001"
    )
    tables = merge_tables(
        make_edge_case_tables(seed=4), {"statement_version": [high_precision_row]}
    )
    folder = tmp_path_factory.mktemp(request.param)
    return write_warehouse(folder, tables if request.param == "tangled" else {})


def test_quartiles_are_input_values_within_rank_tolerance(spark, source):
    snapshot = run_sql(source, build_sql("latest_statement_snapshot"))
    annual = snapshot.filter("statementmonths = 12 AND statementyear IS NOT NULL")
    groups = {}
    for year, *values in annual.select("statementyear", *STORED_RATIOS).fetchall():
        for ratio, value in zip(STORED_RATIOS, values, strict=True):
            if value is not None:
                groups.setdefault((year, ratio), []).append(value)

    rows = approx_ratio_benchmarks(spark, source).collect()
    assert as_multiset(row[:3] for row in rows) == as_multiset(
        (*key, len(group)) for key, group in groups.items()
    )
    for row in rows:
        values = sorted(groups[row.statementyear, row.ratio])
        tolerance = 0.01 * len(values) + 1
        assert row.q25 <= row.median <= row.q75
        for name, quantile in QUARTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_cardinalities_are_within_five_percent(spark, source):
    exact_sql = f"""
        SELECT coalesce(month, 'all'), count(*), count(DISTINCT financialid),
            count(DISTINCT (financialid, statementid))
        FROM (SELECT *, strftime(sourcepopulateddate_, '%Y-%m') AS month
            FROM ({build_sql("history_lines")}))
        WHERE financialid IS NOT NULL AND statementid IS NOT NULL AND month IS NOT NULL
        GROUP BY ROLLUP (month) HAVING count(*) > 0
    """
    expected = {
        month: (line_count, pytest.approx(distinct_counts, rel=0.05, abs=2))
        for month, line_count, *distinct_counts in run_sql(source, exact_sql).fetchall()
    }
    rows = approx_ledger_cardinality(spark, source).collect()
    assert {
        month: (line_count, distinct_counts)
        for month, line_count, *distinct_counts in rows
    } == expected


def test_heavy_hitters_are_sets_with_at_least_one_percent_of_lines(spark, source):
    exact_sql = f"""
        SELECT financialid, count(*) AS lines, sum(count(*)) OVER () AS total
        FROM ({build_sql("history_lines")}) WHERE financialid IS NOT NULL
        GROUP BY financialid QUALIFY lines * 100 >= total
    """
    assert as_multiset(approx_heavy_financial_sets(spark, source)) == as_multiset(
        run_sql(source, exact_sql).fetchall()
    )
