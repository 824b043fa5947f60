"""Tests for the report's business rules, using hand-calculated cases, and its query plan."""

from __future__ import annotations

from dataclasses import replace
from random import Random

import pytest

from ratedbooks import STANDARD_RUN
from ratedbooks.plans.metrics import TOTAL_DEBT
from ratedbooks.plans.report import Report
from ratedbooks.quality.lookups import audit_entity_statements
from ratedbooks.quality.years import missing_year_causes
from tests.support import (
    ACCOUNT_MAP,
    assert_matches_sql,
    as_multiset,
    customer,
    line,
    rating,
    read_warehouse,
    statement,
    write_warehouse,
)
from tests.tangled import make_edge_case_tables
from tests.worked_example import WORKED_EXAMPLE


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory) -> Report:
    source = write_warehouse(tmp_path_factory.mktemp("example"), WORKED_EXAMPLE)
    return Report.open(spark, source, STANDARD_RUN)


def assert_columns(df, order_by: str, expected: dict[str, list]) -> None:
    rows = sorted(df.collect(), key=lambda row: row[order_by])
    actual = {
        name: [None if r[name] is None else str(r[name]) for r in rows]
        for name in expected
    }
    assert actual == expected


def test_detail_matches_worked_example(example):
    expected = {
        "fnc_year": ["2017", "2019", "2020"],
        "cdi": [""] * 3,
        "afm": ["T2"] * 3,
        "entityid2": ["71|2"] * 3,
        "publish_date": ["20171231", "20191231", "20201231"],
        "approveddate": ["20220805"] * 3,
        "reference_date": ["20210930"] * 3,
        "ebitda": ["0.00", "2000.00", "400.00"],
        "profitbeforetax": [None] * 3,
        "totalassets": ["0.00"] * 3,
        "inventory": ["0.00", "2020.00", "0.00"],
        "nettradereceivables": ["0.00", "2800.00", "0.00"],
        "tradepayables": ["0.00", "140.00", "0.00"],
        "totalbankingdebt": ["700.00", "2010.00", "0.00"],
        "shorttermbankingdebt": ["0.00", "500.00", "0.00"],
        "longtermbankingdebt": ["700.00", "1510.00", "0.00"],
        "balancedividendspayable": ["0.00", "25.00", "0.00"],
        "totalbankingdebttoebitda": ["0.00", "1.01", None],
        "netbankingdebttoebitda": ["0.00", "0.76", "-0.25"],
        "interestcoverage": ["0.00", "6.67", "0.00"],
        "chgcommonsharecapital_chgsharepremium": [None, "35.00", None],
    }
    assert_columns(example.detail(), "fnc_year", expected)


def test_compact_layout_with_nulls_for_zero_denominators(example):
    params = replace(STANDARD_RUN, stamp=None, null_on_zero=True)
    expected = {
        "cdi": [None] * 3,
        "entityid": ["71|2"] * 3,
        "reference_date": ["20220805"] * 3,
        "inventory": ["0.00", "1010.00", "0.00"],
        "totalbankingdebttoebitda": [None, "1.01", None],
        "interestcoverage": [None, "6.67", None],
    }
    assert_columns(Report(example.warehouse, params).compact(), "fnc_year", expected)


def test_missing_year_is_attributed_to_interim_statement(spark, example):
    causes_df = missing_year_causes(spark, example.warehouse)
    assert as_multiset(causes_df) == as_multiset([("71", 7001, 2018, "not_annual")])
    audit_df = audit_entity_statements(spark, example.warehouse)
    assert_columns(
        audit_df, "statementyear", {"statementmonths": ["12", "6", "12", "12"]}
    )


def test_borrowers_sharing_financial_id_get_ledger_as_of_own_cutoff(spark, tmp_path):
    cutoffs = {
        "1": "2022-01-01",
        "2": "2022-01-15",
        "3": "2022-02-15",
        "4": "2022-03-15",
    }
    tables = {
        "rating_scenario": [
            rating(borrower, "7001:1#00;1#0:#1:1", loaded=cutoff)
            for borrower, cutoff in cutoffs.items()
        ],
        "entity_version": [customer(borrower) for borrower in cutoffs],
        "statement_version": [
            statement(f"p{borrower}", borrower, "7001", "1", 2020, "2021-06-01")
            for borrower in cutoffs
        ],
        "balance_line": [
            line("7001", "1", 1, "2100", 100, loaded="2022-01-01"),
            # A version with no metric accounts supersedes the previous one until that is reloaded.
            line("7001", "1", 2, "9999", 5, loaded="2022-02-01"),
            line("7001", "1", 1, "2100", 100, loaded="2022-03-01"),
            line("7001", "1", 1, "2400", 30, loaded="2022-03-01"),
        ],
    }
    report = Report.open(spark, write_warehouse(tmp_path, tables), STANDARD_RUN)
    expected = {"totalbankingdebt": [None, "100.00", None, "130.00"]}
    assert_columns(report.figures([], [TOTAL_DEBT]), "entityid", expected)


def test_older_annual_version_uses_interim_version_for_capital_change(spark, tmp_path):
    def make_version(statement_id, capital, **overrides):
        fields = {"commonsharecapital": capital, "sharepremium": 0, **overrides}
        return statement(
            f"p{statement_id}",
            "71",
            "7001",
            str(statement_id),
            2018 + statement_id,
            **fields,
        )

    tables = {
        "rating_scenario": [rating("71", "7001:1#71;1#0:#1:1;2:1")],
        "entity_version": [customer("71")],
        "statement_version": [
            make_version(1, 100),
            make_version(2, 110),
            make_version(2, 175, statementmonths=6, loaded="2022-02-01"),
        ],
    }
    report = Report.open(spark, write_warehouse(tmp_path, tables), STANDARD_RUN)
    expected = {
        "commonsharecapital": ["100.00", "110.00"],
        "chgcommonsharecapital_chgsharepremium": [None, "75.00"],
    }
    assert_columns(report.detail(), "fnc_year", expected)


def test_report_ignores_input_order_and_duplicate_rows(spark, tmp_path):
    tables = make_edge_case_tables(seed=2)
    duplicated = {
        name: Random(0).sample(rows * 2, len(rows) * 2) for name, rows in tables.items()
    }
    report = Report.open(
        spark, write_warehouse(tmp_path / "doubled", duplicated), STANDARD_RUN
    )
    baseline_source = write_warehouse(tmp_path / "plain", tables)
    assert_matches_sql(report.detail(), baseline_source, "report_detail")


def test_built_in_metrics_match_warehouse_account_map(data_dir):
    stored = read_warehouse(data_dir / "sf0.001")["account_map"]
    assert as_multiset(row.values() for row in stored) == as_multiset(
        row.values() for row in ACCOUNT_MAP
    )


def test_metrics_share_single_ledger_scan_with_filter_pushdown(example, capsys):
    example.detail().explain("formatted")
    scans = [
        node for node in capsys.readouterr().out.split("\n\n") if "balance_line" in node
    ]
    assert len(scans) == 1
    assert "In(accountid" in scans[0]


def test_annual_plan_prunes_measure_columns_and_skips_ledger(example, capsys):
    example.annual().explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(statementmonths,12)" in plan
    assert "decimal" not in plan
    assert "balance_line" not in plan
