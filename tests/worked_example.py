"""Synthetic data for one borrower whose report can be checked by hand and covers all boundaries."""

from __future__ import annotations

from tests.support import Tables, customer, line, rating, statement

CUTOFF = "2022-08-06"


def _make_statement(
    statement_id: int, ebitda, cash, capital, premium, **overrides
) -> dict:
    measures = {
        "ebitda": ebitda,
        "cashandequivalents": cash,
        "commonsharecapital": capital,
        "sharepremium": premium,
    }
    return statement(
        f"p{statement_id}",
        "71",
        "7001",
        str(statement_id),
        2016 + statement_id,
        **measures,
        **overrides,
    )


WORKED_EXAMPLE: Tables = {
    "rating_scenario": [
        # Approved late on the last eligible day.
        rating("71", "7001:1#71;2#0:#1:1;2:1;3:1;4:1;3:2", "2022-08-05 18:00", CUTOFF),
        rating("71", "7001:1#71;1#0:#1:1", "2021-06-01", "2022-02-01"),
        # Newer, but a placeholder.
        rating("71", "0:0#0;0#0:#0:0;0:0", "2022-08-05 20:00", CUTOFF),
        # Approved on the migration day itself.
        rating("72", "7002:1#72;1#0:#1:1", "2021-01-05 23:59", "2021-01-06"),
        rating("73", "draft7003:1#73;1#0:#1:1"),
    ],
    "entity_version": [
        customer("71", 1, "OLD", "T1"),
        customer("71", 2, None, "T2"),
        customer("71", 3, "NEW", "T3"),
    ],
    "statement_version": [
        _make_statement(1, "0.004", 10, 100, 10),
        _make_statement(2, 50, 10, 120, 10, statementmonths=6),
        _make_statement(3, 999, 10, 1, 1),
        # The statement cutoff is inclusive: only versions loaded after it are excluded.
        _make_statement(3, 2000, 500, 150, 15, loaded=CUTOFF),
        _make_statement(3, 5, 5, 5, 5, loaded="2022-09-01"),
        _make_statement(4, 400, 100, 150, None),
    ],
    "balance_line": [
        line("7001", "1", 1, "2100", 700),
        # The highest version, but not the last one loaded.
        line("7001", "3", 9, "2100", 1, loaded="2021-12-01"),
        line("7001", "3", 2, "1520", "1.005", unit="1"),
        line("7001", "3", 2, "1520", "1.005", unit="1", loaded="2022-01-02"),
        line("7001", "3", 2, "1521", 55, unit="7"),
        line("7001", "3", 2, "1640", "0.03", unit="2"),
        line("7001", "3", 2, "1650", 200),
        # Equal amounts after unit scaling are deduplicated within an account, not across accounts.
        line("7001", "3", 2, "2680", 40),
        line("7001", "3", 2, "2680", "0.04", unit="1"),
        line("7001", "3", 2, "2680", 60),
        line("7001", "3", 2, "2685", 40),
        line("07001", "3", 2, "2100", 1510),
        line("7001", "3", 2, "2400", 500),
        line("7001", "3", 2, "5950", 25),
        line("7001", "3", 2, "3400", 300),
        # The ledger cutoff is exclusive: lines loaded exactly at the cutoff are excluded.
        line("7001", "3", 2, "2110", 8888, loaded=CUTOFF),
        line("7001", "3", 3, "2100", 9999, loaded=CUTOFF),
    ],
    "review_request": [{"review_id": 1, "entityid": "71"}],
}
