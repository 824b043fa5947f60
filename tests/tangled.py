"""Generate a synthetic test warehouse with deliberate data quality issues.

Values are sampled from small pools so that rare edge cases occur often: timestamp ties, loads
exactly at a cutoff, record ids shared between borrowers, padded ids, duplicates and nulls.
"""

from __future__ import annotations

from datetime import date
from random import Random

from ratedbooks.plans.metrics import METRICS
from ratedbooks.sources.schemas import MEASURES
from tests.support import Tables, customer, line, rating, statement

BORROWERS = range(1, 25)
SETS = range(7001, 7009)
STATEMENTS = ["1", "2", "3", "4", "04"]
VERSIONS = [1, 2, 3, 4095, 4096, 9000, -1]
TIMES = [
    "0001-01-01",
    "2021-01-05 23:59:59.999999",
    "2021-01-06",
    "2021-09-26 02:30",
    "2022-03-31 10:00",
    "2022-03-31 10:00:00.000001",
    "2022-03-31 10:20",
    "2022-03-31 10:40",
    "2022-04-30 10:00",
    "2022-06-30 23:30",
    "2022-07-01",
    "2022-08-05 23:59:59",
    "2022-08-06",
]
ACCOUNTS = [
    "1520",
    "1521",
    "1640",
    "1650",
    "2100",
    "2400",
    "2680",
    "3400",
    "5950",
    "9999",
    "1520 ",
]
FIGURES = [
    "0",
    "0.004",
    "-0.005",
    "1.005",
    "2",
    "0.04",
    "40",
    "-17.5",
    "1234.5678",
    "90000",
]


def make_edge_case_tables(seed: int) -> Tables:
    """Generate all source tables except the account map."""
    factory = _RowFactory(seed)
    run_dates = [
        date.min,
        date(2021, 1, 5),
        None,
        date(2022, 7, 1),
        *[date(2022, 3, 31)] * 2,
    ]
    return {
        "rating_scenario": factory.rows(factory.rating, 160),
        "statement_version": factory.rows(factory.statement, 900),
        "balance_line": factory.rows(factory.line, 2500),
        "balance_latest": factory.rows(factory.line, 120),
        "entity_version": factory.rows(factory.customer, 220),
        "entity_mirror": factory.rows(factory.customer, 220),
        # Negative ids stay unique when these rows are appended to a sample warehouse.
        "metric_request": [
            factory.metric_request(request_id) for request_id in range(-300, 0)
        ],
        "review_request": [
            factory.review_request(review_id) for review_id in range(-40, 0)
        ],
        "run_calendar": [
            {"run_id": n, "ref_date": day} for n, day in enumerate(run_dates, -9)
        ],
    }


class _RowFactory:
    def __init__(self, seed: int) -> None:
        self._random = Random(seed)
        self._pick = self._random.choice

    def rows(self, make_row, count: int) -> list[dict]:
        """Generate rows with random nulls, then append some exact and near duplicates."""
        rows = [self._with_nulls(make_row()) for _ in range(count)]
        return rows + [self._with_nulls(self._pick(rows)) for _ in range(count // 5)]

    def rating(self) -> dict:
        borrower = self._pick(BORROWERS)
        items = self._random.choices([*STATEMENTS, "3*", "x", "", "9"], k=7)
        version = self._pick([1, 1, 1, 2, 2, 2, 4096, " 2", "v1", ""])
        statements = ";".join(f"{item}:1" for item in items) + self._pick(
            ["", "", "", "#", "#*"]
        )
        context = f"{self._set_of(borrower)}:1#{borrower};{version}#0:#{statements}"
        return rating(
            self._spelling(borrower),
            self._mostly(context, ["0:0#0;0#0:#0:0;0:0", "###", context[:17]]),
            self._pick(TIMES),
            self._pick(TIMES),
            updateddate_=self._pick(TIMES),
            isdeleted_=self._mostly(False, [True]),
            islatestapprovedscenario=self._mostly(True, [False]),
            isprimary=self._mostly(True, [False]),
            modelid=self._mostly("FA_FIN", ["fa_fin"]),
        )

    def statement(self) -> dict:
        borrower = self._pick(BORROWERS)
        statement_id = self._pick(STATEMENTS)
        return statement(
            self._mostly(
                f"{borrower}-{statement_id}",
                [f"{borrower + 1}-1", f"re-{borrower}-{statement_id}"],
            ),
            self._spelling(borrower),
            self._set_of(borrower),
            statement_id,
            self._mostly(2012 + 2 * int(statement_id), [2015, 2017, 2019, 219, 20210]),
            self._pick(TIMES),
            versionid_=self._pick(VERSIONS),
            statementmonths=self._pick([12, 12, 12, 6]),
            statementdatekey_=self._pick([20201231, 20200229, 20210229, 201912, -1]),
            analyst=self._pick(["ann", "Ωmega", 'a "b", c\nd', ""]),
            **{name: self._pick(FIGURES) for name in MEASURES},
        )

    def line(self) -> dict:
        return line(
            self._spelling(self._pick(SETS)),
            self._pick(STATEMENTS),
            self._pick(VERSIONS),
            self._pick(ACCOUNTS),
            self._pick(["0.04", "40", "40", "1.005", "-3"]),
            self._pick(["0", "0", "0", "1", "1", "2", "7"]),
            self._pick(TIMES),
        )

    def customer(self) -> dict:
        borrower = self._pick(BORROWERS)
        code = self._mostly(f"C{borrower}", ["", "007", f"c{borrower} "])
        tax_number = self._mostly(f"T{borrower}", [" ", f" t{borrower + 8}"])
        return customer(
            self._spelling(borrower), self._pick([*VERSIONS, 1, 2]), code, tax_number
        )

    def metric_request(self, request_id: int) -> dict:
        request = {
            "entityid": self._spelling(self._pick(BORROWERS)),
            "statementid": self._pick(STATEMENTS),
            "metric": self._mostly(
                self._pick(METRICS).name, ["INVENTORY", "inventory_per_load"]
            ),
        }
        return {"request_id": request_id, **self._with_nulls(request)}

    def review_request(self, review_id: int) -> dict:
        return {
            "review_id": review_id,
            "entityid": self._mostly(self._spelling(self._pick(BORROWERS)), [None]),
            "entityversion": self._pick([None, None, 1, 2]),
            "publish_date": self._pick([None, None, "20201231", "2020-12-31"]),
        }

    def _mostly(self, default, edge_cases: list):
        return self._pick(edge_cases) if self._random.random() < 0.12 else default

    def _spelling(self, number: int) -> str:
        return self._mostly(
            str(number), [f"0{number}", f"{number} ", f"+{number}", f"{number}.0"]
        )

    def _set_of(self, borrower: int) -> str:
        return self._spelling(SETS[borrower % len(SETS)])

    def _with_nulls(self, row: dict) -> dict:
        return {
            name: value for name, value in row.items() if self._random.random() > 0.03
        }
