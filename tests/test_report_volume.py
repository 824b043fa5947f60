"""Tests that the report shuffles only the data it needs, and only once."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, format_string, lit

from ratedbooks import Warehouse
from ratedbooks.plans.report import Report
from ratedbooks.session import changed_settings
from ratedbooks.sources.schemas import MEASURES, SCHEMAS
from tests.support import (
    as_multiset,
    customer,
    line,
    rating,
    shuffled_bytes,
    statement,
    write_warehouse,
)

NUM_BORROWERS = 2_000
RUN_DATES = [date(2022, 4, day) for day in range(1, 13)]


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def portfolio(spark, statements: int) -> Warehouse:
    """Build a synthetic warehouse with the given number of statements per borrower.

    Each statement has five ledger lines. Each borrower's rating lists only the first statement.
    """

    def generate_table(table: str, rows_per_borrower: int, row: dict) -> DataFrame:
        columns = [
            lit(row.get(f.name)).cast(f.dataType).alias(f.name) for f in SCHEMAS[table]
        ]
        return spark.range(NUM_BORROWERS * rows_per_borrower, numPartitions=2).select(
            *columns
        )

    row_id = col("id")
    borrower = row_id % NUM_BORROWERS
    statement_id = floor(row_id / NUM_BORROWERS) % statements + 1
    measures = {name: F.hash(row_id, lit(name)) for name in MEASURES}
    table_specs = {
        "rating_scenario": (
            1,
            rating(borrower, format_string("%d:1#00000;1#0:#1:1", borrower)),
        ),
        "entity_version": (1, customer(borrower)),
        "statement_version": (
            statements,
            statement(row_id, borrower, borrower, statement_id, 2021, **measures),
        ),
        "balance_line": (
            5 * statements,
            line(borrower, statement_id, 1, "2680", F.hash(row_id)),
        ),
    }
    return Warehouse(lambda table: generate_table(table, *table_specs[table]))


def collect_with_shuffle_bytes(spark, report: Report) -> tuple[Counter, int]:
    bytes_before = shuffled_bytes(spark)
    return as_multiset(report.detail()), shuffled_bytes(spark) - bytes_before


def test_measures_are_not_reshuffled_per_run_date(spark):
    warehouse = portfolio(spark, statements=1)
    _, single_date_bytes = collect_with_shuffle_bytes(
        spark, Report(warehouse, run_dates=RUN_DATES[:1])
    )
    rows, all_dates_bytes = collect_with_shuffle_bytes(
        spark, Report(warehouse, run_dates=RUN_DATES)
    )
    assert rows.total() == len(RUN_DATES) * NUM_BORROWERS
    assert all_dates_bytes < 2 * single_date_bytes


def test_shared_record_resolves_to_latest_borrower_as_of_each_run_date(spark, tmp_path):
    tables = {
        "rating_scenario": [
            rating("1", "7001:1#00;1#0:#1:1"),
            rating(
                "2", "7002:1#00;1#0:#1:1", approved="2022-04-02", loaded="2022-04-03"
            ),
        ],
        "entity_version": [customer("1"), customer("2")],
        "statement_version": [
            statement("shared", "1", "7001", "1", 2021),
            statement("shared", "2", "7002", "1", 2021, loaded="2022-02-01"),
        ],
    }
    warehouse = Warehouse.from_folder(spark, write_warehouse(tmp_path, tables))
    actual_df = (
        Report(warehouse, run_dates=RUN_DATES[:3])
        .annual()
        .select("run_date", "entityid")
    )
    assert as_multiset(actual_df) == as_multiset(zip(RUN_DATES, "122"))


def test_unrated_statements_and_lines_are_filtered_before_shuffle(spark, monkeypatch):
    warehouse = portfolio(spark, statements=20)
    expected, unfiltered_bytes = collect_with_shuffle_bytes(spark, Report(warehouse))
    monkeypatch.setattr("ratedbooks.plans.report.SMALL_PERIMETER", 0)
    rows, prefiltered_bytes = collect_with_shuffle_bytes(spark, Report(warehouse))
    assert rows == expected
    assert rows.total() == NUM_BORROWERS
    assert prefiltered_bytes < unfiltered_bytes / 2
