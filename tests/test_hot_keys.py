"""Data skew tests in which all ledger lines belong to one statement shared by all borrowers.

Joining every borrower to every load would produce billions of rows, so the tests only finish if
no step does so. The data is regular enough for the expected results to have a closed form.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_add

from ratedbooks import Warehouse
from ratedbooks.plans.steps import ledger_metrics
from ratedbooks.portfolio.groups import borrower_groups
from ratedbooks.quality.lookups import trace_metric_lines
from ratedbooks.sources.schemas import SCHEMAS
from tests.support import as_multiset, line, rating, write_warehouse

NUM_ROWS = 60_000


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> Warehouse:
    """Build a warehouse where load n has amount n and version n mod 2, and borrower n is rated just after it."""
    row_id = col("id")

    def generate_table(table: str, template_row: dict) -> DataFrame:
        columns = [
            lit(template_row.get(f.name)).cast(f.dataType).alias(f.name)
            for f in SCHEMAS[table]
        ]
        return spark.range(NUM_ROWS).select(*columns)

    def make_timestamp(offset_seconds: int) -> Column:
        start = lit("2022-01-01").cast("timestamp_ntz")
        return timestamp_add("SECOND", row_id * 10 + offset_seconds, start)

    template_rows = {
        "rating_scenario": rating(
            row_id, "7001:1#00;1#0:#1:1", loaded=make_timestamp(5)
        ),
        "balance_line": line(
            "7001", "1", row_id % 2, "3400", row_id, loaded=make_timestamp(0)
        ),
        "statement_version": {"entityid": row_id, "financialid": "7001"},
        "metric_request": {
            "request_id": row_id,
            "entityid": row_id,
            "statementid": "1",
            "metric": "interestexpense",
        },
    }
    empty_warehouse = Warehouse.from_folder(
        spark, write_warehouse(tmp_path_factory.mktemp("empty"), {})
    )
    return empty_warehouse.with_tables(
        **{table: generate_table(table, row) for table, row in template_rows.items()}
    )


def test_each_borrower_gets_running_total_for_its_version(spark, warehouse):
    actual_df = ledger_metrics(spark, warehouse).select("entityid", "interestexpense")
    # The sum of n, n - 2, n - 4 and so on.
    assert as_multiset(actual_df) == as_multiset(
        (str(n), (n + 1) ** 2 // 4) for n in range(NUM_ROWS)
    )


def test_trace_metric_lines_applies_cutoff_per_request(spark, warehouse):
    expected = (
        (n, NUM_ROWS, NUM_ROWS - n - 1, (n + 1) // 2, n // 2 + 1, 0)
        for n in range(NUM_ROWS)
    )
    assert as_multiset(trace_metric_lines(spark, warehouse)) == as_multiset(expected)


def test_borrowers_sharing_financial_set_form_one_group(spark, warehouse):
    assert as_multiset(borrower_groups(spark, warehouse)) == as_multiset(
        (n, 0, NUM_ROWS) for n in range(NUM_ROWS)
    )
