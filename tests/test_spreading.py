"""Data skew tests: a hot key is distributed across tasks when broadcast joins are disabled."""

from __future__ import annotations

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    lit,
    spark_partition_id,
    timestamp_add,
)

from ratedbooks import Warehouse
from ratedbooks.inspection.sources import filter_key_lookup
from ratedbooks.operators import joins
from ratedbooks.plans import ledger
from ratedbooks.plans.statements import with_previous_capital
from ratedbooks.quality.lookups import match_requests
from ratedbooks.session import changed_settings
from ratedbooks.sources.schemas import LOAD_TIME, SCHEMAS
from ratedbooks.streaming.alerts import find_new_alerts
from tests.support import as_multiset, customer, make_frame, line

ROWS_PER_SIDE = 3_000
ID_COLUMN = "id"


@pytest.fixture(autouse=True)
def eight_partitions(spark):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with changed_settings(spark, settings):
        yield


def rows(spark, num_rows: int = ROWS_PER_SIDE, **columns) -> DataFrame:
    return spark.range(num_rows).select(
        *(lit(value).alias(name) for name, value in columns.items())
    )


def table(spark, name: str, row: dict) -> DataFrame:
    return rows(
        spark, **{f.name: lit(row.get(f.name)).cast(f.dataType) for f in SCHEMAS[name]}
    )


def moment(offset_seconds: int) -> Column:
    start = lit("2022-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", col(ID_COLUMN) * 10 + offset_seconds, start)


def assert_balanced_partitions(df: DataFrame, expected_count: int) -> None:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == expected_count
    assert max(partition_sizes) <= expected_count / 3


def test_salted_join_matches_plain_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "STRIP_ROWS", 3)
    keys = ["hot"] * 12 + ["cold", None]
    left_df = make_frame(
        spark,
        "a int, key string",
        [(n % 9, key) for n, key in enumerate([*keys, "left"])],
    )
    right_df = make_frame(
        spark, "key string, b int", [(key, n % 7) for n, key in enumerate(keys * 2)]
    )
    actual_df = joins.spread_join(left_df, right_df, ["key"], col("a") != col("b"))
    assert as_multiset(actual_df) == as_multiset(
        left_df.join(right_df, "key").where("a != b").select("a", "key", "b")
    )


def test_pinned_lines_are_balanced_for_one_version_with_many_cutoffs(spark):
    lines_df = table(
        spark,
        "balance_line",
        line("7", "1", 1, "3400", col(ID_COLUMN), loaded=moment(0)),
    )
    pinned_versions_df = rows(
        spark,
        financialid=lit(7).cast("long"),
        statementid="1",
        versionid_=1,
        cutoff=moment(5),
    )
    assert_balanced_partitions(
        ledger.get_pinned_lines(lines_df, pinned_versions_df),
        ROWS_PER_SIDE * (ROWS_PER_SIDE + 1) // 2,
    )


def test_request_joins_are_balanced_for_skewed_borrower(spark):
    row_id = col(ID_COLUMN)
    requests_df = table(
        spark, "review_request", {"review_id": row_id, "entityid": "71"}
    )
    tables = {
        "review_request": requests_df,
        "entity_version": table(spark, "entity_version", customer("71", row_id)),
    }
    assert_balanced_partitions(
        filter_key_lookup(spark, Warehouse(tables.get)), ROWS_PER_SIDE**2
    )
    detail_df = rows(
        spark,
        entityid="71",
        entityid2="71|1",
        publish_date="20211231",
        statementid=row_id,
    )
    assert_balanced_partitions(match_requests(detail_df, requests_df), ROWS_PER_SIDE**2)


def test_restatement_alerts_are_balanced_for_skewed_statement(spark):
    common_columns = {
        "entityid": "71",
        "financialid": 7,
        "statementid": "1",
        "period": 0,
        "is_new": True,
    }
    ratings_df = rows(spark, **common_columns, approveddate=moment(0), cutoff=moment(0))
    restatements_df = rows(spark, **common_columns, restated_at=moment(5))
    events_df = ratings_df.unionByName(restatements_df, allowMissingColumns=True)
    assert_balanced_partitions(
        find_new_alerts(events_df), ROWS_PER_SIDE * (ROWS_PER_SIDE + 1) // 2
    )


@pytest.mark.parametrize("statementid", ["'1'", "CAST(id AS STRING)"])
def test_previous_capital_is_balanced_for_constant_or_unique_statement_ids(
    spark, statementid
):
    statements_df = rows(
        spark,
        200_000,
        pkid_=format_string("record-%06d", ID_COLUMN),
        entityid="71",
        financialid=7,
        statementid=expr(statementid),
        statementyear=2020,
        commonsharecapital=col(ID_COLUMN),
        sharepremium=0,
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = with_previous_capital(statements_df)
        assert_balanced_partitions(
            result_df.where("prev_commonsharecapital = commonsharecapital - 1"), 199_999
        )


def test_unrated_and_late_loads_are_filtered_before_windowing(spark, monkeypatch):
    def spy_aggregate_before(probes_df, events_df, *args, **kwargs):
        event_counts.append(events_df.select("statementid", LOAD_TIME).count())
        return original(probes_df, events_df, *args, **kwargs)

    original = ledger.aggregate_before
    event_counts = []
    monkeypatch.setattr(ledger, "aggregate_before", spy_aggregate_before)
    row_id = col(ID_COLUMN)
    lines_df = table(
        spark,
        "balance_line",
        line("7", row_id % 2, 1, "3400", row_id, loaded=moment(0)),
    )
    perimeter_df = rows(
        spark, 10, financialid=lit(7).cast("long"), statementid="1", cutoff=moment(5)
    )
    ledger.metrics_at_cutoffs(lines_df, ledger.pin_versions(lines_df, perimeter_df))
    assert event_counts == [5, 5]
