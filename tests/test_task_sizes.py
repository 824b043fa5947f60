"""Tests that full-ledger jobs scale by task count, not task size, as the ledger grows."""

from __future__ import annotations

from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from ratedbooks import Warehouse
from ratedbooks.queries import all_queries
from ratedbooks.session import changed_settings
from ratedbooks.sources.schemas import SCHEMAS
from tests.support import line, write_warehouse

NUM_LINES = 24_000
ROWS_PER_TASK = 1_000

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> Warehouse:
    row_id = col("id")
    row = line(xxhash64(row_id % 6_000), "1", 1, "3400", F.hash(row_id))
    columns = [
        lit(row[f.name]).cast(f.dataType).alias(f.name) for f in SCHEMAS["balance_line"]
    ]
    path = str(tmp_path_factory.mktemp("ledger") / "lines")
    spark.range(NUM_LINES, numPartitions=NUM_LINES // ROWS_PER_TASK).select(
        *columns
    ).write.parquet(path)
    tables = {
        "account_map": [{"metric": "interestexpense", "accountid": "3400", "factor": 1}]
    }
    base_warehouse = Warehouse.from_folder(
        spark, write_warehouse(tmp_path_factory.mktemp("rest"), tables)
    )
    return base_warehouse.with_tables(balance_line=spark.read.parquet(path))


def max_task_rows(spark, action) -> int:
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    row_counts = []
    for job_id in tracker.getJobIdsForGroup(job_group_id):
        for stage_id in tracker.getJobInfo(job_id).stageIds:
            tasks = status_store.taskList(stage_id, 0, 1000)
            for metrics in (
                tasks.apply(n).taskMetrics().get() for n in range(tasks.size())
            ):
                read_metrics = metrics.inputMetrics(), metrics.shuffleReadMetrics()
                row_counts.append(sum(metric.recordsRead() for metric in read_metrics))
    return max(row_counts)


@pytest.mark.parametrize(
    "name",
    [
        "archive_ledger_history",
        "rollup_by_account_map",
        "unit_scale_jumps",
    ],
)
def test_ledger_rows_per_task_are_bounded(spark, warehouse, monkeypatch, name):
    def run_query():
        all_queries()[name](spark, warehouse).write.format("noop").mode("append").save()

    monkeypatch.setattr("ratedbooks.session.ROWS_PER_TASK", ROWS_PER_TASK)
    with changed_settings(spark, SETTINGS):
        conf_before = spark.conf.getAll
        assert max_task_rows(spark, run_query) <= 5 * ROWS_PER_TASK
        assert spark.conf.getAll == conf_before
