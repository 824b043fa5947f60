"""Tests that streaming jobs match the batch result regardless of arrival order or crashes."""

from __future__ import annotations

import re

import pytest
from pyspark.errors import StreamingQueryException

from ratedbooks import Warehouse
from ratedbooks.session import changed_settings
from ratedbooks.sources.schemas import HISTORY_FEEDS, SchemaError
from ratedbooks.streaming.alerts import RestatementAlerts
from ratedbooks.streaming.current import CurrentStatements, LatestRatings
from ratedbooks.streaming.feeds import LandingFeeds
from ratedbooks.streaming.ledger import CurrentMetrics, LedgerIngest
from ratedbooks.streaming.monitor import LoadMonitor
from tests.support import (
    assert_matches_sql,
    as_multiset,
    line,
    rating,
    write_table,
    write_warehouse,
)

JOBS = {
    "stream_latest_rating": LatestRatings,
    "stream_statement_upsert": CurrentStatements,
    "stream_ledger_ingest": LedgerIngest,
    "stream_current_metrics": CurrentMetrics,
    "stream_daily_load_monitor": LoadMonitor,
    "stream_restatement_alerts": RestatementAlerts,
}


def crash(*args, **kwargs):
    raise OSError("the machine is gone")


def crash_after_commit(job, batch_number):
    """Patch a job to fail after committing the given batch but before Spark checkpoints it."""
    original_store = job.store

    def store_and_crash(batch_df, metadata):
        original_store(batch_df, metadata)
        if metadata["batch"] == batch_number:
            crash()

    job.store = store_and_crash
    return job


def test_invalid_lines_are_quarantined_unchanged_exactly_once(spark, tmp_path):
    valid_line = line("07", "1", 1, "2100", 5)
    invalid_line = line("n/a", "1", 1, "2100", 5)
    write_table(
        tmp_path / "balance_line" / "1.parquet",
        "balance_line",
        [valid_line, invalid_line, invalid_line],
    )
    feeds = LandingFeeds(spark, str(tmp_path))
    target = str(tmp_path / "target")
    with pytest.raises(StreamingQueryException):
        crash_after_commit(LedgerIngest(spark, target), batch_number=0).catch_up(feeds)

    redelivered = {**valid_line, "financialid": "7"}
    write_table(tmp_path / "balance_line" / "2.parquet", "balance_line", [redelivered])
    job = LedgerIngest(spark, target)
    assert as_multiset(
        job.catch_up(feeds).select("financialid", "amount")
    ) == as_multiset([(7, 5)])
    assert as_multiset(
        job.table.read("quarantine").select("financialid")
    ) == as_multiset([("n/a",)] * 2)


def test_metrics_track_last_loaded_version_including_reloads(spark, tmp_path):
    source = write_warehouse(tmp_path / "source", {})
    account_map_df = Warehouse.from_folder(spark, source)["account_map"]
    feeds = LandingFeeds(spark, str(tmp_path))

    def write_line_and_create_job(
        month: int, version: int, account: str, balance: int
    ) -> CurrentMetrics:
        lines = [line("7", "1", version, account, balance, loaded=f"2022-0{month}-01")]
        write_table(
            tmp_path / "balance_line" / f"{month}.parquet", "balance_line", lines
        )
        return CurrentMetrics(spark, account_map_df, str(tmp_path / "target"))

    def collect_metrics(job: CurrentMetrics):
        return as_multiset(job.catch_up(feeds).select("metric", "versionid_", "total"))

    assert collect_metrics(write_line_and_create_job(1, 1, "1520", 10)) == as_multiset(
        [("inventory", 1, 10)]
    )
    assert collect_metrics(write_line_and_create_job(2, 2, "9999", 20)) == as_multiset(
        []
    )

    # Simulate a crash between the postings commit and the metrics commit.
    failing_job = write_line_and_create_job(3, 1, "1521", 5)
    failing_job.table.upsert = crash
    with pytest.raises(StreamingQueryException):
        collect_metrics(failing_job)
    restarted_job = CurrentMetrics(spark, account_map_df, failing_job.target)
    assert collect_metrics(restarted_job) == as_multiset([("inventory", 1, 15)])


def test_rejects_feed_with_missing_columns(spark, tmp_path):
    write_table(tmp_path / "balance_line" / "1.parquet", "entity_version", [])
    with pytest.raises(SchemaError, match="financialid is missing"):
        LedgerIngest(spark).start(LandingFeeds(spark, str(tmp_path)))


@pytest.mark.parametrize("job_type", [LedgerIngest, LoadMonitor])
def test_new_file_with_missing_column_fails_job_until_fixed(spark, tmp_path, job_type):
    landing_dir = tmp_path / "a+b landing"
    lines = [line("7", "1", 1, "2100", 5)]
    for table in HISTORY_FEEDS:
        (landing_dir / table).mkdir(parents=True)
    write_table(landing_dir / "balance_line" / "1.parquet", "balance_line", lines)
    job = job_type(spark, str(tmp_path / "target"))
    # Make Spark compact its file source log on every second batch.
    with changed_settings(
        spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}
    ):
        query = job.start(LandingFeeds(spark, str(landing_dir)), interval="1 second")
    query.processAllAvailable()
    rows_before = as_multiset(job.table.read())

    new_file = landing_dir / "balance_line" / "2.parquet"
    new_lines = [line("8", "1", 1, "2100", 5)]
    write_table(
        tmp_path / "draft", "balance_line", new_lines, without=["originbalance"]
    )
    new_file.hardlink_to(tmp_path / "draft")
    with pytest.raises(StreamingQueryException, match="originbalance is missing"):
        query.awaitTermination(60)
    assert as_multiset(job.table.read()) == rows_before

    write_table(new_file, "balance_line", new_lines)
    assert (
        as_multiset(job.catch_up(LandingFeeds(spark, str(landing_dir)))) != rows_before
    )


def test_micro_batch_output_folders_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ratedbooks.sources.tables.FOLDERS_PER_MERGE", 2)
    lines = [
        line("7", str(n % 2), n % 3, "2100", n % 5, loaded=f"2022-01-0{n}")
        for n in range(1, 9)
    ]
    source = write_warehouse(tmp_path / "source", {"balance_line": lines})
    ingest_job = LedgerIngest(spark)
    metrics_job = CurrentMetrics(
        spark, Warehouse.from_folder(spark, source)["account_map"]
    )
    assert_matches_sql(
        ingest_job.replay(source, 8).drop("load_month"), source, "stream_ledger_ingest"
    )
    assert_matches_sql(metrics_job.replay(source, 8), source, "stream_current_metrics")
    for df in (
        ingest_job.table.read(),
        metrics_job.postings.read(),
        metrics_job.postings.read("loads"),
    ):
        assert len({re.search(r"layer=\d+", file)[0] for file in df.inputFiles()}) == 1


def test_replay_runs_multiple_micro_batches(spark, data_dir):
    job = LatestRatings(spark)
    job.replay(str(data_dir / "sf0.001"))
    assert job.table.notes() == {"batch": 2}


@pytest.mark.parametrize("layout", ["{}.parquet", "day={}/rows.parquet"])
def test_replays_multi_file_table_without_copying(spark, tmp_path, monkeypatch, layout):
    for day in (1, 2, 3):
        rating_row = rating("71", "7001:1#71;1#0:#1:1", approved=f"2022-03-0{day}")
        file = tmp_path / "rating_scenario.parquet" / layout.format(day)
        write_table(file, "rating_scenario", [rating_row])
    monkeypatch.setattr("ratedbooks.streaming.feeds.scratch_folder", crash)
    assert LatestRatings(spark).replay(str(tmp_path)).first().approveddate.day == 3
