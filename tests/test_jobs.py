"""Tests for batch job output and for behaviour on interruption, failure and rerun."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, lit

from ratedbooks import STANDARD_RUN, Warehouse
from ratedbooks.crosscheck import build_sql
from ratedbooks.inspection.outputs import sort_report
from ratedbooks.jobs import refresh
from ratedbooks.jobs.archive import LedgerArchive
from ratedbooks.jobs.backfill import ExportHistory, backfill_run_dates
from ratedbooks.jobs.increment import (
    DEFAULT_INCREMENT_START,
    apply_increment,
    upsert_report_increment,
)
from ratedbooks.jobs.latest_balances import merge_latest_balances
from ratedbooks.jobs.publish import (
    ExportTargets,
    report_compact,
    report_detail,
    report_export,
)
from ratedbooks.jobs.serve import serve_report_by_name
from ratedbooks.jobs.sign_off import sign_off
from ratedbooks.jobs.staged import StagedReport
from ratedbooks.jobs.validate import load_and_validate_sources, load_source
from ratedbooks.plans.statements import CAPITAL_COLUMNS
from ratedbooks.quality.lookups import lookup_report_rows
from ratedbooks.quality.years import missing_fiscal_years
from ratedbooks.session import changed_settings
from ratedbooks.sources.files import list_names
from ratedbooks.sources.schemas import (
    HISTORY_FEEDS,
    LOAD_TIME,
    REPORT_SOURCES,
    SchemaError,
)
from ratedbooks.sources.scratch import get_checkpoint_folder
from ratedbooks.sources.tables import StoredTable
from tests.support import (
    assert_matches_sql,
    as_multiset,
    customer,
    line,
    merge_tables,
    rating,
    read_warehouse,
    run_sql,
    shuffled_bytes,
    statement,
    write_table,
    write_warehouse,
)
from tests.worked_example import WORKED_EXAMPLE

EARLY, LATE = date(2021, 9, 30), date(2022, 8, 5)


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("example"), WORKED_EXAMPLE)


@pytest.fixture
def overflowing(spark, example) -> Warehouse:
    """Return the worked example with a value that overflows the output type, failing the final write."""
    warehouse = Warehouse.from_folder(spark, example)
    overflow_value = lit(10**18).cast("decimal(23,4)")
    statements_df = warehouse["statement_version"].withColumn(
        "totalassets", overflow_value
    )
    return warehouse.with_tables(statement_version=statements_df)


def sort_in_delivery_order(keys):
    return sorted(keys, key=lambda key: [(part is None, part) for part in key])


def test_export_writes_sorted_files_and_overwrites_previous_run(
    spark, example, data_dir, tmp_path
):
    targets = ExportTargets.under(str(tmp_path))
    source = str(data_dir / "sf0.01")
    report_export(spark, example, targets)
    excluded_df = StoredTable(spark, targets.detail).read("set_aside_ratings")
    assert as_multiset(excluded_df.select("entityid")) == as_multiset([("73",)])

    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        export_df = report_export(spark, source, targets)
    assert_matches_sql(export_df, source, "report_export")
    assert_matches_sql(
        StoredTable(spark, targets.export).read(), source, "report_export"
    )
    assert_matches_sql(
        StoredTable(spark, targets.detail).read(), source, "report_detail"
    )

    folder = Path(urlparse(StoredTable(spark, targets.files).location()).path)
    files = sorted(folder.glob("*.parquet"))
    rows = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    keys = [(row["entityid2"], row["publish_date"]) for row in rows]
    assert len(files) > 1
    assert keys == sort_in_delivery_order(keys)


def test_compact_report_is_sorted_and_session_scoped(spark, data_dir):
    rows = report_compact(
        spark, str(data_dir / "sf0.001"), name="tested_compact"
    ).collect()
    keys = [(row.entityid, row.publish_date) for row in rows]
    assert keys == sort_in_delivery_order(keys)
    assert as_multiset(spark.table("tested_compact")) == as_multiset(rows)
    assert not spark.newSession().catalog.tableExists("tested_compact")


def test_failed_refresh_preserves_previous_report(
    spark, example, overflowing, tmp_path, monkeypatch
):
    def run_refresh(source, run_date):
        return refresh.refresh_report(spark, source, str(tmp_path), run_date, "served")

    def read_views():
        report_df = spark.table("served").select(
            "entityid2", "fnc_year", "reference_date"
        )
        return as_multiset(report_df), as_multiset(spark.table("served_marker"))

    assert run_refresh(str(tmp_path / "nowhere"), LATE) is False
    assert read_views() == (as_multiset([]), as_multiset([]))
    assert [run_refresh(example, LATE), run_refresh(example, EARLY)] == [True, True]
    early_state = as_multiset([("71|1", "2017", "20210930")]), as_multiset([(1, EARLY)])
    assert read_views() == early_state

    assert run_refresh(overflowing, LATE) is False
    assert read_views() == early_state

    def fail_on_new_marker(table, name, columns, part="rows"):
        if part == "marker" and table.read(part).first().ref_date == LATE:
            raise OSError("the catalog is down")
        original_create_view(table, name, columns, part)

    original_create_view = StoredTable.create_view
    monkeypatch.setattr(StoredTable, "create_view", fail_on_new_marker)
    assert run_refresh(example, LATE) is False
    assert read_views() == early_state


def test_stages_resume_after_failure_unless_parameters_change(
    spark, example, overflowing, tmp_path
):
    def run_and_get_reuse_flags(report, last_stage=None):
        return [row.reused for row in report.run(last_stage).collect()]

    with pytest.raises(Exception, match="Overflow"):
        StagedReport(spark, overflowing, str(tmp_path)).run()
    assert list(
        (tmp_path / "report_detail" / "rows").iterdir()
    ), "the stage was half written"

    resumed_report = StagedReport(spark, example, str(tmp_path))
    assert run_and_get_reuse_flags(resumed_report) == [True] * 6 + [False] * 2
    assert_matches_sql(resumed_report.read("report_export"), example, "report_export")

    early_report = StagedReport(
        spark, example, str(tmp_path), replace(STANDARD_RUN, run_date=EARLY)
    )
    assert run_and_get_reuse_flags(early_report, "latest_approved_rating") == [False]
    assert run_and_get_reuse_flags(resumed_report, "statement_perimeter") == [
        False,
        False,
    ]


def test_source_file_change_invalidates_stage(spark, tmp_path):
    def run_first_stage(tables):
        source = write_warehouse(tmp_path / "source", tables)
        report = StagedReport(spark, source, str(tmp_path / "stages"))
        return (
            report.run("latest_approved_rating").select("row_count", "reused").first()
        )

    assert run_first_stage({}) == (0, False)
    assert run_first_stage(WORKED_EXAMPLE) == (2, False)


def test_stage_with_in_memory_source_is_reused_only_for_same_version(
    spark, example, tmp_path
):
    warehouse = Warehouse.from_folder(spark, example)
    ratings_df = warehouse["rating_scenario"]
    in_memory_warehouse = warehouse.with_tables(
        rating_scenario=spark.createDataFrame(ratings_df.toArrow(), ratings_df.schema)
    )

    def run_and_get_reuse_flag(version: str | None) -> bool:
        report = StagedReport(
            spark, in_memory_warehouse, str(tmp_path), source_version=version
        )
        return report.run("latest_approved_rating").first().reused

    versions = [None, None, "monday", "monday", "tuesday"]
    assert list(map(run_and_get_reuse_flag, versions)) == [
        False,
        False,
        False,
        True,
        False,
    ]


@pytest.mark.parametrize("job", [report_detail, load_and_validate_sources])
def test_job_commits_nothing_when_ledger_file_is_missing_column(spark, tmp_path, job):
    for table in REPORT_SOURCES:
        write_table(
            tmp_path / f"{table}.parquet" / "1.parquet", table, WORKED_EXAMPLE[table]
        )
    bad_file = tmp_path / "balance_line.parquet" / "2.parquet"
    write_table(
        bad_file,
        "balance_line",
        WORKED_EXAMPLE["balance_line"],
        without=["originrounding"],
    )
    with pytest.raises(SchemaError, match="originrounding is missing"):
        job(spark, str(tmp_path), str(tmp_path / "target"))
    assert not (tmp_path / "target").exists()


def test_sort_report_sorts_output_and_cleans_up_checkpoints(spark, data_dir, tmp_path):
    initial_checkpoints = set(list_names(spark, get_checkpoint_folder(spark)))
    rows = sort_report(spark, str(data_dir / "sf0.001"), str(tmp_path)).collect()
    keys = [(row.entityid2, row.publish_date) for row in rows]
    assert keys and keys == sort_in_delivery_order(keys)
    assert set(list_names(spark, get_checkpoint_folder(spark))) == initial_checkpoints


def test_catalog_serves_report_before_and_after_increment(spark, data_dir, tmp_path):
    source = str(data_dir / "sf0.001")
    tables = read_warehouse(data_dir / "sf0.001")
    for name in HISTORY_FEEDS:
        tables[name] = [
            r
            for r in tables[name]
            if (r[LOAD_TIME] or datetime.min) < DEFAULT_INCREMENT_START
        ]
    source_by_state = {
        "initial": write_warehouse(tmp_path / "earlier", tables),
        "updated": source,
    }
    expected = [
        (state, *row)
        for state, folder in source_by_state.items()
        for row in run_sql(folder, build_sql("control_totals")).fetchall()
    ]
    totals_df = serve_report_by_name(
        spark, source, str(tmp_path / "served"), "our_detail", "our_export"
    )
    assert as_multiset(totals_df) == as_multiset(expected)
    assert_matches_sql(spark.newSession().table("our_detail"), source, "report_detail")
    assert_matches_sql(spark.newSession().table("our_export"), source, "report_export")

    # This folder contains none of the report's four source tables.
    minimal_source = tmp_path / "bare"
    for name in ("review_request", "entity_mirror"):
        write_table(minimal_source / f"{name}.parquet", name, tables[name])
    for check in (missing_fiscal_years, lookup_report_rows):
        assert_matches_sql(
            check(spark, str(minimal_source), report="our_detail"),
            source,
            check.__name__,
        )
    sign_off_df = sign_off(
        spark,
        str(tmp_path / "served" / "detail"),
        str(minimal_source),
        str(tmp_path / "findings"),
    )
    assert_matches_sql(sign_off_df, source, "sign_off_stored_report")


def test_archiving_preserves_ledger_lines_and_report_output(spark, data_dir, tmp_path):
    source = str(data_dir / "sf0.001")
    warehouse = Warehouse.from_folder(spark, source)
    archive = LedgerArchive(spark, str(tmp_path))
    for _ in range(2):
        archive.rebuild(warehouse)
    assert not archive.archived().isEmpty()
    assert as_multiset(archive.working()) + as_multiset(
        archive.archived()
    ) == as_multiset(warehouse["balance_line"])
    pruned_warehouse = warehouse.with_tables(balance_line=archive.working())
    assert_matches_sql(
        backfill_run_dates(spark, pruned_warehouse), source, "backfill_run_dates"
    )


def test_small_increment_shuffles_under_one_percent_of_full_run(
    spark, data_dir, tmp_path
):
    warehouse = Warehouse.from_folder(spark, str(data_dir / "sf0.1"))
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        bytes_at_start = shuffled_bytes(spark)
        report_df = report_detail(spark, warehouse, str(tmp_path))
        bytes_after_full_run = shuffled_bytes(spark)
        # The lowest financialid is a group's hot key with 10% of the ledger; the highest is typical.
        sample_row = report_df.orderBy(desc("financialid")).first()
        increment = warehouse.with_tables(
            **{
                table: warehouse[table].where(col(column) == str(sample_row[column]))
                for table, column in zip(
                    HISTORY_FEEDS, ("entityid", "financialid", "entityid")
                )
            }
        )
        table = StoredTable(spark, str(tmp_path))
        assert not apply_increment(table, warehouse, increment).isEmpty()
        assert (
            shuffled_bytes(spark) - bytes_after_full_run
            < (bytes_after_full_run - bytes_at_start) / 100
        )
    assert as_multiset(table.read()) == as_multiset(report_df)


def test_backfill_adds_missing_dates_and_rebuilds_single_date(spark, example, tmp_path):
    def collect_date_and_afm(df):
        return as_multiset(df.select("reference_date", "afm"))

    warehouse = Warehouse.from_folder(spark, example)
    customers_df = warehouse["entity_version"].withColumn("gc18", lit("corrected"))
    corrected_warehouse = warehouse.with_tables(entity_version=customers_df)
    history = ExportHistory(spark, str(tmp_path))
    assert history.read().isEmpty()

    history.complete(warehouse, [STANDARD_RUN.migration_day, EARLY, EARLY])
    ExportHistory(spark, str(tmp_path)).complete(corrected_warehouse, [EARLY, LATE])
    late_rows = [("20220805", "corrected")] * 3
    assert history.dates() == {STANDARD_RUN.migration_day, EARLY, LATE}
    assert collect_date_and_afm(history.read()) == as_multiset(
        [("20210930", "T1"), *late_rows]
    )

    history.rebuild(corrected_warehouse, [EARLY])
    assert collect_date_and_afm(history.read()) == as_multiset(
        [("20210930", "corrected"), *late_rows]
    )
    assert collect_date_and_afm(history.read(LATE)) == as_multiset(late_rows)
    with pytest.raises(ValueError, match="stored result is for"):
        ExportHistory(spark, str(tmp_path), replace(STANDARD_RUN, null_on_zero=True))


def test_increment_rewrites_only_affected_borrowers(spark, tmp_path):
    def make_borrower_tables(borrower_id: int, loaded="2022-08-01"):
        key = str(borrower_id)
        return {
            "rating_scenario": [
                rating(key, f"{key}:1#{key};1#0:#1:1;2:1;3:1", loaded=loaded)
            ],
            "entity_version": [customer(key)],
            "statement_version": [
                statement(
                    f"{key}-{n}",
                    key,
                    key,
                    str(n),
                    2018 + n,
                    **dict.fromkeys(CAPITAL_COLUMNS, n),
                )
                for n in (1, 2)
            ],
        }

    load_date = "2022-07-10"
    increment = {
        # Borrower 1 is re-rated without its statements; borrower 2 is rated for the first time.
        "rating_scenario": [
            rating("1", "1:1#1;1#0:#8:1;9:1", approved=load_date, loaded=load_date)
        ],
        # A statement is reassigned to borrower 3 from borrower 4, whose next statement loses its predecessor.
        "statement_version": [statement("4-1", "3", "3", "3", 2021, loaded=load_date)],
        # Borrower 5's new line is loaded before its cutoff; borrower 6's is loaded after.
        "balance_line": [
            line("5", "1", 1, "2100", 10, loaded=load_date),
            line("6", "1", 1, "2100", 10, loaded="2022-09-01"),
        ],
    }
    tables = merge_tables(
        make_borrower_tables(2, loaded=load_date),
        *(make_borrower_tables(n) for n in (3, 5)),
        increment,
    )
    existing_borrowers = [
        make_borrower_tables(borrower_id, loaded="2022-06-01")
        for borrower_id in (1, 4, 6, 7)
    ]
    source = write_warehouse(
        tmp_path / "source", merge_tables(tables, *existing_borrowers)
    )
    target = tmp_path / "report"

    for _ in range(2):
        report_df = upsert_report_increment(
            spark, source, str(target), since=datetime(2022, 7, 1)
        )
        assert_matches_sql(report_df, source, "report_detail")
    rewritten_df = (
        spark.read.parquet(str(target / "rows" / "layer=2"))
        .select("entityid")
        .distinct()
    )
    assert as_multiset(rewritten_df) == as_multiset([("2",), ("3",), ("4",), ("5",)])
    with pytest.raises(ValueError, match="stored result is for"):
        upsert_report_increment(
            spark, source, str(target), replace(STANDARD_RUN, run_date=EARLY)
        )


def test_merge_preserves_later_edits_and_is_idempotent(spark, tmp_path):
    edited_line = line("1", "1", 1, "2100", 11, loaded="2022-02-01")
    tables = {
        "balance_latest": [
            edited_line,
            edited_line,
            line("2", "1", 1, "2400", 20, loaded="2022-01-01"),
        ],
        "balance_line": [
            line(financialid, "1", 2, "2100", 99, loaded="2022-02-01")
            for financialid in ("1", "2", "02", "3", "n/a")
        ],
    }
    source = write_warehouse(tmp_path / "source", tables)
    target = str(tmp_path / "latest")
    for _ in range(2):
        merged_df = merge_latest_balances(spark, source, target).select(
            "financialid", "originbalance"
        )
        assert as_multiset(merged_df) == as_multiset(
            [(1, 11), (1, 11), (2, 99), (3, 99)]
        )


def test_validation_preserves_all_rows_and_is_idempotent(spark, data_dir, tmp_path):
    source = str(data_dir / "sf0.01")
    df = Warehouse.from_folder(spark, source)["statement_version"]
    table = StoredTable(spark, str(tmp_path))
    load_source(df, table)
    counts = load_source(df, table)

    accepted_df = table.read()
    rejected_df = table.read("quarantine")
    assert as_multiset(accepted_df.select(*df.columns)) + as_multiset(
        rejected_df.drop("outcome")
    ) == as_multiset(df)
    assert all(row.entityid_int == int(row.entityid) for row in accepted_df.collect())
    expected = run_sql(source, build_sql("load_and_validate_sources")).fetchall()
    assert as_multiset(counts) == as_multiset(
        row[1:] for row in expected if row[0] == "statement_version"
    )
