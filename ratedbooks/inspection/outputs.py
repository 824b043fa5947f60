"""Run each output sink in isolation and return the data a downstream consumer would read."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratedbooks.jobs.publish import report_detail, report_export
from ratedbooks.jobs.refresh import DEFAULT_VIEW, refresh_report
from ratedbooks.parameters import STANDARD_RUN
from ratedbooks.plans import steps
from ratedbooks.plans.layouts import EXPORT_ORDER
from ratedbooks.plans.report import Report
from ratedbooks.sources import sinks
from ratedbooks.sources.scratch import scratch_scope, resolve_target
from ratedbooks.sources.tables import StoredTable
from ratedbooks.sources.warehouse import Source

RATED_BORROWERS_SCHEMA = "borrower string, approved_at timestamp_ntz, ref_date date"


def stage_intermediate(
    spark: SparkSession, source: Source, name: str = "perimeter"
) -> DataFrame:
    """Persist the rated statements as ``name`` for ad hoc SQL in this session."""
    sinks.persist_for_session(steps.statement_perimeter(spark, source), name)
    return spark.table(name)


def sink_replace_table(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite a persistent table with the latest approved ratings."""
    table = StoredTable(spark, resolve_target(spark, target, "chosen-ratings"))
    table.replace(steps.latest_approved_rating(spark, source))
    return table.read()


def sink_truncate_reload(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Create or truncate a typed table of rated borrowers, then load it by column position."""
    table = StoredTable(spark, resolve_target(spark, target, "rated-borrowers"))
    if not table.exists():
        table.replace(sinks.create_empty_frame(spark, RATED_BORROWERS_SCHEMA))
    ratings = Report.open(spark, source, STANDARD_RUN).ratings
    sinks.reload_table(table, ratings.select("entityid", "approveddate", "run_date"))
    return table.read()


@scratch_scope()
def publish_view(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    view: str = "reported_statements",
) -> DataFrame:
    """Write the reported statements and expose them through a view without customer identifiers."""
    table = StoredTable(spark, resolve_target(spark, target, "reported-statements"))
    table.replace(steps.annual_statements(spark, source))
    table.create_view(view, ["pkid_", "financialid", "statementid", "statementyear"])
    return spark.table(view)


def sort_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the detail report and return it sorted in export order."""
    return sinks.sort_ascending(report_detail(spark, source, target), EXPORT_ORDER)


def sink_export_file(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the export as sorted CSV files with a header."""
    return report_export(spark, source, target, file_format="csv")


def refresh_for_date(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_date: date = STANDARD_RUN.run_date,
) -> DataFrame:
    """Refresh the report for ``run_date`` and return the published view; raise on failure."""
    if not refresh_report(
        spark, source, resolve_target(spark, target, "published"), run_date
    ):
        raise RuntimeError(f"The refresh for {run_date} failed; the log has the cause")
    return spark.table(DEFAULT_VIEW)
