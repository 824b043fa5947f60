"""Scheduler entry point that atomically refreshes the published report for a run date."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.plans.layouts import EXPORT_COLUMNS, EXPORT_SCHEMA, to_export_layout
from ratedbooks.plans.report import Report
from ratedbooks.sources.scratch import scratch_scope
from ratedbooks.sources.sinks import create_empty_frame, reload_table
from ratedbooks.sources.tables import StoredTable
from ratedbooks.sources.warehouse import Source

log = logging.getLogger(__name__)

DEFAULT_VIEW = "published_report"

# Schema of the single-row marker that records the published report's run date.
MARKER_SCHEMA = "id_ int, ref_date date"


@scratch_scope()
def refresh_report(
    spark: SparkSession,
    source: Source,
    target: str,
    run_date: date,
    view: str = DEFAULT_VIEW,
    params: RunParameters = STANDARD_RUN,
) -> bool:
    """Publish the export for ``run_date``, also used as its reference date; return True on success.

    Consumers query the ``<view>`` and ``<view>_marker`` views. The data and marker are replaced in
    a single commit. Errors are logged instead of raised, and leave both unchanged.
    """
    try:
        table = StoredTable(spark, target)
        if not table.exists():
            table.replace(
                create_empty_frame(spark, EXPORT_SCHEMA),
                marker=create_empty_frame(spark, MARKER_SCHEMA),
            )
        _serve(table, view)
        report = Report.open(
            spark, source, replace(params, run_date=run_date, stamp=None)
        )
        marker = spark.range(1, numPartitions=1).select(lit(1), lit(run_date))
        previous_version = table.version()
        reload_table(table, to_export_layout(report.detail()), marker=marker)
        _update_views_or_rollback(table, view, previous_version)
    except Exception:
        log.exception(
            "The refresh for %s failed; the earlier report stays published", run_date
        )
        return False
    return True


def _serve(table: StoredTable, view: str) -> None:
    table.create_view(view, EXPORT_COLUMNS)
    table.create_view(f"{view}_marker", ["id_", "ref_date"], part="marker")


def _update_views_or_rollback(
    table: StoredTable, view: str, previous_version: int
) -> None:
    """Point the views at the new version, rolling back the commit if the catalog update fails."""
    try:
        _serve(table, view)
    except Exception:
        table.restore(previous_version)
        _serve(table, view)
        raise
