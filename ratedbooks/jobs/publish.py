"""Build the report from its four source tables and publish the output tables and files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.plans.layouts import COMPACT_ORDER, EXPORT_ORDER, to_export_layout
from ratedbooks.plans.ratings import has_integer_ids
from ratedbooks.plans.report import Report
from ratedbooks.sources.scratch import materialize_result, scratch_scope, resolve_target
from ratedbooks.sources.sinks import export_files, sort_ascending
from ratedbooks.sources.tables import StoredTable
from ratedbooks.sources.warehouse import Source


@dataclass(frozen=True)
class ExportTargets:
    """Output paths for the detail table, the export table and the exported files."""

    detail: str
    export: str
    files: str

    @classmethod
    def under(cls, base_dir: str) -> ExportTargets:
        """Build all three output paths as subdirectories of ``base_dir``."""
        return cls(f"{base_dir}/detail", f"{base_dir}/export", f"{base_dir}/files")


@scratch_scope()
def report_detail(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    params: RunParameters = STANDARD_RUN,
) -> DataFrame:
    """Overwrite the stored 48-column report and return its rows.

    A selected rating with a malformed ID does not fail the run. It is quarantined for review in the
    table's ``set_aside_ratings`` companion dataset until the next full run.
    """
    report = Report.open(spark, source, params)
    table = StoredTable(spark, resolve_target(spark, target, "report-detail"))
    quarantined_ratings = report.ratings.where(~has_integer_ids())
    table.replace(
        report.detail(),
        {"run": params.describe()},
        set_aside_ratings=quarantined_ratings,
    )
    return table.read()


def report_export(
    spark: SparkSession,
    source: Source,
    target: ExportTargets | str | None = None,
    params: RunParameters = STANDARD_RUN,
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the detail and export tables, write sorted files, and read the files back."""
    if not isinstance(target, ExportTargets):
        target = ExportTargets.under(resolve_target(spark, target, "report-export"))
    export_table = StoredTable(spark, target.export)
    export_table.replace(
        to_export_layout(report_detail(spark, source, target.detail, params))
    )
    return export_files(
        export_table.read(), target.files, EXPORT_ORDER, file_format
    ).read()


def report_compact(
    spark: SparkSession,
    source: Source,
    params: RunParameters = STANDARD_RUN,
    name: str = "compact_report",
) -> DataFrame:
    """Register the 45-column report as temp view ``name`` and return it sorted for delivery."""
    compact = materialize_result(spark, Report.open(spark, source, params).compact)
    compact.createOrReplaceTempView(name)
    return sort_ascending(compact, COMPACT_ORDER)
