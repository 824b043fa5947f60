"""Run the report as a resumable pipeline that persists each stage's output for inspection."""

from __future__ import annotations

import logging
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.plans import ledger, ratings, statements
from ratedbooks.plans.layouts import to_export_layout, published
from ratedbooks.plans.metrics import ALL_METRICS
from ratedbooks.plans.report import REPORTED_MEASURES
from ratedbooks.plans.steps import AS_OF_COLUMNS, METRIC_COLUMNS, rated_ledger_versions
from ratedbooks.sources.files import fingerprint_files
from ratedbooks.sources.schemas import REPORT_SOURCES
from ratedbooks.sources.scratch import resolve_target
from ratedbooks.sources.tables import StoredTable
from ratedbooks.sources.warehouse import Source, open_warehouse, table_path

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = "stage string, stage_no int, row_count bigint, reused boolean"


class StagedReport:
    """Runs the report in stages, writing each to a table under ``target`` for downstream stages.

    Source changes are detected by fingerprinting the input files. For sources without files, such
    as a JDBC schema, pass a ``source_version`` that changes with the data; otherwise no stage is
    ever reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        target: str,
        params: RunParameters = STANDARD_RUN,
        source_version: str | None = None,
    ) -> None:
        self._source_version = source_version
        self._spark = spark
        self._warehouse = open_warehouse(spark, source)
        self._target = target
        self._params = params
        self._stages: dict[str, Callable[[], DataFrame]] = {
            "latest_approved_rating": self._ratings,
            "statement_perimeter": self._listed_statements,
            "asof_balance_version": self._ledger_versions,
            "ledger_metrics": self._metrics,
            "asof_statements": self._statements,
            "capital_change": lambda: statements.capital_changes(
                self.read("asof_statements")
            ),
            "report_detail": self._detail,
            "report_export": lambda: to_export_layout(self.read("report_detail")),
        }

    def read(self, stage: str) -> DataFrame:
        """Read a stage's stored output."""
        return self._table(stage).read()

    def run(self, until: str | None = None) -> DataFrame:
        """Run all stages, or stop after ``until``, and return one summary row per stage.

        A stage is reused only if it was committed with the same parameters, unchanged sources and
        the current version of the preceding stage.
        """
        stage_names = list(self._stages)
        if until is not None:
            stage_names = stage_names[: stage_names.index(until) + 1]
        cache_key = (
            f"{self._params.describe()} {self._source_version or self._fingerprint()}"
        )
        summary = []
        for stage_no, stage in enumerate(stage_names, start=1):
            table = self._table(stage)
            reused = table.notes().get("made_from") == cache_key
            if not reused:
                table.replace(self._stages[stage](), notes={"made_from": cache_key})
            row_count = table.read().count()
            log.info(
                "Stage %s %s: %d rows",
                stage,
                "reused" if reused else "built",
                row_count,
            )
            summary.append((stage, stage_no, row_count, reused))
            cache_key = f"{cache_key}/{table.version()}"
        return self._spark.createDataFrame(summary, SUMMARY_SCHEMA)

    def _table(self, stage: str) -> StoredTable:
        return StoredTable(self._spark, f"{self._target}/{stage}")

    def _fingerprint(self) -> str:
        source_dir, hashes = self._warehouse.folder, []
        for table in REPORT_SOURCES:
            paths = (
                [table_path(source_dir, table)]
                if source_dir
                else self._warehouse[table].inputFiles()
            )
            hashes.append(fingerprint_files(self._spark, paths))
        return uuid4().hex if None in hashes else str(hashes)

    def _perimeter(self) -> DataFrame:
        return self.read("statement_perimeter").distinct()

    def _ratings(self) -> DataFrame:
        return ratings.latest_ratings(self._warehouse["rating_scenario"], self._params)

    def _listed_statements(self) -> DataFrame:
        return ratings.explode_listed_statements(
            self.read("latest_approved_rating"), repeats=True
        )

    def _ledger_versions(self) -> DataFrame:
        return rated_ledger_versions(self._warehouse["balance_line"], self._perimeter())

    def _metrics(self) -> DataFrame:
        rated_versions = self.read("asof_balance_version").withColumnRenamed(
            "max_versionid_", "versionid_"
        )
        pinned_versions = rated_versions.drop("entityid").distinct()
        metrics = ledger.metrics_at_cutoffs(
            self._warehouse["balance_line"], pinned_versions, ALL_METRICS
        )
        return rated_versions.join(metrics, ledger.STATEMENT_CUTOFF_KEYS).select(
            *METRIC_COLUMNS
        )

    def _statements(self) -> DataFrame:
        versions = statements.prune_measures(
            self._warehouse["statement_version"], statements.CAPITAL_COLUMNS
        )
        return statements.get_versions_as_of(versions, self._perimeter()).select(
            *AS_OF_COLUMNS
        )

    def _detail(self) -> DataFrame:
        versions = statements.prune_measures(
            self._warehouse["statement_version"], REPORTED_MEASURES
        )
        annual = statements.get_rated_versions(
            statements.filter_annual(versions),
            self._perimeter(),
            self._warehouse["entity_version"],
        )
        with_metrics = annual.join(
            self.read("ledger_metrics"), ratings.RATED_STATEMENT_KEYS, "left"
        )
        facts = statements.with_capital_change(
            with_metrics, self.read("capital_change")
        )
        with_run_date = facts.withColumn("run_date", lit(self._params.run_date))
        return with_run_date.select(*published(self._params))


def resume_staged_report(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    params: RunParameters = STANDARD_RUN,
    stop_after: str = "ledger_metrics",
) -> DataFrame:
    """Run the stages through ``stop_after``, then resume the pipeline in a second run.

    By default, the first run stops after the expensive ledger aggregation. The second run relies
    only on the first run's stored output, and its summary shows which stages were reused.
    """
    target = resolve_target(spark, target, "staged-report")
    StagedReport(spark, source, target, params).run(until=stop_after)
    return StagedReport(spark, source, target, params).run()
